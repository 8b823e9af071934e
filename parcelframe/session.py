"""Session construction and storage helpers.

Jobs write their tables below a work folder.  On a cluster that folder is the
shared one named by ``spark.checkpoint.dir``; a local session without that
setting gets a fresh folder of its own, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "parcelframe",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables: ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder, which is then
    registered as the checkpoint folder so later calls agree.  A cluster
    session without it is an error: machine-local folders are not shared.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelframe-"))
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job's output below the work folder."""
    return "/".join([work_dir(spark), "parcelframe", *parts])


# ---------------------------------------------------------------------------
# File-system access through Hadoop, so the same code serves local, HDFS and
# object-store paths.


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Total size and newest modification time of the files below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return "missing"
    files = fs.listFiles(hpath, True)
    size, newest, count = 0, 0, 0
    while files.hasNext():
        st = files.next()
        size += st.getLen()
        newest = max(newest, st.getModificationTime())
        count += 1
    return f"{count}-{size}-{newest}"


def files_size(spark: SparkSession, paths) -> int:
    """Total bytes of the given files."""
    total = 0
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        total += fs.getFileStatus(hpath).getLen()
    return total


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> set[str]:
    """Names of the files directly in ``path`` (empty when it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    return {st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()} if fs.exists(hpath) else set()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists, so markers are write-once."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller made itself in this process."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def new_version_name() -> str:
    """Sortable, unique name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{stamp}-{uuid.uuid4().hex[:8]}"
