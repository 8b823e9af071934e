"""Versioned table saves: each run writes a new folder, readers take the newest
complete one.

A save is complete when Spark's commit marker ``_SUCCESS`` is present, so a
folder left by a stopped or failed run is never read and never appended to.
A rerun publishes a newer version that replaces the old one for every reader.
Old versions stay, to be cleared by the operator, except where a job asks for
``remove_own_older``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelframe.session import list_subdirs, new_version_name, path_exists, remove_folder

_made: set[str] = set()  # versions that this process wrote


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """Newest complete version folder below ``root``, or None."""
    for name in reversed(list_subdirs(spark, root)):
        if name.startswith("v-") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def write_version(df: DataFrame, root: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = (), **options) -> str:
    """Write ``df`` as a new version below ``root`` and return its path."""
    path = f"{root}/{new_version_name()}"
    _made.add(path)
    writer = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def remove_own_older(spark: SparkSession, root: str, kept: str) -> None:
    """Delete the versions below ``root`` that this process wrote before ``kept``."""
    for path in [p for p in _made if p.startswith(f"{root}/v-") and p < kept]:
        remove_folder(spark, path)
        _made.discard(path)


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None,
                fmt: str = "parquet", **options) -> DataFrame | None:
    """Read the newest complete version, or None when there is none."""
    path = latest_complete(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
