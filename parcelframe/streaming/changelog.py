"""A log of changed rows, written by micro-batches and folded into snapshots.

Layout below the log's folder: ``from=<n>/`` holds a snapshot of everything before batch
``n`` (none for 0) and, in ``batch=<id>/``, each batch since.  A reader takes the newest
``from`` folder with a complete snapshot and opens nothing else, so what it reads depends
on the current rows and on what came since the last snapshot, not on all batches so far.

- A replayed batch writes a newer version of itself, which replaces the older one for
  readers, or is skipped if the snapshot already holds it.
- A snapshot that was stopped halfway is never read; the log before it stays in use.
- Compacting retires the folder before: readers no longer look at it.  It stays until the
  next compaction for readers that are still busy with it.  Then it is deleted, if this
  process made it; folders of earlier runs are left for the operator to clear.

One stream at a time writes to a log; any number of readers may follow it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelframe.session import list_subdirs, remove_folder
from parcelframe.sources import versioned

_made: set[str] = set()  # ``from`` folders that this process began


def _folder(root: str, first: int) -> str:
    return f"{root}/from={first:012d}"


def _starts(spark: SparkSession, root: str) -> list[int]:
    return [int(name.split("=", 1)[1]) for name in list_subdirs(spark, root) if name.startswith("from=")]


def first_batch(spark: SparkSession, root: str) -> int:
    """The first batch that the newest complete snapshot does not hold; 0 without one."""
    for first in sorted(_starts(spark, root), reverse=True):
        if first and versioned.latest_complete(spark, f"{_folder(root, first)}/snapshot"):
            return first
    return 0


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Log the changed rows of one micro-batch; a batch that the snapshot holds is skipped."""
    spark = df.sparkSession
    first = first_batch(spark, root)
    if batch_id < first:
        return
    if first not in _starts(spark, root):
        _made.add(_folder(root, first))
    versioned.write_version(df, f"{_folder(root, first)}/batch={batch_id:012d}")


def log_files(spark: SparkSession, root: str) -> tuple[list[str], int]:
    """The folders that a reader opens, and the number of the next batch."""
    first = first_batch(spark, root)
    folder, following = _folder(root, first), first
    paths = [versioned.latest_complete(spark, f"{folder}/snapshot")] if first else []
    for name in list_subdirs(spark, folder):
        if name.startswith("batch=") and (path := versioned.latest_complete(spark, f"{folder}/{name}")):
            paths.append(path)
            following = int(name.split("=", 1)[1]) + 1
    return paths, following


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot and all rows logged since; empty when nothing was logged."""
    paths, _ = log_files(spark, root)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def snapshot_table(spark: SparkSession, root: str) -> str | None:
    """The table saved with the newest snapshot; None if there is none or batches came since."""
    first = first_batch(spark, root)
    if not first or log_files(spark, root)[1] > first:
        return None
    return versioned.latest_complete(spark, f"{_folder(root, first)}/table")


def compact(spark: SparkSession, root: str, schema: T.StructType, resolve: Callable[[DataFrame], DataFrame],
            table: Callable[[DataFrame], DataFrame] | None = None) -> str | None:
    """Fold the log into a snapshot of its current rows, ``resolve(log)``, and retire what it holds.

    With ``table``, what it makes of the current rows is saved first, so that every complete
    snapshot has its table.  Returns the snapshot's folder, or None for an empty log.
    Without new batches the snapshot there is stays as it is.
    """
    paths, following = log_files(spark, root)
    if not paths:
        return None
    before = first_batch(spark, root)
    if following == before:
        return paths[0]
    folder = _folder(root, following)
    if following not in _starts(spark, root):
        _made.add(folder)
    rows = resolve(spark.read.schema(schema).parquet(*paths))
    if table:
        versioned.write_version(table(rows), f"{folder}/table")
    snapshot = versioned.write_version(rows, f"{folder}/snapshot")
    for first in _starts(spark, root):
        old = _folder(root, first)
        if first < before and old in _made:
            remove_folder(spark, old)
            _made.discard(old)
    return snapshot
