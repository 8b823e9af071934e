"""Merging batches of new sales into a stored table of each parcel's latest rows.

The table is kept as a snapshot and the batches merged since (see ``changelog``), so a
merge costs its own rows; every ``COMPACT_EVERY`` merges the snapshot is renewed.  An
applied batch is recorded by name and never merged twice.  A merge that was stopped before
its record was written is repeated under the same number, and so replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe import schemas
from parcelframe.session import list_files, write_text
from parcelframe.streaming import changelog
from parcelframe.streaming.latest import compact_latest, current_latest, resolve_latest

COMPACT_EVERY = 8


def current(spark: SparkSession, root: str) -> DataFrame:
    """The stored table (empty before the first merge)."""
    return current_latest(spark, f"{root}/table")


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_name: str) -> bool:
    """Merge one named batch into the stored table; False when it was already applied."""
    applied = list_files(spark, f"{root}/applied")
    if batch_name in applied:
        return False
    rows = resolve_latest(batch.select(*schemas.PREDICTIONS.fieldNames()))
    changelog.write_batch(rows, f"{root}/table", len(applied))
    write_text(spark, f"{root}/applied/{batch_name}", batch_name)
    if (len(applied) + 1) % COMPACT_EVERY == 0:
        compact_latest(spark, f"{root}/table")
    return True
