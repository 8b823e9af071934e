"""Size-checked broadcasting of small derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest derived table, in rows, that is collected and broadcast.
SMALL_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_MAX_ROWS) -> DataFrame:
    """Materialise ``df`` as a broadcast local table when it has at most ``max_rows``.

    The check collects at most ``max_rows + 1`` rows.  A larger table is
    returned as it is, to be joined by shuffle (with AQE skew handling).
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    spark = df.sparkSession
    return F.broadcast(spark.createDataFrame(rows, df.schema))


def collect_if_small(df: DataFrame, max_rows: int = SMALL_MAX_ROWS) -> list | None:
    """The rows of ``df`` when it has at most ``max_rows``, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
