"""Partitioned parallel reads from a relational database over JDBC.

Each table is read in ``num_partitions`` slices of a numeric column; the
slice bounds come from a MIN/MAX query the database answers from its index.
Filters and column selections on the result are pushed into the slices'
SQL by Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelframe import schemas
from parcelframe.sources.tables import Sources
from parcelframe.functions.columns import nans_to_nulls


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: Mapping[str, str]) -> tuple[int | None, int | None]:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def read_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
               partition_column: str | None = None, num_partitions: int = 8,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in parallel slices of ``partition_column`` and cast to ``schema``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", "10000")
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        if lo is not None:
            df = spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                                 upperBound=int(hi) + 1, numPartitions=num_partitions,
                                 properties=props)
        else:
            df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, url: str, num_partitions: int = 8,
                 properties: Mapping[str, str] | None = None) -> Sources:
    """The nine source tables from the database; the two large ones sliced by ``id``."""
    parcels = read_table(spark, url, "parcels", schemas.PARCELS, "id", num_partitions, properties)
    predictions = read_table(spark, url, "predictions", schemas.PREDICTIONS, "id", num_partitions,
                             properties)
    lookups = {t: read_table(spark, url, t, schemas.LOOKUP_SCHEMAS[t], None, 1, properties)
               for t, _, _ in schemas.LOOKUPS}
    return Sources(nans_to_nulls(parcels), nans_to_nulls(predictions), lookups)
