"""Parquet sources read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelframe import schemas
from parcelframe.functions.columns import nans_to_nulls


def read_source(spark: SparkSession, source_dir: str, name: str, *,
                nan_as_null: bool = False) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema.

    With ``nan_as_null`` every NaN in a floating-point column becomes NULL, the
    form the extract and the missing-data operators work on.
    """
    df = spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")
    return nans_to_nulls(df) if nan_as_null else df


@dataclass(frozen=True)
class Sources:
    """The nine source tables of one data set."""

    parcels: DataFrame
    predictions: DataFrame
    lookups: dict[str, DataFrame]


def read_sources(spark: SparkSession, source_dir: str, *, nan_as_null: bool = True) -> Sources:
    return Sources(
        parcels=read_source(spark, source_dir, "parcels", nan_as_null=nan_as_null),
        predictions=read_source(spark, source_dir, "predictions", nan_as_null=nan_as_null),
        lookups={t: read_source(spark, source_dir, t) for t, _, _ in schemas.LOOKUPS},
    )
