"""Reproducible train/validate/test assignment from a hash of the key.

``h`` is the first eight hex digits of ``md5('<seed>:<key>')`` read as an
unsigned integer over 2^32.  The label depends only on the key, so it is the
same on every run, partitioning and row order, and rows sharing a key share a
split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted


def split_hash(key: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def split_label(key: Column, seed: int = 333, train: float = 0.6, validate: float = 0.8) -> Column:
    h = split_hash(key, seed)
    return (F.when(h < F.lit(train), F.lit("train"))
            .when(h < F.lit(validate), F.lit("validate"))
            .otherwise(F.lit("test")))


def add_split(df: DataFrame, key: str, seed: int = 333, train: float = 0.6,
              validate: float = 0.8, name: str = "split") -> DataFrame:
    return df.withColumn(name, split_label(quoted(key), seed, train, validate))


SPLIT_SQL_TEMPLATE = (
    "CASE WHEN ('0x' || substr(md5('{seed}:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < {train} "
    "THEN 'train' WHEN ('0x' || substr(md5('{seed}:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0 "
    "< {validate} THEN 'validate' ELSE 'test' END")


def split_sql(key: str, seed: int = 333, train: float = 0.6, validate: float = 0.8) -> str:
    """The same label as DuckDB SQL, for reference queries."""
    return SPLIT_SQL_TEMPLATE.format(seed=seed, key=key, train=train, validate=validate)
