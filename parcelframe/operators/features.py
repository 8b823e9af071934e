"""Derived features: flags, rounded ratios, threshold flags and one-hot columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.columns import flag, quoted, ratio_rounded


def flag_equals(df: DataFrame, column: str, value, name: str) -> DataFrame:
    """``name`` is 1 where ``column == value``, else 0 (missing gives 0)."""
    return df.withColumn(name, flag(quoted(column) == F.lit(value)))


def flag_greater(df: DataFrame, column: str, value, name: str) -> DataFrame:
    """``name`` is 1 where ``column > value``, else 0 (missing gives 0)."""
    return df.withColumn(name, flag(quoted(column) > F.lit(value)))


def add_ratio(df: DataFrame, numerator: str, denominator: str, name: str,
              decimals: int = 2) -> DataFrame:
    """Rounded ratio; NULL when a side is missing or the divisor is 0."""
    return df.withColumn(name, ratio_rounded(quoted(numerator), quoted(denominator), decimals))


def bools_to_int(df: DataFrame) -> DataFrame:
    """Every boolean column as 0/1 integers."""
    targets = {f.name: quoted(f.name).cast("int") for f in df.schema.fields
               if isinstance(f.dataType, T.BooleanType)}
    return df.withColumns(targets) if targets else df


def threshold_flags(df: DataFrame, column: str, cut, above_name: str, below_name: str) -> DataFrame:
    """Complementary flags for ``column >= cut`` and ``column < cut``; missing gives 0 in both."""
    c = quoted(column)
    return df.withColumns({above_name: flag(c >= F.lit(cut)), below_name: flag(c < F.lit(cut))})


def one_hot(df: DataFrame, column: str, categories: Mapping[str, str]) -> DataFrame:
    """One 0/1 column per category: ``{new column name: exact value}``."""
    c = quoted(column)
    return df.withColumns({name: flag(c == F.lit(value)) for name, value in categories.items()})


def add_parcel_features(df: DataFrame) -> DataFrame:
    """The five engineered parcel features.

    has_pool (pool count exactly 1), has_basement (basement area > 0),
    more_than_two_bath (bathrooms > 2), and assessed value per lot and per
    finished square foot rounded half to even to 2 decimals.
    """
    return df.withColumns({
        "has_pool": flag(F.col("poolcnt") == 1),
        "has_basement": flag(F.col("basementsqft") > 0),
        "taxdollar_per_lotsqft": ratio_rounded(F.col("taxvaluedollarcnt"), F.col("lotsizesquarefeet")),
        "taxdollar_per_strcturesqft": ratio_rounded(F.col("taxvaluedollarcnt"),
                                                    F.col("calculatedfinishedsquarefeet")),
        "more_than_two_bath": flag(F.col("bathroomcnt") > 2),
    })
