"""Column expressions: missing values, flags, rounding, ratios."""

import math

from pyspark.sql import functions as F

from parcelframe.functions.columns import (flag, is_missing, missing_count, nans_to_nulls,
                                           ratio_rounded, round_half_even)


def test_round_half_even_matches_binary_doubles(spark):
    df = spark.createDataFrame([(1.015,), (0.545,), (2.5,), (3.5,), (-1.015,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[:2] == [1.01, 0.55]
    whole = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert whole[2:4] == [2.0, 4.0]
    assert got[4] == -1.01 and got[5] is None


def test_ratio_is_null_for_zero_or_missing_divisor(spark):
    df = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0), (None, 2.0), (3.0, None), (1.0, 3.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(ratio_rounded(F.col("a"), F.col("b"))).collect()]
    assert got == [2.5, None, None, None, 0.33]


def test_flags_never_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "p int")
    got = [r[0] for r in df.select(flag(F.col("p") == 1)).collect()]
    assert got == [1, 0, 0]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), None, "a"), (1.0, 2, None), (None, None, None)],
                               "x double, y int, s string")
    counts = [r[0] for r in df.select(missing_count(df)).collect()]
    assert counts == [2, 1, 3]
    flags = [r[0] for r in df.select(is_missing("x", df.schema["x"].dataType)).collect()]
    assert flags == [True, False, True]
    cleaned = nans_to_nulls(df).collect()
    assert cleaned[0]["x"] is None and cleaned[1]["x"] == 1.0


def test_nan_would_otherwise_pass_comparisons(spark):
    # Spark orders NaN above every number, which is why inputs are cleaned first.
    df = spark.createDataFrame([(float("nan"),)], "x double")
    assert df.select((F.col("x") > 0).alias("gt")).first()["gt"] is True
    assert nans_to_nulls(df).select((F.col("x") > 0).alias("gt")).first()["gt"] is None
    assert math.isnan(df.first()["x"])
