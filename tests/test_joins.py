"""Latest row per key, lookup attachment and null-aware joins."""

import datetime as dt

from pyspark.sql import functions as F

from parcelframe.operators.joins import (join_left_suffixed, join_lookups, join_semi_null_safe,
                                         latest_per_key)

D = dt.date


def test_latest_keeps_ties_and_skips_null_dates(spark):
    df = spark.createDataFrame(
        [(1, 10, D(2017, 1, 5)), (2, 10, D(2017, 3, 1)), (3, 10, D(2017, 3, 1)), (4, 10, None),
         (5, 11, None), (6, None, D(2017, 5, 1)), (7, 12, D(2017, 2, 2)), (8, 12, D(2017, 2, 2))],
        "id long, k long, d date")
    got = sorted(r["id"] for r in latest_per_key(df, "k", "d").collect())
    assert got == [2, 3, 7, 8]


def test_lookup_null_or_unknown_code_gives_null(spark):
    df = spark.createDataFrame([(1, 2), (2, 99), (3, None), (4, 13)], "id long, code long")
    # The description with a trailing blank and the value 'None' are kept as they are.
    dim = spark.createDataFrame([(2, "Central"), (13, "None"), (25, "Zoned ")], "code long, desc string")
    got = {r["id"]: r["desc"] for r in join_lookups(df, [(dim, "code", "desc")]).collect()}
    assert got == {1: "Central", 2: None, 3: None, 4: "None"}


def test_semi_join_matches_null_to_null_without_repeats(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 6), (4, 5)], "id long, z long")
    keys = spark.createDataFrame([(5,), (5,), (None,)], "z long")
    assert sorted(r["id"] for r in join_semi_null_safe(df, keys, "z", "z").collect()) == [1, 2, 4]


def test_suffixed_left_join(spark):
    left = spark.createDataFrame([(1, 5, 100), (2, None, None), (3, 7, None)], "id long, z long, c long")
    right = spark.createDataFrame([(5, 200)], "z long, c long")
    out = join_left_suffixed(left, right, "z", "z")
    assert out.columns == ["id", "z", "c_x", "c_y"]
    got = {r["id"]: (r["c_x"], r["c_y"]) for r in out.collect()}
    assert got == {1: (100, 200), 2: (None, None), 3: (None, None)}
    assert out.where(F.col("id") == 1).count() == 1


def test_extract_never_sorts_the_wide_parcels(spark, sf001):
    from parcelframe.plans.extract import build_extract
    from parcelframe.sources.tables import read_sources

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for sales that are too many to broadcast
    try:
        plan = build_extract(read_sources(spark, sf001, nan_as_null=True))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin [parcelid" in plan and "SortMergeJoin [parcelid" not in plan
