"""Outlier scores and trimming; the reproducible split."""

import duckdb
from pyspark.sql import functions as F

from parcelframe.operators import outliers
from parcelframe.operators.split import add_split, split_sql


def test_scores_keep_missing_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 100.0), (5, None)], "id long, x double")
    fences = outliers.fit_fences(df, ["x"], 1.5)
    assert (fences["x"].q1, fences["x"].q3) == (1.75, 27.25)
    scored = {r["id"]: r["x_outliers"] for r in outliers.add_scores(df, fences).collect()}
    assert scored[5] is None and scored[1] == 0.0
    assert scored[4] == 100.0 - (27.25 + 1.5 * 25.5)


def test_cutoffs_round_half_even_and_zero_means_no_limit(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (5.0,), (None,)], "s double")
    cut = outliers.derive_cutoffs(df, ["s"])
    assert cut == {"s": 2.0}  # (5 - 0) / 2 = 2.5 rounds to 2
    zero = spark.createDataFrame([(0.0, 1), (0.0, 2), (None, 3)], "s double, id long")
    kept = outliers.keep_below_cutoffs(zero, {"s": 0.0})
    assert sorted(r["id"] for r in kept.collect()) == [1, 2]
    strict = outliers.keep_below_cutoffs(df.withColumn("id", F.monotonically_increasing_id()), cut)
    assert strict.count() == 3


def test_split_is_deterministic_and_matches_sql(spark):
    ids = spark.range(1, 3001).select((F.col("id") * 7919 + 10000000).alias("parcelid"))
    a = {r["parcelid"]: r["split"] for r in add_split(ids.repartition(5), "parcelid").collect()}
    b = {r["parcelid"]: r["split"] for r in add_split(ids.coalesce(1), "parcelid").collect()}
    assert a == b
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM range(1, 3001) r(i)")
    sql = "SELECT i * 7919 + 10000000 AS parcelid FROM t"
    rows = con.execute(f"SELECT parcelid, {split_sql('parcelid')} FROM ({sql})").fetchall()
    assert dict(rows) == a
    shares = {s: list(a.values()).count(s) / len(a) for s in ("train", "validate", "test")}
    assert 0.55 < shares["train"] < 0.65 and 0.15 < shares["validate"] < 0.25
