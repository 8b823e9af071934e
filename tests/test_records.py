"""Merging of repeated records, completing of duplicate columns, code counts and running totals on small rows."""

import datetime
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelframe import config
from parcelframe.operators import features, joins, missing, profile
from parcelframe.plans import extract, prepare

NAN = float("nan")


def test_each_column_takes_its_newest_present_value(spark):
    rows = [(1, 7, 2015, 1.0, "old"), (2, 7, 2016, NAN, None), (3, 7, 2016, None, ""), (4, 7, None, 9.0, "undated"),
            (5, 8, None, NAN, None), (6, None, 2000, 3.0, "x")]
    df = spark.createDataFrame(rows, "id long, parcelid long, year long, area double, text string")
    got = {r.parcelid: tuple(r) for r in joins.newest_present(df, "parcelid", ["year", "id"], "n").select(
        "parcelid", "id", "year", "area", "text", "n").collect()}
    assert got == {7: (7, 3, 2016, 1.0, "", 4), 8: (8, 5, None, None, None, 1), None: (None, 6, 2000, 3.0, "x", 1)}


def test_records_are_merged_before_the_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 as parcelid", "id as year", "cast(id as string) as text")
    merged = joins.newest_present(df, "parcelid", ["year", "id"], "n")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_max_by" in plan
    assert {(r.parcelid, r.text, r.n) for r in merged.collect()} == {(0, "998", 500), (1, "999", 500)}


def test_duplicate_column_only_fills_gaps(spark):
    df = spark.createDataFrame([(1.0, 2.0), (0.0, 2.0), (None, 2.0), (NAN, 2.0), (NAN, NAN), (None, None)], "a double, b double")
    assert [r.a for r in missing.fill_from_column(df, "a", "b").collect()] == [1.0, 0.0, 2.0, 2.0, None, None]


def test_codes_of_all_columns_are_counted_in_one_scan(spark):
    df = spark.createDataFrame([(1, 5, None), (1, None, None), (2, 5, None)], "xtypeid int, ytypeid long, typeid10 int")
    columns = profile.columns_ending(df, "typeid")
    assert columns == ["xtypeid", "ytypeid"]
    counts = profile.value_counts_of(df, columns, "bigint")
    assert counts._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [("xtypeid", 1, 2), ("xtypeid", 2, 1), ("ytypeid", 5, 2), ("ytypeid", None, 1)], key=str)


def test_totals_hold_strictly_earlier_rows_only(spark):
    rng = random.Random(0)
    day = lambda: datetime.date(2017, 1, rng.randrange(1, 9))
    rows = [(i, rng.choice([1, 1, 1, 2, None]), day(), rng.choice([1.0, 2.5, NAN])) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, zip long, day date, error double")
    out = joins.totals_before(df.where(~F.isnan("error")), "zip", "day", "error", df).collect()
    assert len(out) == len(rows)
    for r in out:
        past = [e for _, z, d, e in rows if z is not None and z == r.zip and d < r.day and not math.isnan(e)]
        assert (r.num_before or 0, r.sum_before or 0.0) == (len(past), sum(past))


def test_booleans_become_integers_and_missing_stays_missing(spark):
    df = spark.createDataFrame([(True, 5, "a"), (False, 6, None), (None, 7, "b")], "flag boolean, n long, text string")
    out = features.bools_to_int(df)
    assert out.schema["flag"].dataType.simpleString() == "int"
    assert [tuple(r) for r in out.collect()] == [(1, 5, "a"), (0, 6, None), (None, 7, "b")]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_parcel_record_has_its_outcome(spark, data):
    source = os.path.join(os.environ["TEST_DATA_DIR"], data)
    rows = prepare.trace_dropped_parcels(spark, source).toPandas()
    kept = prepare.model_ready_with_origin(spark, source).toPandas()
    pairs = lambda df, key: Counter(zip(df[key], df.logerror))
    assert pairs(rows[rows.outcome == "kept"], "id") == pairs(kept, "origin_id")
    parcels = spark.read.parquet(f"{source}/parcels.parquet").toPandas().set_index("id")
    sold = set(spark.read.parquet(f"{source}/predictions.parquet").where("transactiondate is not null").toPandas().parcelid)
    assert set(rows.id) == set(parcels.index)
    for r in rows.itertuples():
        p = parcels.loc[r.id]
        first = ("no_location" if p[["latitude", "longitude"]].isna().any() else "no_sale" if p.parcelid not in sold
                 else "land_use" if p.propertylandusetypeid not in config.SINGLE_FAMILY_LAND_USE else None)
        assert r.outcome == first if first else r.outcome in ("sparse", "outlier", "missing_measure", "incomplete", "kept")
    extract_rows = extract.current_extract(spark, source).count()
    assert (~rows.outcome.isin(["no_location", "no_sale"])).sum() == extract_rows
    # A row that a later step drops has passed the earlier ones, which its own values show.
    unknown = rows[rows.outcome == "missing_measure"].id.map(lambda i: parcels.loc[i, list(config.KEY_MEASURES)].isna().any()
                                                             or 0 in parcels.loc[i, list(config.KEY_MEASURES)].tolist())
    assert unknown.all()
