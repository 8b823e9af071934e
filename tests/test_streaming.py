"""Incremental jobs equal their batch results, also after a stop and resume."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from parcelframe import schemas
from parcelframe.operators.joins import latest_per_key
from parcelframe.streaming import monthly, upsert
from parcelframe.streaming.buckets import Buckets

D = dt.date

# Made-up sales: parcel 1 gets a later date, parcel 2 a same-date tie that
# arrives late, parcel 3 a late row with an earlier date, parcel 4 only NULL dates.
BATCHES = [
    [(1, 1, 0.1, D(2017, 1, 5)), (2, 2, 0.2, D(2017, 3, 1)), (3, 3, 0.3, D(2017, 6, 1)),
     (4, 4, 0.4, None)],
    [(5, 1, 0.5, D(2017, 2, 5)), (6, 3, 0.6, D(2017, 5, 1)), (7, 2, 0.7, D(2017, 3, 1))],
    [(8, 2, 0.8, D(2017, 3, 1)), (9, 1, 0.9, D(2017, 2, 5)), (10, 4, 1.0, None),
     (11, 5, 1.1, D(2017, 4, 4))],
]


def _feed(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.PREDICTIONS).coalesce(1).write.parquet(f"{folder}/b={i:03d}")


def _stream(spark, folder):
    return (spark.readStream.schema(schemas.PREDICTIONS).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _expected(spark, batches):
    rows = [r for b in batches for r in b]
    return sorted(tuple(r) for r in latest_per_key(
        spark.createDataFrame(rows, schemas.PREDICTIONS), "parcelid", "transactiondate").collect())


def test_monthly_counts_late_rows(spark):
    root = tempfile.mkdtemp(prefix="parcelframe-monthly-")
    _feed(spark, f"{root}/feed", BATCHES)
    parcels = spark.createDataFrame([(1, 1, 9101), (2, 2, 9103), (3, 3, None), (9, 1, 9105)],
                                    "id long, parcelid long, fips long")
    county = monthly.write_county_map(parcels, f"{root}/county", buckets=4)
    monthly.run_monthly(_stream(spark, f"{root}/feed"), county, f"{root}/state", f"{root}/ckpt")
    got = {(r["fips"], r["month"]): (r["num_sales"], round(r["sum_logerror"], 9))
           for r in monthly.current_monthly(spark, f"{root}/state").collect()}
    assert got == {(9101, D(2017, 1, 1)): (1, 0.1), (9101, D(2017, 2, 1)): (2, 1.4),
                   (9103, D(2017, 3, 1)): (3, 1.7), (None, D(2017, 6, 1)): (1, 0.3),
                   (None, D(2017, 5, 1)): (1, 0.6), (None, D(2017, 4, 1)): (1, 1.1)}


def test_upsert_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="parcelframe-upsert-")
    for i, rows in enumerate(BATCHES):
        batch = spark.createDataFrame(rows, schemas.PREDICTIONS).where(F.col("transactiondate").isNotNull())
        assert upsert.merge_batch(spark, root, batch, f"b{i}")
    again = spark.createDataFrame(BATCHES[1], schemas.PREDICTIONS)
    assert not upsert.merge_batch(spark, root, again, "b1")
    assert sorted(tuple(r) for r in upsert.current(spark, root).collect()) == _expected(spark, BATCHES)


def test_monthly_resumes_and_updates_months_with_late_rows(spark):
    root = tempfile.mkdtemp(prefix="parcelframe-monthly-resume-")
    parcels = spark.createDataFrame([(1, 1, 9101), (2, 2, 9103), (3, 3, 9105)],
                                    "id long, parcelid long, fips long")
    county = monthly.write_county_map(parcels, f"{root}/county", buckets=4)
    _feed(spark, f"{root}/feed", BATCHES[:2])
    monthly.run_monthly(_stream(spark, f"{root}/feed"), county, f"{root}/state", f"{root}/ckpt")
    # A late row for January arrives after the stop.
    late = [(12, 1, 0.25, D(2017, 1, 20))]
    spark.createDataFrame(late, schemas.PREDICTIONS).coalesce(1).write.parquet(f"{root}/feed/b=009")
    monthly.run_monthly(_stream(spark, f"{root}/feed"), county, f"{root}/state", f"{root}/ckpt")
    got = {(r["fips"], r["month"]): r["num_sales"] for r in monthly.current_monthly(spark, f"{root}/state").collect()}
    rows = [r for b in BATCHES[:2] for r in b] + late
    want = {}
    fips = {1: 9101, 2: 9103, 3: 9105}
    for _, pid, _, d in rows:
        if d is not None:
            key = (fips.get(pid), D(d.year, d.month, 1))
            want[key] = want.get(key, 0) + 1
    assert got == want


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_large_batches_move_to_the_buckets(spark):
    """The static table is neither shuffled nor sorted, and no row is lost or added."""
    static = spark.range(4000).select((F.col("id") * 2).alias("parcelid"), F.col("id").alias("x"))
    side = Buckets.write(static, "parcelid", tempfile.mkdtemp(prefix="parcelframe-buckets-"), 5, static)
    for rows in (3000, 20):  # of a batch of few rows only its own buckets are read
        batch = spark.range(rows).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("parcelid"), F.col("id").alias("y"))
        for how in ("inner", "left"):
            joined, want = side.joined(batch, how), batch.join(static, "parcelid", how)
            key = lambda r: [(x is not None, x) for x in r]
            assert sorted(map(tuple, joined.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
            plan = joined._jdf.queryExecution().sparkPlan().toString()
            prepared = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
            assert "SortMergeJoin" not in plan and prepared.count("Exchange") == 1
