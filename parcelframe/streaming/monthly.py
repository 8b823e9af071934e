"""Monthly sales count and logerror per county, updated as sales stream in.

Each micro-batch looks up its parcels' county in a parcel -> county table that
lies in buckets of the parcel, aggregates itself to (county, month) partial sums, and adds
them to the previous batch's totals, written as the state of this batch.
Late rows simply add to their month.  A replayed batch recomputes its state
from the previous batch's, so the result is exact once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.session import list_subdirs
from parcelframe.sources import versioned
from parcelframe.streaming.buckets import Buckets

STATE_SCHEMA = T.StructType([
    T.StructField("fips", T.LongType(), True),
    T.StructField("month", T.DateType(), True),
    T.StructField("num_sales", T.LongType(), True),
    T.StructField("sum_logerror", T.DoubleType(), True),
])


def county_by_parcel(parcels: DataFrame) -> DataFrame:
    """Each parcel's county, taken from its lowest-id parcels row."""
    return parcels.groupBy("parcelid").agg(F.min_by(F.struct("fips"), "id").getField("fips").alias("fips"))


def write_county_map(parcels: DataFrame, root: str, buckets: int | None = None) -> Buckets:
    return Buckets.write(county_by_parcel(parcels), "parcelid", root, buckets, parcels)


def _state_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    earlier = [n for n in list_subdirs(spark, root)
               if n.startswith("batch=") and int(n.split("=", 1)[1]) < batch_id]
    for name in reversed(earlier):
        path = versioned.latest_complete(spark, f"{root}/{name}")
        if path:
            return spark.read.schema(STATE_SCHEMA).parquet(path)
    return None


def merge_batch(spark: SparkSession, batch: DataFrame, county_map: Buckets,
                root: str, batch_id: int) -> str:
    """Add one micro-batch of sales to the totals and write them as this batch's state."""
    sales = batch.where(F.col("transactiondate").isNotNull()).select("parcelid", "logerror",
                                                                     "transactiondate")
    part = (county_map.joined(sales, "left")
            .groupBy("fips", F.trunc("transactiondate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_sales"), F.sum("logerror").alias("sum_logerror")))
    prev = _state_before(spark, root, batch_id)
    merged = part if prev is None else prev.unionByName(part)
    totals = merged.groupBy("fips", "month").agg(F.sum("num_sales").alias("num_sales"),
                                                 F.sum("sum_logerror").alias("sum_logerror"))
    return versioned.write_version(totals.coalesce(1), f"{root}/batch={int(batch_id):012d}")


def run_monthly(stream: DataFrame, county_map: Buckets, root: str, checkpoint: str) -> None:
    spark = stream.sparkSession
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(spark, df, county_map, root, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Totals after the newest batch: fips, month, num_sales, mean and sum of logerror."""
    state = _state_before(spark, root, 10 ** 12)
    if state is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    return state.select("fips", "month", "num_sales",
                        (F.col("sum_logerror") / F.col("num_sales")).alias("mean_logerror"),
                        "sum_logerror")
