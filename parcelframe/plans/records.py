"""Jobs over the parcel records as they come: repeated assessments, columns that say the
same, codes in use, what earlier sales in a zip tell about a sale, and homes whose value is
out of line with that of their neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe import config, schemas
from parcelframe.functions.columns import is_present, ratio_rounded
from parcelframe.operators import joins, missing, nearest, profile
from parcelframe.operators.small import broadcast_if_small
from parcelframe.plans.extract import source_key
from parcelframe.plans.extract_sql import PARCELS_CLEAN_SQL as _PC_SQL
from parcelframe.session import job_path
from parcelframe.sources import versioned
from parcelframe.sources.tables import read_source, read_sources

#: Measures that the source records twice: the column kept, and the one it is completed from.
DUPLICATE_COLUMNS = {
    "bathroomcnt": "calculatedbathnbr",
    "calculatedfinishedsquarefeet": "finishedsquarefeet12",
    "finishedfloor1squarefeet": "finishedsquarefeet50",
}


def consolidate_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per parcel: the newest assessment, its gaps filled from older ones; written.

    The newest is the one of the greatest assessment year, then of the greatest id.  Every
    column is filled on its own, so a row can combine several assessments.
    """
    merged = joins.newest_present(read_source(spark, source_dir, "parcels"), "parcelid", ["assessmentyear", "id"],
                                  count="num_records")
    path = versioned.write_version(merged, job_path(spark, "consolidated", source_key(spark, source_dir)))
    return spark.read.parquet(path).select(*schemas.PARCELS.fieldNames(), "num_records")


def fold_duplicate_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three measures completed from their duplicates; writes the parcels table without the duplicates."""
    parcels = read_source(spark, source_dir, "parcels")
    for target, duplicate in DUPLICATE_COLUMNS.items():
        parcels = missing.fill_from_column(parcels, target, duplicate)
    folded = parcels.drop(*DUPLICATE_COLUMNS.values())
    path = versioned.write_version(folded, job_path(spark, "folded", source_key(spark, source_dir)))
    return spark.read.parquet(path).select("id", *DUPLICATE_COLUMNS)


def parcel_codebook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every code in use in the code columns of the parcels, with its description and number of rows."""
    parcels = spark.read.parquet(f"{source_dir}/parcels.parquet")  # with whatever code columns it has
    counts = profile.value_counts_of(parcels, profile.columns_ending(parcels, "typeid"), "bigint")
    lookups = read_sources(spark, source_dir).lookups
    known = None
    for table, code, description in schemas.LOOKUPS:
        part = lookups[table].select(F.lit(code).alias("column_name"), F.col(code).alias("value"),
                                     F.col(description).alias("description"))
        known = part if known is None else known.union(part)
    return counts.join(broadcast_if_small(known), ["column_name", "value"], "left").select(
        "column_name", F.col("value").alias("code"), "description", "num_rows")


def zip_error_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each dated sale, the number and mean logerror of the sales in its zip on earlier dates.

    Sales are first summed per zip and date.  The running totals need only those sums, so a
    zip with a large part of all sales is as little work as any other.
    """
    parcels = read_source(spark, source_dir, "parcels")
    zips = parcels.groupBy("parcelid").agg(F.min_by(F.struct("regionidzip"), "id").getField("regionidzip").alias("regionidzip"))
    sales = read_source(spark, source_dir, "predictions").where("transactiondate is not null").join(zips, "parcelid", "left")
    history = joins.totals_before(sales.where(is_present("logerror", sales.schema["logerror"].dataType)),
                                  "regionidzip", "transactiondate", "logerror", sales)
    return history.select("id", "parcelid", "transactiondate", "regionidzip",
                          F.coalesce("num_before", F.lit(0)).cast("long").alias("num_earlier_sales"),
                          F.expr("try_divide(sum_before, num_before)").alias("mean_earlier_logerror"))


def value_against_neighbors(spark: SparkSession, source_dir: str, neighbors: int = 10) -> DataFrame:
    """Assessed value per square foot of each single-family home, and the median of the nearest homes'.

    A degree of longitude counts as four fifths of one of latitude, as it does at 37 degrees north.
    """
    parcels = read_source(spark, source_dir, "parcels").select(
        "id", "parcelid", "assessmentyear", "propertylandusetypeid", "latitude", "longitude", "taxvaluedollarcnt",
        "calculatedfinishedsquarefeet")
    merged = joins.newest_present(parcels, "parcelid", ["assessmentyear", "id"], count="num_records")
    homes = merged.where(F.col("propertylandusetypeid").isin(*config.SINGLE_FAMILY_LAND_USE)).select(
        F.col("parcelid").alias("id"), (5 * F.col("latitude")).alias("x"), (4 * F.col("longitude")).alias("y"),
        ratio_rounded(F.col("taxvaluedollarcnt"), F.col("calculatedfinishedsquarefeet")).alias("value")).dropna()
    found = nearest.nearest_values(homes, neighbors).withColumn("values", F.array_sort("values"))
    size = F.size("values")
    middle = [F.get("values", F.floor((size - i) / 2).cast("int")) for i in (0, 1)]
    return found.withColumn("neighbor_median", (middle[0] + middle[1]) / 2).select(
        F.col("id").alias("parcelid"), F.col("value").alias("taxdollar_per_strcturesqft"), "neighbor_median",
        F.try_divide("value", "neighbor_median").alias("value_ratio"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_NEWEST = "ORDER BY assessmentyear DESC NULLS LAST, id DESC"
CONSOLIDATE_PARCELS_SQL = (
    "SELECT max_by(id, (coalesce(assessmentyear, -1), id)) AS id, parcelid, " + ", ".join(
        f"first({c} {_NEWEST}) FILTER ({c} IS NOT NULL) AS {c}" for c in schemas.PARCELS.fieldNames()
        if c not in ("id", "parcelid")) + f", count(*) AS num_records FROM ({_PC_SQL}) p GROUP BY parcelid")

FOLD_DUPLICATE_COLUMNS_SQL = ("SELECT id, " + ", ".join(f"coalesce({a}, {b}) AS {a}" for a, b in DUPLICATE_COLUMNS.items())
                              + f" FROM ({_PC_SQL}) p")

_LOOKUP_OF = {code: (table, description) for table, code, description in schemas.LOOKUPS}


def _codes_sql(code: str) -> str:
    counts = f"SELECT {code} AS code, count(*) AS num_rows FROM parcels GROUP BY 1"
    if code not in _LOOKUP_OF:
        return f"SELECT '{code}' AS column_name, code, NULL::VARCHAR AS description, num_rows FROM ({counts}) c"
    table, description = _LOOKUP_OF[code]
    return (f"SELECT '{code}' AS column_name, c.code, l.{description} AS description, c.num_rows "
            f"FROM ({counts}) c LEFT JOIN {table} l ON c.code = l.{code}")


PARCEL_CODEBOOK_SQL = "\nUNION ALL ".join(_codes_sql(c) for c in schemas.PARCELS.fieldNames() if c.endswith("typeid"))

ZIP_ERROR_HISTORY_SQL = """
WITH z AS (SELECT parcelid, regionidzip FROM parcels QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY id) = 1),
s AS (SELECT p.id, p.parcelid, p.transactiondate, z.regionidzip, p.logerror
      FROM predictions p LEFT JOIN z ON p.parcelid = z.parcelid WHERE p.transactiondate IS NOT NULL),
h AS (SELECT *, count(*) FILTER (NOT isnan(logerror)) OVER w AS n, avg(logerror) FILTER (NOT isnan(logerror)) OVER w AS m
      FROM s WINDOW w AS (PARTITION BY regionidzip ORDER BY transactiondate
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT id, parcelid, transactiondate, regionidzip,
       CASE WHEN regionidzip IS NULL THEN 0 ELSE n END AS num_earlier_sales,
       CASE WHEN regionidzip IS NULL THEN NULL ELSE m END AS mean_earlier_logerror FROM h
"""

VALUE_AGAINST_NEIGHBORS_SQL = f"""
WITH h AS (SELECT parcelid, latitude, longitude,
                  round_even(taxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) * 100, 0) / 100 AS v
           FROM ({CONSOLIDATE_PARCELS_SQL}) c
           WHERE propertylandusetypeid IN {config.SINGLE_FAMILY_LAND_USE} AND latitude IS NOT NULL AND longitude IS NOT NULL),
k AS (SELECT * FROM h WHERE v IS NOT NULL),
n AS (SELECT a.parcelid, b.v FROM k a JOIN k b ON a.parcelid != b.parcelid
      QUALIFY row_number() OVER (PARTITION BY a.parcelid ORDER BY 25 * (a.latitude - b.latitude) ** 2
                                 + 16 * (a.longitude - b.longitude) ** 2, b.parcelid) <= 10),
m AS (SELECT parcelid, median(v) AS m FROM n GROUP BY parcelid)
SELECT k.parcelid, k.v AS taxdollar_per_strcturesqft, m.m AS neighbor_median, k.v / nullif(m.m, 0) AS value_ratio
FROM k LEFT JOIN m ON k.parcelid = m.parcelid
"""
