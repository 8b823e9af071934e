"""Profiling jobs over the parcels table and the extract.

Extract profiles read the saved extract of the source folder (built once,
see ``plans.extract.current_extract``), so each profile scans one table
instead of re-running the latest-sale selection and the lookup joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe import config, schemas
from parcelframe.functions.columns import is_missing
from parcelframe.operators import outliers, profile
from parcelframe.operators.quantiles import column_quantiles, exact_quantiles
from parcelframe.operators.small import broadcast_if_small
from parcelframe.plans.extract import current_extract, latest_predictions
from parcelframe.plans.extract_sql import with_extract
from parcelframe.sources.tables import read_source, read_sources

# ---------------------------------------------------------------------------
# Extract profiles


def summarize_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract column: type, non-missing count, shape and numeric statistics."""
    return profile.summarize(current_extract(spark, source_dir))


def row_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many extract rows miss each number of columns."""
    return profile.row_null_profile(current_extract(spark, source_dir))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and share of each extract column, in column order."""
    return profile.column_null_profile(current_extract(spark, source_dir))


def extract_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the extract."""
    return profile.table_shape(current_extract(spark, source_dir))


def land_use_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land-use description frequencies among one-unit extract rows, largest first."""
    ex = current_extract(spark, source_dir)
    return profile.value_counts(ex, "propertylandusedesc", where=F.col("unitcnt") == 1)


def distinct_heating_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct heating descriptions of the extract, NULL included."""
    return profile.distinct_values(current_extract(spark, source_dir), "heatingorsystemdesc")


def fireplace_flag_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of extract rows where 'flag is 1' agrees with 'count is missing'."""
    ex = current_extract(spark, source_dir)
    return profile.predicate_agreement(ex, F.col("fireplaceflag") == 1, F.col("fireplacecnt").isNull())


def target_by_land_use_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales count and logerror statistics per land-use description and sale month."""
    ex = current_extract(spark, source_dir).select(
        "propertylandusedesc", F.trunc("transactiondate", "month").alias("month"), "logerror")
    keys = ["propertylandusedesc", "month"]
    stats = ex.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_rows"),
                                  F.avg("logerror").alias("mean_logerror"),
                                  F.avg(F.abs("logerror")).alias("mean_abs_logerror"))
    present = ex.where(~is_missing("logerror", ex.schema["logerror"].dataType))
    med = exact_quantiles(present, keys, "logerror", [0.5], ["median_logerror"]).drop("n")
    joined = stats.join(med, [stats[k].eqNullSafe(med[k]) for k in keys], "left")
    return joined.select(*[stats[k] for k in keys], "num_rows", "mean_logerror",
                         "median_logerror", "mean_abs_logerror")


# ---------------------------------------------------------------------------
# Parcels profiles


def _parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "parcels")


def table_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type and non-missing count of each parcels column."""
    return profile.table_info(_parcels(spark, source_dir))


def describe_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe statistics of every numeric parcels column."""
    return profile.describe(_parcels(spark, source_dir))


def measure_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact Q1, Q3 and IQR of the key measures."""
    q = column_quantiles(_parcels(spark, source_dir), config.KEY_MEASURES, [0.25, 0.75], ["q1", "q3"])
    index = spark.createDataFrame([(c,) for c in config.KEY_MEASURES], "column_name string")
    return (F.broadcast(index).join(q, "column_name", "left")
            .select("column_name", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")))


def measure_mean_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and exact median of the key measures."""
    return profile.mean_median(_parcels(spark, source_dir), config.KEY_MEASURES)


def yearbuilt_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every most frequent build year."""
    return profile.modes(_parcels(spark, source_dir), "yearbuilt")


def zip_counts_missing_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels without a city per zip, largest first."""
    p = _parcels(spark, source_dir)
    return profile.value_counts(p, "regionidzip", where=F.col("regionidcity").isNull())


def zip_city_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zips whose most frequent city is tied, or which have no city at all."""
    p = _parcels(spark, source_dir).where(F.col("regionidzip").isNotNull())
    per_zip = p.groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(F.col("regionidcity").isNull()).alias("num_missing_city"))
    counts = (p.where(F.col("regionidcity").isNotNull())
              .groupBy("regionidzip", "regionidcity").agg(F.count(F.lit(1)).alias("_cnt")))
    top = counts.groupBy("regionidzip").agg(F.max("_cnt").alias("top_count"))
    tied = (counts.join(top, "regionidzip").where(F.col("_cnt") == F.col("top_count"))
            .groupBy("regionidzip", "top_count")
            .agg(F.array_sort(F.collect_list("regionidcity")).alias("tied_cities")))
    out = per_zip.join(tied, "regionidzip", "left").select(
        "regionidzip", "num_rows", "num_missing_city",
        F.coalesce(F.col("top_count"), F.lit(0)).cast("long").alias("top_count"),
        F.coalesce(F.col("tied_cities"), F.array().cast("array<bigint>")).alias("tied_cities"))
    return out.where((F.size("tied_cities") >= 2) | (F.size("tied_cities") == 0))


def null_profile_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing share of every parcels column within each county (NULL county is a group)."""
    return profile.null_profile_by_group(_parcels(spark, source_dir), "fips")


def approx_describe_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe statistics of the key measures with approximate quartiles, in one pass."""
    return profile.describe(_parcels(spark, source_dir), config.KEY_MEASURES, exact=False)


def approx_distinct_parcels_per_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct parcels, and distinct sold parcels, per zip."""
    p = _parcels(spark, source_dir).where(F.col("regionidzip").isNotNull()).select(
        "regionidzip", "parcelid")
    sold_ids = read_source(spark, source_dir, "predictions").select("parcelid").distinct()
    sold = p.join(sold_ids.withColumnRenamed("parcelid", "_sold"),
                  F.col("parcelid") == F.col("_sold"), "left")
    return sold.groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.approx_count_distinct("parcelid", 0.01).alias("approx_parcels"),
        F.approx_count_distinct("_sold", 0.01).alias("approx_sold"))


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the source defects the preparation handles, one row per check."""
    src = read_sources(spark, source_dir, nan_as_null=False)
    p, s = src.parcels, src.predictions
    doubles = [f.name for f in schemas.PARCELS.fields if f.dataType.typeName() == "double"]
    any_nan = None
    for c in doubles:
        term = F.coalesce(F.isnan(c), F.lit(False))
        any_nan = term if any_nan is None else any_nan | term
    repeated = (p.groupBy("parcelid").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).agg(F.sum("_n").alias("num_rows")))
    unknown = p.select(*schemas.LOOKUP_CODES)
    flags = []
    for i, (table, code, _) in enumerate(schemas.LOOKUPS):
        known = broadcast_if_small(src.lookups[table].select(F.col(code).alias(f"_k{i}")))
        unknown = unknown.join(known, F.col(code) == F.col(f"_k{i}"), "left")
        flags.append(F.col(code).isNotNull() & F.col(f"_k{i}").isNull())
    any_unknown = flags[0]
    for f in flags[1:]:
        any_unknown = any_unknown | f
    orphans = s.join(p.select("parcelid").distinct(), "parcelid", "left_anti")
    latest = latest_predictions(s)
    tied = (latest.groupBy("parcelid").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2).agg(F.sum("_n").alias("num_rows")))

    def one(name: str, table: str, counted: DataFrame) -> DataFrame:
        return counted.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                              F.coalesce(F.col("num_rows").cast("long"), F.lit(0).cast("long"))
                              .alias("num_rows"))

    def count_where(df: DataFrame, cond) -> DataFrame:
        return df.agg(F.count_if(cond).alias("num_rows"))

    parts = [
        one("repeated_parcelid", "parcels", repeated),
        one("no_location", "parcels",
            count_where(p, F.col("latitude").isNull() | F.col("longitude").isNull())),
        one("nan_value", "parcels", count_where(p, any_nan)),
        one("zero_divisor", "parcels",
            count_where(p, (F.col("lotsizesquarefeet") == 0) | (F.col("calculatedfinishedsquarefeet") == 0))),
        one("unknown_code", "parcels", count_where(unknown, any_unknown)),
        one("orphan_sale", "predictions", orphans.agg(F.count(F.lit(1)).alias("num_rows"))),
        one("null_date", "predictions", count_where(s, F.col("transactiondate").isNull())),
        one("tied_latest", "predictions", tied),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

def _union_per_column(columns, select_for) -> str:
    return "\nUNION ALL\n".join(select_for(i, c) for i, c in enumerate(columns))


_EXTRACT_FIELDS = schemas.EXTRACT.fields


def _missing_sql(f, alias="") -> str:
    col = f"{alias}{f.name}"
    if f.dataType.typeName() == "double":
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


COLUMN_NULL_PROFILE_SQL = with_extract(
    "SELECT columns, num_rows_missing, pct_rows_missing FROM (\n" + _union_per_column(
        _EXTRACT_FIELDS,
        lambda i, f: f"SELECT {i} AS pos, '{f.name}' AS columns, "
                     f"count_if({_missing_sql(f)}) AS num_rows_missing, "
                     f"count_if({_missing_sql(f)}) / count(*) AS pct_rows_missing FROM extract")
    + ") ORDER BY pos")

ROW_NULL_PROFILE_SQL = with_extract(
    "SELECT num_cols_missing, count(*) AS num_rows, "
    f"num_cols_missing / {len(_EXTRACT_FIELDS)} AS pct_cols_missing FROM ("
    "SELECT (" + " + ".join(f"{_missing_sql(f)}::BIGINT" for f in _EXTRACT_FIELDS)
    + ") AS num_cols_missing FROM extract) GROUP BY 1 ORDER BY 1")

EXTRACT_SHAPE_SQL = with_extract(
    f"SELECT count(*) AS num_rows, {len(_EXTRACT_FIELDS)}::INTEGER AS num_columns FROM extract")

LAND_USE_COUNTS_SQL = with_extract(
    "SELECT propertylandusedesc, count(*) AS num_rows FROM extract "
    "WHERE unitcnt = 1 AND propertylandusedesc IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1")

DISTINCT_HEATING_DESCRIPTIONS_SQL = with_extract(
    "SELECT DISTINCT heatingorsystemdesc FROM extract")

FIREPLACE_FLAG_AGREEMENT_SQL = with_extract(
    "SELECT avg(CASE WHEN coalesce(fireplaceflag = 1, false) = (fireplacecnt IS NULL) "
    "THEN 1.0 ELSE 0.0 END) * 100 AS agreement_pct FROM extract")

TARGET_BY_LAND_USE_MONTH_SQL = with_extract(
    "SELECT propertylandusedesc, date_trunc('month', transactiondate)::DATE AS month, "
    "count(*) AS num_rows, avg(logerror) AS mean_logerror, "
    "quantile_cont(logerror, 0.5) AS median_logerror, avg(abs(logerror)) AS mean_abs_logerror "
    "FROM extract GROUP BY 1, 2")


def _describe_sql(table: str, fields, quartiles=True) -> str:
    def one(i, f):
        x = f"CASE WHEN NOT {_missing_sql(f)} THEN {f.name}::DOUBLE END"
        return (f"SELECT {i} AS pos, '{f.name}' AS column_name, count({x}) AS count, "
                f"avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
                f"quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median, "
                f"quantile_cont({x}, 0.75) AS q3, max({x}) AS max FROM {table}")
    return _union_per_column(fields, one)


_NUMERIC_PARCELS = [f for f in schemas.PARCELS.fields if f.dataType.typeName() != "string"]
_NUMERIC_EXTRACT = [f for f in _EXTRACT_FIELDS if f.dataType.typeName() not in ("string", "date")]
_KEY_FIELDS = [schemas.PARCELS[c] for c in config.KEY_MEASURES]

DESCRIBE_MEASURES_SQL = (
    "SELECT column_name, count, mean, std, min, q1, median, q3, max FROM ("
    + _describe_sql("parcels", _NUMERIC_PARCELS) + ") ORDER BY pos")

MEASURE_QUARTILES_SQL = (
    "SELECT column_name, q1, q3, q3 - q1 AS iqr FROM ("
    + _describe_sql("parcels", _KEY_FIELDS) + ")")

MEASURE_MEAN_MEDIAN_SQL = (
    "SELECT column_name, mean, median FROM (" + _describe_sql("parcels", _KEY_FIELDS) + ")")

TABLE_INFO_SQL = "SELECT position, column_name, data_type, non_null FROM (" + _union_per_column(
    schemas.PARCELS.fields,
    lambda i, f: f"SELECT {i + 1}::INTEGER AS position, '{f.name}' AS column_name, "
                 f"'{f.dataType.simpleString()}' AS data_type, "
                 f"count_if(NOT {_missing_sql(f)}) AS non_null FROM parcels") + ")"

SUMMARIZE_EXTRACT_SQL = with_extract(
    "SELECT i.column_name, i.data_type, i.non_null, i.row_count, i.column_count, "
    "d.mean, d.std, d.min, d.q1, d.median, d.q3, d.max FROM (" + _union_per_column(
        _EXTRACT_FIELDS,
        lambda i, f: f"SELECT {i} AS pos, '{f.name}' AS column_name, "
                     f"'{f.dataType.simpleString()}' AS data_type, "
                     f"count_if(NOT {_missing_sql(f)}) AS non_null, count(*) AS row_count, "
                     f"{len(_EXTRACT_FIELDS)}::INTEGER AS column_count FROM extract")
    + ") i LEFT JOIN (" + _describe_sql("extract", _NUMERIC_EXTRACT)
    + ") d ON i.column_name = d.column_name ORDER BY i.pos")

YEARBUILT_MODES_SQL = """
WITH c AS (SELECT yearbuilt, count(*) AS num_rows FROM parcels
           WHERE yearbuilt IS NOT NULL GROUP BY 1)
SELECT yearbuilt, num_rows FROM c WHERE num_rows = (SELECT max(num_rows) FROM c)
"""

ZIP_COUNTS_MISSING_CITY_SQL = """
SELECT regionidzip, count(*) AS num_rows FROM parcels
WHERE regionidcity IS NULL AND regionidzip IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

ZIP_CITY_TIES_SQL = """
WITH z AS (SELECT regionidzip, count(*) AS num_rows, count_if(regionidcity IS NULL) AS num_missing_city
           FROM parcels WHERE regionidzip IS NOT NULL GROUP BY 1),
c AS (SELECT regionidzip, regionidcity, count(*) AS n FROM parcels
      WHERE regionidzip IS NOT NULL AND regionidcity IS NOT NULL GROUP BY 1, 2),
t AS (SELECT regionidzip, max(n) AS top FROM c GROUP BY 1),
tc AS (SELECT c.regionidzip, t.top, list(c.regionidcity ORDER BY c.regionidcity) AS cities
       FROM c JOIN t ON c.regionidzip = t.regionidzip AND c.n = t.top GROUP BY 1, 2)
SELECT z.regionidzip, z.num_rows, z.num_missing_city, coalesce(tc.top, 0) AS top_count,
       coalesce(tc.cities, []::BIGINT[]) AS tied_cities
FROM z LEFT JOIN tc ON z.regionidzip = tc.regionidzip
WHERE tc.cities IS NULL OR len(tc.cities) >= 2
"""

NULL_PROFILE_BY_COUNTY_SQL = _union_per_column(
    schemas.PARCELS.fields,
    lambda i, f: f"SELECT fips, '{f.name}' AS column_name, count(*) AS num_rows, "
                 f"count_if({_missing_sql(f)}) AS num_missing, "
                 f"count_if({_missing_sql(f)}) / count(*) AS pct_missing FROM parcels GROUP BY fips")

SOURCE_QUALITY_REPORT_SQL = f"""
WITH latest AS ({"SELECT p.* FROM predictions p JOIN (SELECT parcelid, max(transactiondate) AS d FROM predictions WHERE transactiondate IS NOT NULL GROUP BY 1) m ON p.parcelid = m.parcelid AND p.transactiondate = m.d"})
SELECT 'repeated_parcelid' AS check_name, 'parcels' AS table_name,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM parcels GROUP BY parcelid HAVING count(*) > 1)), 0)::BIGINT AS num_rows
UNION ALL SELECT 'no_location', 'parcels', count_if(latitude IS NULL OR longitude IS NULL) FROM parcels
UNION ALL SELECT 'nan_value', 'parcels', count_if({" OR ".join(f"coalesce(isnan({f.name}), false)" for f in schemas.PARCELS.fields if f.dataType.typeName() == "double")}) FROM parcels
UNION ALL SELECT 'zero_divisor', 'parcels', count_if(lotsizesquarefeet = 0 OR calculatedfinishedsquarefeet = 0) FROM parcels
UNION ALL SELECT 'unknown_code', 'parcels', count_if({" OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {t}))" for t, c, _ in schemas.LOOKUPS)}) FROM parcels
UNION ALL SELECT 'orphan_sale', 'predictions', count(*) FROM predictions WHERE parcelid NOT IN (SELECT parcelid FROM parcels)
UNION ALL SELECT 'null_date', 'predictions', count_if(transactiondate IS NULL) FROM predictions
UNION ALL SELECT 'tied_latest', 'predictions',
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM latest GROUP BY parcelid HAVING count(*) >= 2)), 0)::BIGINT
"""


def county_month_outlier_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of extract rows above an upper fence, per county and sale month.

    Fences are Q3 + 1.5 IQR of each key measure over the extract; a row counts
    when any of its present measures lies above its fence.  Shows whether
    trimming outliers would remove some counties or months more than others.
    """
    ex = current_extract(spark, source_dir)
    fences = outliers.fit_fences(ex, config.KEY_MEASURES, config.OUTLIER_K)
    above = None
    for c, f in fences.items():
        if f.fence is None:
            continue
        term = F.coalesce(F.col(c) > F.lit(f.fence), F.lit(False))
        above = term if above is None else above | term
    above = F.lit(False) if above is None else above
    return (ex.groupBy("fips", F.trunc("transactiondate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_rows"), F.count_if(above).alias("num_outlier_rows"))
            .withColumn("outlier_share", F.col("num_outlier_rows") / F.col("num_rows")))


COUNTY_MONTH_OUTLIER_RATES_SQL = with_extract(
    ", f AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS {c}"
        for c in config.KEY_MEASURES) + " FROM extract)\n"
    "SELECT fips, date_trunc('month', transactiondate)::DATE AS month, count(*) AS num_rows, "
    "count_if(" + " OR ".join(f"coalesce(e.{c} > f.{c}, false)" for c in config.KEY_MEASURES)
    + ") AS num_outlier_rows, "
    "count_if(" + " OR ".join(f"coalesce(e.{c} > f.{c}, false)" for c in config.KEY_MEASURES)
    + ") / count(*) AS outlier_share FROM extract e CROSS JOIN f GROUP BY 1, 2")
