"""Preparation jobs: features, missing data, outliers, split and train-fitted fills,
ending in the model-ready table.

The model-ready table is built in the order that defines its result:

1. extract rows with a single-family land use; keys and redundant columns
   dropped; the five features derived; heating 'None' and hot-tub 0 filled;
   sparse columns (< 0.6 present) and then sparse rows (< 0.5) pruned,
2. upper-outlier scores fitted on those rows, rows trimmed by fixed cutoffs,
3. hash split on the parcel number,
4. medians, the build-year mode and the zip-to-city mapping fitted on train
   and applied to every split,
5. rows with any missing value dropped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe import config
from parcelframe import schemas as _schemas
from parcelframe.functions.columns import is_missing, missing_count
from parcelframe.operators import features, missing, outliers, profile
from parcelframe.operators.quantiles import column_quantiles
from parcelframe.operators.split import add_split
from parcelframe.operators.split import split_sql as _split_sql
from parcelframe.plans.extract import current_extract, source_key
from parcelframe.plans.extract_sql import EXTRACT_SQL as _EXTRACT_SQL
from parcelframe.plans.extract_sql import PARCELS_CLEAN_SQL as _PC_SQL
from parcelframe.session import job_path
from parcelframe.sources import versioned
from parcelframe.sources.tables import read_source

# ---------------------------------------------------------------------------
# Pipelines


def single_family(extract: DataFrame) -> DataFrame:
    return extract.where(F.col("propertylandusetypeid").isin(*config.SINGLE_FAMILY_LAND_USE))


def prepare(extract: DataFrame) -> DataFrame:
    """The cleaned, unsplit single-family table."""
    df = single_family(extract).drop(*config.PREPARE_DROP)
    df = features.flag_equals(df, "poolcnt", 1, "has_pool")
    df = features.flag_greater(df, "basementsqft", 0, "has_basement")
    df = missing.fill_constants(df, {"heatingorsystemdesc": "none", "hashottuborspa": 0})
    df = features.bools_to_int(df)
    return missing.prune_missing(df, config.COLUMN_PRESENT_SHARE, config.ROW_PRESENT_SHARE,
                                 keep=("parcelid",))


#: What the saved model-ready rows keep of the extract row they stem from, under these names.
ORIGIN = {"id": "origin_id", "transactiondate": "origin_date", "propertylandusedesc": "origin_land_use"}


def wrangle_features(extract: DataFrame) -> DataFrame:
    """Step 1 of the model-ready table: filtered, featured, filled and pruned.

    The ``ORIGIN`` columns are carried along and take no part in pruning, fits or fills.
    """
    return missing.prune_missing(_featured(single_family(extract)), config.COLUMN_PRESENT_SHARE,
                                 config.ROW_PRESENT_SHARE, keep=("parcelid", *ORIGIN.values()))


def _featured(extract: DataFrame) -> DataFrame:
    df = extract.withColumns({new: F.col(old) for old, new in ORIGIN.items()})
    df = df.drop(*config.PREPARE_DROP, *config.WRANGLE_DROP)
    df = features.add_parcel_features(df)
    df = missing.fill_constants(df, {"heatingorsystemdesc": "None", "hashottuborspa": 0})
    return features.bools_to_int(df)


def trim_wrangled(df: DataFrame) -> DataFrame:
    """Step 2: score the cutoff columns against fences fitted on ``df`` and trim."""
    cols = [c for c in config.WRANGLE_SCORE_CUTOFFS if c in df.columns]
    fences = outliers.fit_fences(df, cols, config.OUTLIER_K)
    scored = outliers.add_scores(df, fences)
    cutoffs = {c + outliers.SCORE_SUFFIX: config.WRANGLE_SCORE_CUTOFFS[c] for c in cols}
    kept = outliers.keep_below_cutoffs(scored, cutoffs, zero_means_no_limit=False)
    return kept.drop(*cutoffs)


def fit_and_fill(df: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Step 4: fit the fills on train rows (by default those of ``df``) and apply them to every row."""
    train = df.where(F.col("split") == "train") if train is None else train
    med_cols = [c for c in config.MEDIAN_FILL_COLUMNS if c in df.columns]
    out = missing.MedianFill.fit(train, med_cols).apply(df, as_double=True)
    if config.MODE_FILL_COLUMN in df.columns:
        out = missing.ModeFill.fit(train, config.MODE_FILL_COLUMN).apply(out)
    if "regionidcity" in df.columns and "regionidzip" in df.columns:
        city = missing.GroupModeFill.fit(train, "regionidzip", "regionidcity")
        out = city.apply(out)
    return out


def build_model_ready(extract: DataFrame, keep: list | None = None) -> DataFrame:
    """The model-ready rows of all three splits, with a ``split`` column.

    Every fit of a step reads the rows the previous step left, so the pruned
    rows and the split rows are persisted (memory, then disk) while they are
    fitted on.  Persisted frames are appended to ``keep`` for the caller to
    release once the result is written; without ``keep`` nothing is persisted.
    """
    def hold(df: DataFrame) -> DataFrame:
        if keep is None:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        keep.append(df)
        return df

    df = hold(wrangle_features(extract))
    df = trim_wrangled(df)
    df = hold(add_split(df, "parcelid", config.SPLIT_SEED, config.SPLIT_TRAIN, config.SPLIT_VALIDATE))
    df = fit_and_fill(df)
    return missing.drop_incomplete_rows(df, [c for c in df.columns if c not in ORIGIN.values()])


def trace_rows(extract: DataFrame) -> DataFrame:
    """Every extract row with the step that drops it: origin_id, parcelid, logerror, outcome.

    The fits are those of ``build_model_ready``, made on the same rows, but all rows go on to
    the end.  The first step that drops a row names its outcome.
    """
    keep = ("parcelid", *ORIGIN.values())
    df = _featured(extract.withColumn("_home", F.col("propertylandusetypeid").isin(*config.SINGLE_FAMILY_LAND_USE)))
    df = df.withColumn("_home", F.coalesce(F.col("_home") == 1, F.lit(False)))
    homes, _ = missing.drop_sparse_columns(df.where("_home").drop("_home"), config.COLUMN_PRESENT_SHARE, keep)
    measured = [c for c in homes.columns if c not in keep]
    df = df.select(*homes.columns, "_home").withColumn(
        "_sparse", missing.row_present_share(homes, measured) < F.lit(config.ROW_PRESENT_SHARE))
    cuts = {c: cut for c, cut in config.WRANGLE_SCORE_CUTOFFS.items() if c in homes.columns}
    df = outliers.add_scores(df, outliers.fit_fences(df.where("_home and not _sparse"), list(cuts), config.OUTLIER_K))
    scores = {c + outliers.SCORE_SUFFIX: cut for c, cut in cuts.items()}
    df = df.withColumns({"_over": F.exists(F.array(*[F.col(s) >= cut for s, cut in scores.items()]), lambda x: F.coalesce(x, F.lit(False))),
                         "_unknown": F.exists(F.array(*[F.col(s).isNull() for s in scores]), lambda x: x)})
    df = add_split(df.drop(*scores), "parcelid", config.SPLIT_SEED, config.SPLIT_TRAIN, config.SPLIT_VALIDATE)
    train = df.where("_home and not _sparse and not _over and not _unknown and split = 'train'")
    df = fit_and_fill(df, train)
    outcome = (F.when(~F.col("_home"), "land_use").when(F.col("_sparse"), "sparse").when(F.col("_over"), "outlier")
               .when(F.col("_unknown"), "missing_measure")
               .when(missing_count(df, ["parcelid", *measured]) > 0, "incomplete").otherwise("kept"))
    return df.select("origin_id", "parcelid", "logerror", outcome.alias("outcome"))


def model_ready_path(spark: SparkSession, source_dir: str, rebuild: bool = False) -> str:
    """Folder of the saved model-ready table of a source folder, built when absent.

    Saved partitioned by ``split``, so the train, validate and test tables are
    its three partition folders.  ``rebuild`` writes a new version that
    replaces the old one for every later reader.
    """
    root = job_path(spark, "model-ready", source_key(spark, source_dir))
    if not rebuild:
        hit = versioned.latest_complete(spark, root)
        if hit is not None:
            return hit
    held: list = []
    try:
        df = build_model_ready(current_extract(spark, source_dir), keep=held)
        return versioned.write_version(df, root, partition_by=("split",))
    finally:
        for frame in held:
            frame.unpersist()


def model_ready(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """The saved model-ready table (see ``model_ready_path``)."""
    return _read_model_ready(spark, model_ready_path(spark, source_dir, rebuild))


def _read_model_ready(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "split" and c not in ORIGIN.values()]
    return df.select(*cols, "split")


def model_ready_with_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved model-ready rows, each with the parcels id, sale date and land use of its extract row."""
    path = model_ready_path(spark, source_dir)
    rows = _read_model_ready(spark, path).drop("split").columns
    return spark.read.parquet(path).select(*rows, *ORIGIN.values(), "split")


# ---------------------------------------------------------------------------
# Jobs over the extract


def prepare_single_family(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, unsplit single-family table."""
    return prepare(current_extract(spark, source_dir))


def wrangle_model_ready(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and save the model-ready train, validate and test rows."""
    return model_ready(spark, source_dir, rebuild=True)


def trace_dropped_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every parcel record, and each of its latest sales, the step of the preparation that drops it."""
    extract = current_extract(spark, source_dir)
    parcels = read_source(spark, source_dir, "parcels").select("id", "parcelid", "latitude", "longitude")
    absent = parcels.join(extract.select("id"), "id", "left_anti")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    absent = absent.select("id", "parcelid", F.lit(None).cast("double").alias("logerror"),
                           F.when(located, "no_sale").otherwise("no_location").alias("outcome"))
    return trace_rows(extract).withColumnRenamed("origin_id", "id").unionByName(absent)


def rank_columns_by_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the prepared table from most to least missing."""
    return profile.rank_columns_by_nulls(prepare_single_family(spark, source_dir))


def fill_constants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract heating descriptions filled with 'None' and hot-tub flags with 0."""
    ex = current_extract(spark, source_dir)
    filled = missing.fill_constants(ex, {"heatingorsystemdesc": "None", "hashottuborspa": 0})
    return filled.select("id", "heatingorsystemdesc", "hashottuborspa")


# ---------------------------------------------------------------------------
# Jobs over the parcels table


def _parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "parcels", nan_as_null=True)


def _split_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_split(_parcels(spark, source_dir), "parcelid", config.SPLIT_SEED,
                     config.SPLIT_TRAIN, config.SPLIT_VALIDATE)


def derive_parcel_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five engineered features for every parcel."""
    return features.add_parcel_features(_parcels(spark, source_dir)).select(
        "id", "has_pool", "has_basement", "more_than_two_bath",
        "taxdollar_per_lotsqft", "taxdollar_per_strcturesqft")


def size_threshold_flags(spark: SparkSession, source_dir: str, cut: int = config.SIZE_CUT) -> DataFrame:
    """Flags for finished area at or above, and below, the cut."""
    df = features.threshold_flags(_parcels(spark, source_dir), "calculatedfinishedsquarefeet", cut,
                                  "above_or_equal_3ksqft", "below_3ksqft")
    return df.select("id", "above_or_equal_3ksqft", "below_3ksqft")


def row_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and present share of each parcels row."""
    p = _parcels(spark, source_dir)
    return p.select("id", missing_count(p).cast("int").alias("num_missing"),
                    missing.row_present_share(p, p.columns).alias("present_share"))


def drop_sparse_columns(spark: SparkSession, source_dir: str,
                        threshold: float = config.COLUMN_PRESENT_SHARE) -> DataFrame:
    """Which parcels columns reach the present share; writes the narrowed table."""
    p = _parcels(spark, source_dir)
    narrowed, shares = missing.drop_sparse_columns(p, threshold)
    versioned.write_version(narrowed, job_path(spark, "sparse-columns", source_key(spark, source_dir)))
    rows = [(c, s, s is not None and s >= threshold) for c, s in shares.items()]
    return spark.createDataFrame(rows, "column_name string, present_share double, kept boolean")


def drop_sparse_rows(spark: SparkSession, source_dir: str,
                     threshold: float = config.ROW_PRESENT_SHARE) -> DataFrame:
    """Parcels rows whose present share over all columns reaches the threshold."""
    p = _parcels(spark, source_dir)
    share = missing.row_present_share(p, p.columns)
    return p.select("id", "parcelid", share.alias("present_share")).where(
        F.col("present_share") >= F.lit(threshold))


def prune_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse parcels columns dropped, then rows sparse over the kept columns; writes it."""
    p = _parcels(spark, source_dir)
    narrowed, _ = missing.drop_sparse_columns(p, config.COLUMN_PRESENT_SHARE)
    kept = narrowed.columns
    pruned = missing.drop_sparse_rows(narrowed, config.ROW_PRESENT_SHARE, kept)
    path = versioned.write_version(pruned, job_path(spark, "pruned", source_key(spark, source_dir)))
    saved = spark.read.parquet(path)
    return saved.select("id", F.lit(len(kept)).cast("int").alias("num_kept_columns"),
                        missing.row_present_share(saved, kept).alias("present_share"))


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels rows complete in the ten model columns."""
    cols = ["id", "parcelid", "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet",
            "lotsizesquarefeet", "taxvaluedollarcnt", "yearbuilt", "regionidzip", "regionidcity"]
    return missing.drop_incomplete_rows(_parcels(spark, source_dir).select(*cols))


def split_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible 60/20/20 assignment keyed on the parcel number."""
    return _split_parcels(spark, source_dir).select("id", "parcelid", "split")


def impute_median(spark: SparkSession, source_dir: str, exact: bool = True) -> DataFrame:
    """Seven measures filled in every split with their train medians, as doubles."""
    df = _split_parcels(spark, source_dir)
    fill = missing.MedianFill.fit(df.where(F.col("split") == "train"),
                                  config.MEDIAN_FILL_COLUMNS, exact=exact)
    return fill.apply(df, as_double=True).select("id", "split", *config.MEDIAN_FILL_COLUMNS)


def approx_median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``impute_median`` with approximate train medians."""
    return impute_median(spark, source_dir, exact=False)


def impute_yearbuilt_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing build years filled with the most frequent train year."""
    df = _split_parcels(spark, source_dir)
    fill = missing.ModeFill.fit(df.where(F.col("split") == "train"), "yearbuilt")
    return fill.apply(df).select("id", "split", "yearbuilt")


def _city_fill(df: DataFrame) -> missing.GroupModeFill:
    return missing.GroupModeFill.fit(df.where(F.col("split") == "train"), "regionidzip", "regionidcity")


def impute_city_from_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cities filled with the most frequent train city of the zip."""
    df = _split_parcels(spark, source_dir)
    return (_city_fill(df).apply(df, filled_flag="filled")
            .select("id", "split", "regionidzip", "regionidcity", "filled"))


def fit_zip_city_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """The train zip-to-city mapping; written for reuse on new rows."""
    mapping = _city_fill(_split_parcels(spark, source_dir)).mapping
    path = versioned.write_version(mapping, job_path(spark, "zip-city", source_key(spark, source_dir)))
    return spark.read.parquet(path).select("zips", "most_regionid", "num_rows")


def imputation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values supplied by each train-fitted fill per split, and the fill value."""
    df = _split_parcels(spark, source_dir)
    train = df.where(F.col("split") == "train")
    med = missing.MedianFill.fit(train, config.MEDIAN_FILL_COLUMNS)
    mode = missing.ModeFill.fit(train, "yearbuilt")
    city = _city_fill(df)
    cols = list(config.MEDIAN_FILL_COLUMNS) + ["yearbuilt", "regionidcity"]
    marked = df.withColumns({"_b_" + c: is_missing(c, df.schema[c].dataType) for c in cols})
    filled = city.apply(mode.apply(med.apply(marked, as_double=True)))
    agg = filled.groupBy("split").agg(
        F.count(F.lit(1)).alias("num_rows"),
        *[F.count_if(F.col("_b_" + c)).alias("_mb_" + c) for c in cols],
        *[F.count_if(is_missing(c, filled.schema[c].dataType)).alias("_ma_" + c) for c in cols])
    values = {**{c: med.medians[c] for c in config.MEDIAN_FILL_COLUMNS},
              "yearbuilt": None if mode.value is None else float(mode.value), "regionidcity": None}
    lines = F.array(*[F.struct(
        F.lit(c).alias("column_name"), "split", "num_rows", F.col("_mb_" + c).alias("num_missing_before"),
        (F.col("_mb_" + c) - F.col("_ma_" + c)).alias("num_filled"), F.col("_ma_" + c).alias("num_missing_after"),
        F.lit(values[c]).cast("double").alias("fill_value")) for c in cols])
    return agg.select(F.explode(lines).alias("line")).select("line.*")


def _scored_parcels(spark: SparkSession, source_dir: str):
    p = _parcels(spark, source_dir)
    fences = outliers.fit_fences(p, config.KEY_MEASURES, config.OUTLIER_K)
    return p, fences, outliers.add_scores(p, fences)


def _score_names() -> list[str]:
    return [c + outliers.SCORE_SUFFIX for c in config.KEY_MEASURES]


def outlier_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper-outlier score of the key measures per parcel."""
    _, _, scored = _scored_parcels(spark, source_dir)
    return scored.select("id", *_score_names())


def outlier_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived removal cutoff per score column."""
    _, _, scored = _scored_parcels(spark, source_dir)
    cut = outliers.derive_cutoffs(scored, _score_names())
    return spark.createDataFrame([(c, cut[c]) for c in _score_names()],
                                 "rows_to_remove string, threshold double")


def trim_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels whose scores are all strictly below their derived cutoffs."""
    _, _, scored = _scored_parcels(spark, source_dir)
    cut = outliers.derive_cutoffs(scored, _score_names())
    return outliers.keep_below_cutoffs(scored, cut).select("id", "parcelid")


def outlier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per measure: quartiles, fence, missing and above-fence counts, cutoff and trim count."""
    _, fences, scored = _scored_parcels(spark, source_dir)
    names = _score_names()
    cut = outliers.derive_cutoffs(scored, names)
    aggs = []
    for i, (c, s) in enumerate(zip(config.KEY_MEASURES, names)):
        limit = cut[s]
        at_or_above = (F.count_if(F.col(s) >= F.lit(limit)) if limit else F.lit(0).cast("long"))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_m{i}"),
                 F.count_if(F.col(s) > 0).alias(f"_a{i}"), at_or_above.alias(f"_c{i}")]
    row = scored.agg(*aggs).first()
    rows = [(c, fences[c].q1, fences[c].q3, fences[c].fence, row[f"_m{i}"], row[f"_a{i}"],
             cut[s], row[f"_c{i}"]) for i, (c, s) in enumerate(zip(config.KEY_MEASURES, names))]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, q3 double, fence double, num_missing bigint, "
              "num_above_fence bigint, cutoff double, num_at_or_above_cutoff bigint")


def approx_outlier_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper fences of the key measures from approximate quartiles; null for a measure without values."""
    return approx_fences(_parcels(spark, source_dir))


def approx_fences(parcels: DataFrame) -> DataFrame:
    q = column_quantiles(parcels, config.KEY_MEASURES, [0.25, 0.75], ["q1", "q3"], exact=False)
    measures = parcels.sparkSession.createDataFrame([(c,) for c in config.KEY_MEASURES], "column_name string")
    q = F.broadcast(measures).join(q, "column_name", "left")
    return q.select("column_name", F.coalesce("n", F.lit(0).cast("long")).alias("num_present"), "q1", "q3",
                    (F.col("q3") + F.lit(config.OUTLIER_K) * (F.col("q3") - F.col("q1"))).alias("fence"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Pruned column sets are data-dependent; the SQL
# states the columns that survive on the property data.

_LAND_USE = ", ".join(map(str, config.SINGLE_FAMILY_LAND_USE))
_SPLIT = _split_sql("parcelid", config.SPLIT_SEED, config.SPLIT_TRAIN, config.SPLIT_VALIDATE)


def _present_sum(cols) -> str:
    return "(" + " + ".join(f"({c} IS NOT NULL)::INT" for c in cols) + ")"


def _ratio(num: str, den: str) -> str:
    return f"round_even({num} / NULLIF({den}, 0) * 100, 0) / 100"


def _score(col: str, fence: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE greatest({col} - {fence}, 0) END"


_PREPARED_COLS = [
    "parcelid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedfinishedsquarefeet",
    "fips", "hashottuborspa", "latitude", "longitude", "lotsizesquarefeet",
    "propertycountylandusecode", "rawcensustractandblock", "censustractandblock", "regionidcounty",
    "regionidcity", "regionidzip", "roomcnt", "yearbuilt", "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount", "assessmentyear", "logerror",
    "transactiondate", "heatingorsystemdesc", "propertylandusedesc", "has_pool", "has_basement"]


def _prepared_select(heating_fill: str, extra: dict[str, str], drop: tuple[str, ...]) -> str:
    exprs = {c: c for c in _PREPARED_COLS if c not in drop}
    exprs["heatingorsystemdesc"] = f"coalesce(heatingorsystemdesc, '{heating_fill}')"
    exprs["hashottuborspa"] = "coalesce(hashottuborspa, 0)"
    exprs["has_pool"] = "CASE WHEN poolcnt = 1 THEN 1 ELSE 0 END"
    exprs["has_basement"] = "CASE WHEN basementsqft > 0 THEN 1 ELSE 0 END"
    exprs.update(extra)
    return ", ".join(f"{e} AS {c}" for c, e in exprs.items())


PREPARE_SINGLE_FAMILY_SQL = f"""
WITH ex AS ({_EXTRACT_SQL}),
s AS (SELECT {_prepared_select("none", {}, ())} FROM ex WHERE propertylandusetypeid IN ({_LAND_USE}))
SELECT * FROM s WHERE {_present_sum(_PREPARED_COLS[1:])} / {len(_PREPARED_COLS) - 1}.0 >= 0.5
"""

RANK_COLUMNS_BY_NULLS_SQL = f"""
WITH p AS ({PREPARE_SINGLE_FAMILY_SQL}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS columns, count_if({c} IS NULL) AS num_rows_missing FROM p"
                          for c in _PREPARED_COLS)})
SELECT (row_number() OVER (ORDER BY num_rows_missing DESC, columns))::INTEGER AS rank,
       columns, num_rows_missing FROM c
"""

_WRANGLE_FEATURES = {
    "taxdollar_per_lotsqft": _ratio("taxvaluedollarcnt", "lotsizesquarefeet"),
    "taxdollar_per_strcturesqft": _ratio("taxvaluedollarcnt", "calculatedfinishedsquarefeet"),
    "more_than_two_bath": "CASE WHEN bathroomcnt > 2 THEN 1 ELSE 0 END",
}
_WRANGLE_COLS = ([c for c in _PREPARED_COLS if c not in config.WRANGLE_DROP]
                 + list(_WRANGLE_FEATURES))
_CUT_COLS = list(config.WRANGLE_SCORE_CUTOFFS)
_FILL_COLS = config.MEDIAN_FILL_COLUMNS


def _filled(c: str) -> str:
    if c in _FILL_COLS:
        return f"coalesce(s.{c}::DOUBLE, m.{c})"
    if c == "yearbuilt":
        return "coalesce(s.yearbuilt, yb.yearbuilt)"
    if c == "regionidcity":
        return "coalesce(s.regionidcity, mp.city)"
    return f"s.{c}"


MODEL_READY_WITH_ORIGIN_SQL = f"""
WITH ex AS ({_EXTRACT_SQL}),
s1 AS (SELECT {_prepared_select("None", _WRANGLE_FEATURES, config.WRANGLE_DROP)},
              {", ".join(f"{old} AS {new}" for old, new in ORIGIN.items())}
       FROM ex WHERE propertylandusetypeid IN ({_LAND_USE})),
s1p AS (SELECT * FROM s1 WHERE {_present_sum(_WRANGLE_COLS[1:])} / {len(_WRANGLE_COLS) - 1}.0 >= 0.5),
f AS (SELECT {", ".join(f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS {c}"
                         for c in _CUT_COLS)} FROM s1p),
s2 AS (SELECT s1p.* FROM s1p, f WHERE {" AND ".join(f"{_score('s1p.' + c, 'f.' + c)} < {v}"
                                                      for c, v in config.WRANGLE_SCORE_CUTOFFS.items())}),
s3 AS (SELECT *, {_SPLIT} AS split FROM s2),
m AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _FILL_COLS)}
      FROM s3 WHERE split = 'train'),
yb AS (SELECT yearbuilt FROM s3 WHERE split = 'train' AND yearbuilt IS NOT NULL
       GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1),
zips AS (SELECT DISTINCT regionidzip FROM s3
         WHERE split = 'train' AND regionidcity IS NULL AND regionidzip IS NOT NULL),
cc AS (SELECT regionidzip, regionidcity, count(*) AS n FROM s3
       WHERE split = 'train' AND regionidzip IS NOT NULL AND regionidcity IS NOT NULL GROUP BY 1, 2),
mp AS (SELECT cc.regionidzip, min(cc.regionidcity) AS city FROM cc
       JOIN (SELECT regionidzip, max(n) AS top FROM cc GROUP BY 1) t
         ON cc.regionidzip = t.regionidzip AND cc.n = t.top
       WHERE cc.regionidzip IN (SELECT regionidzip FROM zips) GROUP BY 1),
s4 AS (SELECT {", ".join(f"{_filled(c)} AS {c}" for c in _WRANGLE_COLS)}, {", ".join(ORIGIN.values())}, s.split
       FROM s3 s CROSS JOIN m LEFT JOIN yb ON true LEFT JOIN mp ON s.regionidzip = mp.regionidzip)
SELECT * FROM s4 WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _WRANGLE_COLS)}
"""
WRANGLE_MODEL_READY_SQL = f"SELECT {', '.join(_WRANGLE_COLS)}, split FROM ({MODEL_READY_WITH_ORIGIN_SQL}) m"

FILL_CONSTANTS_SQL = f"""
SELECT id, coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc,
       coalesce(hashottuborspa, 0) AS hashottuborspa FROM ({_EXTRACT_SQL}) x
"""

DERIVE_PARCEL_FEATURES_SQL = f"""
SELECT id, CASE WHEN poolcnt = 1 THEN 1 ELSE 0 END AS has_pool,
       CASE WHEN basementsqft > 0 THEN 1 ELSE 0 END AS has_basement,
       CASE WHEN bathroomcnt > 2 THEN 1 ELSE 0 END AS more_than_two_bath,
       {_ratio("taxvaluedollarcnt", "lotsizesquarefeet")} AS taxdollar_per_lotsqft,
       {_ratio("taxvaluedollarcnt", "calculatedfinishedsquarefeet")} AS taxdollar_per_strcturesqft
FROM ({_PC_SQL}) p
"""

SIZE_THRESHOLD_FLAGS_SQL = f"""
SELECT id, CASE WHEN calculatedfinishedsquarefeet >= {config.SIZE_CUT} THEN 1 ELSE 0 END AS above_or_equal_3ksqft,
       CASE WHEN calculatedfinishedsquarefeet < {config.SIZE_CUT} THEN 1 ELSE 0 END AS below_3ksqft
FROM ({_PC_SQL}) p
"""

_ALL = _schemas.PARCELS.fieldNames()
_NPARCEL = len(_ALL)

ROW_COMPLETENESS_SQL = f"""
SELECT id, ({_NPARCEL} - {_present_sum(_ALL)})::INTEGER AS num_missing,
       {_present_sum(_ALL)} / {_NPARCEL}.0 AS present_share
FROM ({_PC_SQL}) p
"""

DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) / count(*) AS present_share, "
    f"count({c}) / count(*) >= {config.COLUMN_PRESENT_SHARE} AS kept FROM ({_PC_SQL}) p"
    for c in _ALL)

DROP_SPARSE_ROWS_SQL = f"""
SELECT id, parcelid, {_present_sum(_ALL)} / {_NPARCEL}.0 AS present_share FROM ({_PC_SQL}) p
WHERE {_present_sum(_ALL)} / {_NPARCEL}.0 >= {config.ROW_PRESENT_SHARE}
"""

PRUNE_MISSING_SQL = f"""
WITH p AS ({_PC_SQL}),
k AS (SELECT {", ".join(f"(count({c}) / count(*) >= {config.COLUMN_PRESENT_SHARE})::INT AS k_{c}" for c in _ALL)}
      FROM p),
r AS (SELECT p.id, ({" + ".join(f"k.k_{c}" for c in _ALL)})::INTEGER AS num_kept_columns,
             ({" + ".join(f"k.k_{c} * ({c} IS NOT NULL)::INT" for c in _ALL)}) AS present
      FROM p CROSS JOIN k)
SELECT id, num_kept_columns, present / num_kept_columns AS present_share FROM r
WHERE present / num_kept_columns >= {config.ROW_PRESENT_SHARE}
"""

_TEN = ["id", "parcelid", "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet",
        "lotsizesquarefeet", "taxvaluedollarcnt", "yearbuilt", "regionidzip", "regionidcity"]
DROP_INCOMPLETE_ROWS_SQL = (f"SELECT {', '.join(_TEN)} FROM ({_PC_SQL}) p WHERE "
                            + " AND ".join(f"{c} IS NOT NULL" for c in _TEN))

SPLIT_PARCELS_SQL = f"SELECT id, parcelid, {_SPLIT} AS split FROM parcels"

_SPLIT_PC = f"SELECT *, {_SPLIT} AS split FROM ({_PC_SQL}) p"

IMPUTE_MEDIAN_SQL = f"""
WITH s AS ({_SPLIT_PC}),
m AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _FILL_COLS)} FROM s WHERE split = 'train')
SELECT s.id, s.split, {", ".join(f"coalesce(s.{c}::DOUBLE, m.{c}) AS {c}" for c in _FILL_COLS)}
FROM s CROSS JOIN m
"""

IMPUTE_YEARBUILT_MODE_SQL = f"""
WITH s AS ({_SPLIT_PC}),
yb AS (SELECT yearbuilt FROM s WHERE split = 'train' AND yearbuilt IS NOT NULL
       GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1)
SELECT s.id, s.split, coalesce(s.yearbuilt, yb.yearbuilt) AS yearbuilt FROM s LEFT JOIN yb ON true
"""

FIT_ZIP_CITY_MAPPING_SQL = f"""
WITH s AS ({_SPLIT_PC}),
zips AS (SELECT DISTINCT regionidzip FROM s
         WHERE split = 'train' AND regionidcity IS NULL AND regionidzip IS NOT NULL),
cc AS (SELECT regionidzip, regionidcity, count(*) AS n FROM s
       WHERE split = 'train' AND regionidzip IS NOT NULL AND regionidcity IS NOT NULL GROUP BY 1, 2)
SELECT cc.regionidzip AS zips, min(cc.regionidcity) AS most_regionid, max(cc.n) AS num_rows FROM cc
JOIN (SELECT regionidzip, max(n) AS top FROM cc GROUP BY 1) t
  ON cc.regionidzip = t.regionidzip AND cc.n = t.top
WHERE cc.regionidzip IN (SELECT regionidzip FROM zips) GROUP BY 1
"""

IMPUTE_CITY_FROM_ZIP_SQL = f"""
WITH s AS ({_SPLIT_PC}), mp AS ({FIT_ZIP_CITY_MAPPING_SQL})
SELECT s.id, s.split, s.regionidzip, coalesce(s.regionidcity, mp.most_regionid) AS regionidcity,
       (s.regionidcity IS NULL AND mp.most_regionid IS NOT NULL) AS filled
FROM s LEFT JOIN mp ON s.regionidzip = mp.zips
"""

_FENCES_SQL = ("SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS f_{c}"
    for c in config.KEY_MEASURES) + " FROM pc")

OUTLIER_SCORES_SQL = f"""
WITH pc AS ({_PC_SQL}), f AS ({_FENCES_SQL})
SELECT pc.id, {", ".join(f"{_score('pc.' + c, 'f.f_' + c)} AS {c}_outliers" for c in config.KEY_MEASURES)}
FROM pc CROSS JOIN f
"""

_CUTOFFS_SQL = f"""
WITH sc AS ({OUTLIER_SCORES_SQL})
{" UNION ALL ".join(f"SELECT '{c}_outliers' AS rows_to_remove, "
                    f"round_even((max({c}_outliers) - quantile_cont({c}_outliers, 0.75)) / 2, 0) AS threshold FROM sc"
                    for c in config.KEY_MEASURES)}
"""
OUTLIER_CUTOFFS_SQL = _CUTOFFS_SQL

TRIM_OUTLIERS_SQL = f"""
WITH sc AS ({OUTLIER_SCORES_SQL}), cut AS ({_CUTOFFS_SQL}),
cw AS (SELECT {", ".join(f"max(CASE WHEN rows_to_remove = '{c}_outliers' THEN threshold END) AS {c}"
                         for c in config.KEY_MEASURES)} FROM cut)
SELECT p.id, p.parcelid FROM sc JOIN parcels p ON sc.id = p.id CROSS JOIN cw
WHERE {" AND ".join(f"sc.{c}_outliers IS NOT NULL AND (cw.{c} = 0 OR sc.{c}_outliers < cw.{c})"
                    for c in config.KEY_MEASURES)}
"""

OUTLIER_REPORT_SQL = f"""
WITH pc AS ({_PC_SQL}), f AS ({_FENCES_SQL}), sc AS ({OUTLIER_SCORES_SQL}), cut AS ({_CUTOFFS_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, any_value(f.q1_{c}) AS q1, any_value(f.q3_{c}) AS q3, "
    f"any_value(f.f_{c}) AS fence, count_if(pc.{c} IS NULL) AS num_missing, "
    f"count_if(sc.{c}_outliers > 0) AS num_above_fence, "
    f"(SELECT threshold FROM cut WHERE rows_to_remove = '{c}_outliers') AS cutoff, "
    f"count_if((SELECT threshold FROM cut WHERE rows_to_remove = '{c}_outliers') > 0 "
    f"AND sc.{c}_outliers >= (SELECT threshold FROM cut WHERE rows_to_remove = '{c}_outliers')) "
    f"AS num_at_or_above_cutoff FROM pc JOIN sc ON pc.id = sc.id CROSS JOIN f"
    for c in config.KEY_MEASURES)}
"""


def _audit_sql() -> str:
    parts = []
    for c in _FILL_COLS:
        parts.append(
            f"SELECT '{c}' AS column_name, s.split, count(*) AS num_rows, count_if(s.{c} IS NULL) AS num_missing_before, "
            f"CASE WHEN any_value(m.{c}) IS NULL THEN 0 ELSE count_if(s.{c} IS NULL) END AS num_filled, "
            f"CASE WHEN any_value(m.{c}) IS NULL THEN count_if(s.{c} IS NULL) ELSE 0 END AS num_missing_after, "
            f"any_value(m.{c})::DOUBLE AS fill_value FROM s CROSS JOIN m GROUP BY s.split")
    parts.append(
        "SELECT 'yearbuilt', s.split, count(*), count_if(s.yearbuilt IS NULL), "
        "CASE WHEN any_value(yb.yearbuilt) IS NULL THEN 0 ELSE count_if(s.yearbuilt IS NULL) END, "
        "CASE WHEN any_value(yb.yearbuilt) IS NULL THEN count_if(s.yearbuilt IS NULL) ELSE 0 END, "
        "any_value(yb.yearbuilt)::DOUBLE FROM s LEFT JOIN yb ON true GROUP BY s.split")
    parts.append(
        "SELECT 'regionidcity', s.split, count(*), count_if(s.regionidcity IS NULL), "
        "count_if(s.regionidcity IS NULL AND mp.most_regionid IS NOT NULL), "
        "count_if(s.regionidcity IS NULL AND mp.most_regionid IS NULL), NULL::DOUBLE "
        "FROM s LEFT JOIN mp ON s.regionidzip = mp.zips GROUP BY s.split")
    return (f"WITH s AS ({_SPLIT_PC}),\n"
            f"m AS (SELECT {', '.join(f'quantile_cont({c}, 0.5) AS {c}' for c in _FILL_COLS)} "
            f"FROM s WHERE split = 'train'),\n"
            "yb AS (SELECT yearbuilt FROM s WHERE split = 'train' AND yearbuilt IS NOT NULL "
            "GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1),\n"
            f"mp AS ({FIT_ZIP_CITY_MAPPING_SQL.replace('WITH s AS (' + _SPLIT_PC + '),', 'WITH')})\n"
            + "\nUNION ALL\n".join(parts))


IMPUTATION_AUDIT_SQL = _audit_sql()
