"""Analysis jobs over the model-ready table: tests, scaling, clusters and models.

All of them read the saved model-ready table of the source folder (built
once, see ``plans.prepare.model_ready``) and fit on its train rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe import config
from parcelframe.operators import features, models, segments, stats
from parcelframe.operators.cluster import KMeansFit, fit_kmeans, kmeans_cost_sweep
from parcelframe.operators.joins import filter_not_null
from parcelframe.operators.profile import numeric_columns
from parcelframe.operators.scale import RobustScaler
from parcelframe.plans.extract import source_key
from parcelframe.plans.prepare import DERIVE_PARCEL_FEATURES_SQL
from parcelframe.plans.prepare import MODEL_READY_WITH_ORIGIN_SQL as _MR_ORIGIN_SQL
from parcelframe.plans.prepare import WRANGLE_MODEL_READY_SQL as _MR_SQL
from parcelframe.plans.prepare import model_ready, model_ready_path, model_ready_with_origin, single_family
from parcelframe.session import job_path
from parcelframe.sources import versioned
from parcelframe.sources.tables import read_source

TARGET = config.TARGET


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def _with_all(df: DataFrame, columns) -> DataFrame:
    """``df`` with every listed column; one that was pruned as too sparse is all NULL, so its rows say so."""
    return df.withColumns({c: F.lit(None).cast("double") for c in columns if c not in df.columns})


def _big(df: DataFrame):
    return F.col("calculatedfinishedsquarefeet") >= config.SIZE_CUT


# ---------------------------------------------------------------------------
# Hypothesis tests


def ttest_large_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean logerror of large homes against the train mean (one-sample, two-tailed)."""
    train = _train(model_ready(spark, source_dir))
    return stats.one_sample_ttest(train, TARGET, _big(train))


def ttest_large_vs_small_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logerror of homes below the size cut against those at or above it."""
    train = _train(model_ready(spark, source_dir))
    big = _big(train)
    return stats.two_sample_ttest(train, TARGET, ~big, big, "below_3ksqft", "above_or_equal_3ksqft")


def ttest_bath_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logerror of homes with more than two baths against the rest."""
    train = _train(model_ready(spark, source_dir))
    flag = F.col("more_than_two_bath") == 1
    return stats.two_sample_ttest(train, TARGET, flag, F.col("more_than_two_bath") == 0,
                                  "more_than_two_bath", "two_or_fewer")


PEARSON_FEATURES = config.PROFILE_FEATURES


def pearson_target_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each model measure with logerror on train, with its p-value."""
    train = _with_all(_train(model_ready(spark, source_dir)), PEARSON_FEATURES)
    return stats.pearson_tests(train, PEARSON_FEATURES, TARGET)


def chi_squared_independence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Independence of heating description and county on train rows."""
    train = _train(model_ready(spark, source_dir))
    return stats.chi_squared_independence(train, "heatingorsystemdesc", "fips")


SCREEN_FLAGS = ("above_or_equal_3ksqft", "more_than_two_bath", "has_pool", "has_basement")
SCREEN_MEASURES = (
    "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
    "taxvaluedollarcnt", "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount",
    "taxdollar_per_lotsqft", "taxdollar_per_strcturesqft")


def screen_features(spark: SparkSession, source_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pooled t-tests for flags and Pearson tests for measures; keep those rejecting at alpha."""
    train = _train(model_ready(spark, source_dir))
    train = _with_all(size_flags_model_ready(train), [*SCREEN_FLAGS, *SCREEN_MEASURES])
    out = stats.screen(train, SCREEN_FLAGS, SCREEN_MEASURES, TARGET)
    return out.withColumn("selected", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


# ---------------------------------------------------------------------------
# Scaling and encoding


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model features centred by train median and divided by train IQR."""
    df = model_ready(spark, source_dir)
    cols = config.SCALE_COLUMNS
    df = _with_all(df, cols)
    scaler = RobustScaler.fit(_train(df), cols)
    return scaler.apply(df).select("parcelid", "split", *cols)


def one_hot_heating(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 indicators for central and floor/wall heating."""
    df = model_ready(spark, source_dir)
    out = features.one_hot(df, "heatingorsystemdesc",
                           {"heating_central": "Central", "heating_floor_wall": "Floor/Wall"})
    return out.select("parcelid", "split", "heatingorsystemdesc", "heating_central", "heating_floor_wall")


def size_flags_model_ready(df: DataFrame) -> DataFrame:
    return features.threshold_flags(df, "calculatedfinishedsquarefeet", config.SIZE_CUT,
                                    "above_or_equal_3ksqft", "below_3ksqft")


# ---------------------------------------------------------------------------
# Clustering


def _scaled_clustering(df: DataFrame) -> tuple[DataFrame, list[str]]:
    cols = list(config.CLUSTER_FEATURES)
    scaler = RobustScaler.fit(_train(df), cols)
    scaled = df.withColumns({f"_s_{c}": scaler.expr(c) for c in cols})
    return scaled, [f"_s_{c}" for c in cols]


def _clusters(spark: SparkSession, source_dir: str):
    """The model-ready rows with their cluster, from centres fitted once per
    model-ready version and saved beside it, so every cluster job agrees."""
    path = model_ready_path(spark, source_dir)
    df = model_ready(spark, source_dir)
    scaled, feats = _scaled_clustering(df)
    root = job_path(spark, "kmeans", source_key(spark, source_dir), path.rstrip("/").rsplit("/", 1)[-1])
    saved = versioned.read_latest(spark, root)
    if saved is not None:
        fit = KMeansFit.from_rows(feats, [tuple(r) for r in saved.orderBy("cluster").collect()])
    else:
        fit = fit_kmeans(_train(scaled), feats, config.CLUSTER_K, config.CLUSTER_SEED,
                         order_by="_s_calculatedfinishedsquarefeet")
        schema = "cluster int, size bigint, " + ", ".join(f"{f} double" for f in feats)
        versioned.write_version(spark.createDataFrame(fit.to_rows(), schema).coalesce(1), root)
    return fit.assign(scaled), fit


def cluster_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four k-means clusters of scaled quality, finished area and bath flag, for every row."""
    assigned, _ = _clusters(spark, source_dir)
    return assigned.select("parcelid", "split", "cluster", "distance")


def cluster_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and logerror statistics of each cluster over train rows."""
    assigned, _ = _clusters(spark, source_dir)
    return _train(assigned).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("num_rows"), F.avg(TARGET).alias("mean_logerror"),
        F.stddev_samp(TARGET).alias("std_logerror"),
        F.avg("calculatedfinishedsquarefeet").alias("mean_finishedsquarefeet"),
        F.avg("buildingqualitytypeid").alias("mean_quality"),
        F.avg("more_than_two_bath").alias("share_more_than_two_bath"))


def cluster_logerror_tests(spark: SparkSession, source_dir: str, alpha: float = 0.05) -> DataFrame:
    """Each cluster's mean logerror against the train mean (one-sample t-tests)."""
    assigned, _ = _clusters(spark, source_dir)
    out = stats.group_ttests_against_mean(_train(assigned), TARGET, "cluster")
    return out.withColumn("significant", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def cluster_count_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..8 on the scaled clustering features."""
    df = model_ready(spark, source_dir)
    scaled, feats = _scaled_clustering(df)
    rows = kmeans_cost_sweep(_train(scaled), feats, range(2, 9), config.CLUSTER_SEED)
    return spark.createDataFrame(rows, "k int, wssse double, iterations int")


# ---------------------------------------------------------------------------
# Models


def _model_features(df: DataFrame, name: str) -> list[str]:
    feats = config.MODEL_FEATURE_SETS[name]
    if feats is None:
        return numeric_columns(df, exclude=("parcelid", TARGET))
    if pruned := [f for f in feats if f not in df.columns]:
        raise ValueError(f"{name} needs columns that are too sparse in this data: {', '.join(pruned)}")
    return list(feats)


def baseline_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train-mean logerror as the prediction for every row."""
    df = model_ready(spark, source_dir)
    base = models.MeanBaseline.fit(_train(df), TARGET)
    return df.select("parcelid", "split", TARGET, base.prediction().alias("prediction"))


def rmse_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of the train-mean baseline per split."""
    pred = baseline_prediction(spark, source_dir)
    return models.rmse_by(pred, TARGET, "prediction", ["split"])


def _chosen(spark: SparkSession, source_dir: str):
    df = model_ready(spark, source_dir)
    fit = models.LinearModel.fit(_train(df), _model_features(df, config.CHOSEN_MODEL), TARGET)
    return df, fit


def fit_linear_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of the chosen model, fitted on train."""
    _, fit = _chosen(spark, source_dir)
    rows = [("intercept", fit.intercept, fit.num_rows)]
    rows += [(f, b, fit.num_rows) for f, b in zip(fit.features, fit.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double, num_rows bigint")


def score_chosen_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chosen-model predictions and residuals for every row; the scored rows are written."""
    df, fit = _chosen(spark, source_dir)
    scored = df.select("parcelid", "split", TARGET, fit.prediction().alias("prediction"))
    scored = scored.withColumn("residual", F.col(TARGET) - F.col("prediction"))
    path = versioned.write_version(scored, job_path(spark, "scored", source_key(spark, source_dir)))
    return spark.read.parquet(path)


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of the baseline and four least-squares models on train, validate and test."""
    df = model_ready(spark, source_dir)
    train = _train(df)
    preds = {"baseline": models.MeanBaseline.fit(train, TARGET).prediction()}
    fits = models.LinearModel.fit_many(
        train, {name: _model_features(df, name) for name in config.MODEL_FEATURE_SETS}, TARGET)
    preds.update({name: fit.prediction() for name, fit in fits.items()})
    return models.compare_models(df, TARGET, preds)


# ---------------------------------------------------------------------------
# Exploration


def target_profile(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    """Logerror count, mean and deviation per equal-width feature bin and grouping value."""
    feats, hues = config.PROFILE_FEATURES, config.PROFILE_HUES
    train = _with_all(_train(model_ready(spark, source_dir)), [*feats, *hues])
    ranges = train.agg(*[F.min(f).alias(f"_lo{i}") for i, f in enumerate(feats)],
                       *[F.max(f).alias(f"_hi{i}") for i, f in enumerate(feats)]).first()
    feat_structs = []
    for i, f in enumerate(feats):
        lo, hi = ranges[f"_lo{i}"], ranges[f"_hi{i}"]
        x = F.col(f).cast("double")
        if lo is None:
            b = F.lit(None).cast("int")
            width = 0.0
        elif hi == lo:
            b = F.lit(0)
            width = 0.0
        else:
            width = (hi - lo) / bins
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * bins).cast("int"), F.lit(bins - 1))
        feat_structs.append(F.struct(F.lit(f).alias("feature"), b.alias("bin"),
                                     F.lit(lo).cast("double").alias("_lo"),
                                     F.lit(width).cast("double").alias("_w")))
    hue_structs = [F.struct(F.lit(h).alias("hue"), F.col(h).cast("string").alias("hue_value"))
                   for h in hues]
    long = (train.select(TARGET, F.explode(F.array(*feat_structs)).alias("_f"), *hues)
            .select(TARGET, "_f", F.explode(F.array(*hue_structs)).alias("_h")))
    grouped = long.groupBy("_f.feature", "_f.bin", "_f._lo", "_f._w", "_h.hue", "_h.hue_value").agg(
        F.count(F.lit(1)).alias("num_rows"), F.avg(TARGET).alias("mean_logerror"),
        F.stddev_samp(TARGET).alias("std_logerror"))
    return grouped.select(
        "feature", F.col("bin").cast("int"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_low"),
        F.when(F.col("_w") == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w"))
        .alias("bin_high"),
        "hue", "hue_value", "num_rows", "mean_logerror", "std_logerror")


def split_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct parcels, share and logerror summary per split."""
    df = model_ready(spark, source_dir)
    per_parcel = df.groupBy("split", "parcelid").agg(F.count(F.lit(1)).alias("_n"))
    parcels = per_parcel.groupBy("split").agg(F.count(F.lit(1)).alias("num_parcels"))
    summary = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("num_rows"), F.avg(TARGET).alias("mean_logerror"),
        F.stddev_samp(TARGET).alias("std_logerror"), F.min(TARGET).alias("min_logerror"),
        F.max(TARGET).alias("max_logerror"))
    total = summary.agg(F.sum("num_rows")).first()[0] or 0
    return summary.join(parcels, "split").select(
        "split", "num_rows", "num_parcels",
        (F.col("num_rows") / F.lit(float(total) if total else None)).alias("share"),
        "mean_logerror", "std_logerror", "min_logerror", "max_logerror")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over the model-ready rows stated in SQL.


def _with_mr(body: str) -> str:
    return f"WITH mr AS ({_MR_SQL}), tr AS (SELECT * FROM mr WHERE split = 'train')\n{body}"


BASELINE_PREDICTION_SQL = _with_mr(
    "SELECT parcelid, split, logerror, (SELECT avg(logerror) FROM tr) AS prediction FROM mr")

RMSE_BY_SPLIT_SQL = _with_mr(
    "SELECT split, count(*) AS num_rows, "
    "sqrt(avg(power(logerror - (SELECT avg(logerror) FROM tr), 2))) AS rmse FROM mr GROUP BY split")

ROBUST_SCALE_SQL = _with_mr(
    "SELECT parcelid, split, " + ", ".join(
        f"({c}::DOUBLE - (SELECT quantile_cont({c}, 0.5) FROM tr)) / "
        f"(SELECT CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1 "
        f"ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END FROM tr) AS {c}"
        for c in config.SCALE_COLUMNS) + " FROM mr")

ONE_HOT_HEATING_SQL = _with_mr(
    "SELECT parcelid, split, heatingorsystemdesc, "
    "CASE WHEN heatingorsystemdesc = 'Central' THEN 1 ELSE 0 END AS heating_central, "
    "CASE WHEN heatingorsystemdesc = 'Floor/Wall' THEN 1 ELSE 0 END AS heating_floor_wall FROM mr")

SPLIT_BALANCE_SQL = _with_mr(
    "SELECT split, count(*) AS num_rows, count(DISTINCT parcelid) AS num_parcels, "
    "count(*) / (SELECT count(*) FROM mr) AS share, avg(logerror) AS mean_logerror, "
    "stddev_samp(logerror) AS std_logerror, min(logerror) AS min_logerror, "
    "max(logerror) AS max_logerror FROM mr GROUP BY split")

_CHOSEN = config.MODEL_FEATURE_SETS[config.CHOSEN_MODEL]
_COEF_SQL = f"""
co AS (SELECT count(*) AS n, avg({_CHOSEN[0]}) AS m1, avg({_CHOSEN[1]}) AS m2, avg(logerror) AS my,
              covar_pop({_CHOSEN[0]}, {_CHOSEN[0]}) AS s11, covar_pop({_CHOSEN[1]}, {_CHOSEN[1]}) AS s22,
              covar_pop({_CHOSEN[0]}, {_CHOSEN[1]}) AS s12, covar_pop({_CHOSEN[0]}, logerror) AS s1y,
              covar_pop({_CHOSEN[1]}, logerror) AS s2y FROM tr),
b AS (SELECT n, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my FROM co),
coef AS (SELECT n, my - b1 * m1 - b2 * m2 AS b0, b1, b2 FROM b)
"""

FIT_LINEAR_MODEL_SQL = (
    f"WITH mr AS ({_MR_SQL}), tr AS (SELECT * FROM mr WHERE split = 'train'), {_COEF_SQL}"
    f"SELECT 'intercept' AS term, b0 AS coefficient, n AS num_rows FROM coef "
    f"UNION ALL SELECT '{_CHOSEN[0]}', b1, n FROM coef UNION ALL SELECT '{_CHOSEN[1]}', b2, n FROM coef")

SCORE_CHOSEN_MODEL_SQL = (
    f"WITH mr AS ({_MR_SQL}), tr AS (SELECT * FROM mr WHERE split = 'train'), {_COEF_SQL}"
    f"SELECT parcelid, split, logerror, b0 + b1 * {_CHOSEN[0]} + b2 * {_CHOSEN[1]} AS prediction, "
    f"logerror - (b0 + b1 * {_CHOSEN[0]} + b2 * {_CHOSEN[1]}) AS residual FROM mr CROSS JOIN coef")


def _profile_sql() -> str:
    feats = config.PROFILE_FEATURES
    hues = config.PROFILE_HUES
    ranges = ", ".join(f"min({f}::DOUBLE) AS lo_{f}, max({f}::DOUBLE) AS hi_{f}" for f in feats)
    binned = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CASE WHEN r.hi_{f} = r.lo_{f} THEN 0 ELSE "
        f"least(floor(({f}::DOUBLE - r.lo_{f}) / (r.hi_{f} - r.lo_{f}) * 10), 9) END::INTEGER AS bin, "
        f"r.lo_{f} AS lo, CASE WHEN r.hi_{f} = r.lo_{f} THEN 0 ELSE (r.hi_{f} - r.lo_{f}) / 10 END AS w, "
        + ", ".join(f"{h}::VARCHAR AS h_{h}" for h in hues) + ", logerror FROM tr CROSS JOIN r"
        for f in feats)
    unpivoted = " UNION ALL ".join(
        f"SELECT feature, bin, lo, w, '{h}' AS hue, h_{h} AS hue_value, logerror FROM b" for h in hues)
    return (f"WITH mr AS ({_MR_SQL}), tr AS (SELECT * FROM mr WHERE split = 'train'), "
            f"r AS (SELECT {ranges} FROM tr), b AS ({binned}), u AS ({unpivoted})\n"
            "SELECT feature, bin, lo + bin * w AS bin_low, "
            "CASE WHEN w = 0 THEN lo ELSE lo + (bin + 1) * w END AS bin_high, hue, hue_value, "
            "count(*) AS num_rows, avg(logerror) AS mean_logerror, stddev_samp(logerror) AS std_logerror "
            "FROM u GROUP BY feature, bin, lo, w, hue, hue_value")


TARGET_PROFILE_SQL = _profile_sql()


def model_residual_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the chosen model per split and county: count, mean residual, RMSE.

    Shows whether the model fitted on train errs alike across counties and on
    the held-out splits.
    """
    df, fit = _chosen(spark, source_dir)
    scored = df.select("split", "fips", (F.col(TARGET) - fit.prediction()).alias("_res"))
    return scored.groupBy("split", "fips").agg(
        F.count(F.lit(1)).alias("num_rows"), F.avg("_res").alias("mean_residual"),
        F.sqrt(F.avg(F.pow("_res", 2))).alias("rmse"))


MODEL_RESIDUAL_PROFILE_SQL = (
    f"WITH mr AS ({_MR_SQL}), tr AS (SELECT * FROM mr WHERE split = 'train'), {_COEF_SQL}"
    f", r AS (SELECT split, fips, logerror - (b0 + b1 * {_CHOSEN[0]} + b2 * {_CHOSEN[1]}) AS res "
    f"FROM mr CROSS JOIN coef)\n"
    "SELECT split, fips, count(*) AS num_rows, avg(res) AS mean_residual, "
    "sqrt(avg(res * res)) AS rmse FROM r GROUP BY split, fips")


# ---------------------------------------------------------------------------
# Where and when the model errs, and what drives it


def model_residual_by_land_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the chosen model per split and land-use description: count, mean residual, RMSE.

    Every model-ready row knows the extract row it stems from, so nothing is joined back.
    """
    _, fit = _chosen(spark, source_dir)
    rows = model_ready_with_origin(spark, source_dir).select(
        "split", F.col("origin_land_use").alias("propertylandusedesc"), (F.col(TARGET) - fit.prediction()).alias("_res"))
    return rows.groupBy("split", "propertylandusedesc").agg(
        F.count(F.lit(1)).alias("num_rows"), F.avg("_res").alias("mean_residual"),
        F.sqrt(F.avg(F.pow("_res", 2))).alias("rmse"))


def backtest_chosen_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error on each month's sales of the chosen model fitted on the sales of earlier months.

    One pass takes the moments of every month; adding them up gives each month's fit, and a
    second pass measures all months.  The earliest month has nothing to learn from.
    """
    df = model_ready_with_origin(spark, source_dir).withColumn("month", F.trunc("origin_date", "month"))
    feats = _model_features(df, config.CHOSEN_MODEL)
    by_month = models.Moments.by_group(df, [*feats, TARGET], "month")
    fits, earlier = [], None
    for month in sorted(by_month):
        if earlier is not None:
            fit = earlier.solve(feats, TARGET)
            fits.append((month, fit.num_rows, fit.intercept, *fit.coefficients, float(earlier.means[-1])))
        earlier = by_month[month] if earlier is None else earlier + by_month[month]
    slopes = [f"_b{i}" for i in range(len(feats))]
    known = spark.createDataFrame(fits, "month date, num_train bigint, _b double, "
                                  + "".join(f"{b} double, " for b in slopes) + "_mean double")
    prediction = F.col("_b")
    for f, b in zip(feats, slopes):
        prediction = prediction + F.col(b) * F.col(f).cast("double")
    return df.join(F.broadcast(known), "month").groupBy("month", "num_train").agg(
        F.count(F.lit(1)).alias("num_rows"), models.rmse(F.col(TARGET), prediction).alias("rmse"),
        models.rmse(F.col(TARGET), F.col("_mean")).alias("baseline_rmse"))


EFFECT_FEATURES = ("calculatedfinishedsquarefeet", "taxvaluedollarcnt", "more_than_two_bath",
                   "taxdollar_per_strcturesqft", "above_or_equal_3ksqft")


def feature_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of each selected feature on logerror with the others held fixed, from one regression on train."""
    train = _train(size_flags_model_ready(model_ready(spark, source_dir)))
    effects = models.joint_effects(train, EFFECT_FEATURES, TARGET)
    return spark.createDataFrame([(e.term, e.coefficient, e.std_error, e.statistic, e.df, e.p_value) for e in effects],
                                 "term string, coefficient double, std_error double, statistic double, df bigint, "
                                 "p_value double")


def _describing(df: DataFrame) -> list[str]:
    """Numeric columns that describe a home, not its place in some register."""
    return [c for c in numeric_columns(df, exclude=("parcelid", TARGET, "fips")) if "census" not in c and "regionid" not in c]


def mispriced_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to eight segments of homes that differ most in logerror on train, and how validate rows confirm them.

    One row per part, the whole included, with the division that splits it, if any.
    """
    df = model_ready(spark, source_dir)
    divisions = {d.node: d for d in segments.fit_segments(_train(df), _describing(df), TARGET)}
    counts = df.where("split != 'test'").groupBy(segments.node_of(list(divisions.values())).alias("node"), "split").agg(
        F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("s")).collect()
    found: dict[int, dict] = {}
    for node, split, n, total in counts:
        while node:  # a part's rows are also those of the parts around it
            held = found.setdefault(node, {"train": (0, 0.0), "validate": (0, 0.0)})
            held[split] = (held[split][0] + n, held[split][1] + total)
            node //= 2
    rows = []
    for node, held in found.items():
        d, (n, s), (m, t) = divisions.get(node), held["train"], held["validate"]
        rows.append((node, d and d.feature, d and d.threshold, n, s / n if n else None, m, t / m if m else None))
    return spark.createDataFrame(rows, "node int, feature string, threshold double, num_rows bigint, mean_logerror double, "
                                       "num_validate bigint, mean_validate double")


def select_model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logerror model built feature by feature, each time adding the one that helps most on validate.

    All fits and choices come from one pass over train and one over validate; test rows only
    show the error at the end.
    """
    df = size_flags_model_ready(model_ready(spark, source_dir))
    names = [*_describing(model_ready(spark, source_dir)), "above_or_equal_3ksqft"]
    train, validate = (models.Moments.of(df.where(F.col("split") == part), [*names, TARGET]) for part in ("train", "validate"))
    fits = models.forward_selection(train, validate, names, TARGET)
    errors = models.compare_models(df, TARGET, {str(step): fit.prediction() for step, fit in enumerate(fits)})
    added = spark.createDataFrame([(step, fit.features[-1] if step else None) for step, fit in enumerate(fits)],
                                  "step int, feature string")
    wide = errors.groupBy(F.col("model").cast("int").alias("step")).agg(
        *[F.max(F.when(F.col("split") == part, F.col("rmse"))).alias(f"{part}_rmse") for part in ("train", "validate", "test")])
    return added.join(wide, "step").select("step", "feature", "train_rmse", "validate_rmse", "test_rmse")


def score_unsold_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected logerror of every located single-family parcel without a dated sale; the rows are written.

    The features come from the parcel as it is: nothing is filled in, so a parcel without a
    value per square foot has no expectation.
    """
    _, fit = _chosen(spark, source_dir)
    parcels = filter_not_null(single_family(read_source(spark, source_dir, "parcels", nan_as_null=True)),
                              ["latitude", "longitude"])
    sold = read_source(spark, source_dir, "predictions").where("transactiondate is not null").select("parcelid")
    rows = features.add_parcel_features(parcels.join(sold, "parcelid", "left_anti"))
    scored = rows.select("id", "parcelid", "taxdollar_per_strcturesqft", "more_than_two_bath",
                         fit.prediction().alias("expected_logerror"))
    path = versioned.write_version(scored, job_path(spark, "unsold", source_key(spark, source_dir)))
    return spark.read.parquet(path)


MODEL_RESIDUAL_BY_LAND_USE_SQL = (
    f"WITH mr AS ({_MR_ORIGIN_SQL}), tr AS (SELECT * FROM mr WHERE split = 'train'), {_COEF_SQL}"
    f", r AS (SELECT split, origin_land_use AS propertylandusedesc, "
    f"logerror - (b0 + b1 * {_CHOSEN[0]} + b2 * {_CHOSEN[1]}) AS res FROM mr CROSS JOIN coef)\n"
    "SELECT split, propertylandusedesc, count(*) AS num_rows, avg(res) AS mean_residual, "
    "sqrt(avg(res * res)) AS rmse FROM r GROUP BY split, propertylandusedesc")

BACKTEST_CHOSEN_MODEL_SQL = f"""
WITH r AS (SELECT date_trunc('month', origin_date)::DATE AS month, {_CHOSEN[0]} AS x1, {_CHOSEN[1]} AS x2, logerror AS y
           FROM ({_MR_ORIGIN_SQL}) mr),
m AS (SELECT DISTINCT month FROM r),
co AS (SELECT m.month, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS s11, var_pop(x2) AS s22,
              covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y
       FROM m JOIN r ON r.month < m.month GROUP BY m.month),
b AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM co)
SELECT r.month, any_value(n) AS num_train, count(*) AS num_rows,
       sqrt(avg(power(y - (my + b1 * (x1 - m1) + b2 * (x2 - m2)), 2))) AS rmse,
       sqrt(avg(power(y - my, 2))) AS baseline_rmse
FROM r JOIN b ON r.month = b.month GROUP BY r.month
"""

SCORE_UNSOLD_PARCELS_SQL = (
    f"WITH mr AS ({_MR_SQL}), tr AS (SELECT * FROM mr WHERE split = 'train'), {_COEF_SQL}"
    f", f AS ({DERIVE_PARCEL_FEATURES_SQL})\n"
    "SELECT p.id, p.parcelid, f.taxdollar_per_strcturesqft, f.more_than_two_bath, "
    "b0 + b1 * f.taxdollar_per_strcturesqft + b2 * f.more_than_two_bath AS expected_logerror "
    "FROM parcels p JOIN f ON p.id = f.id CROSS JOIN coef "
    f"WHERE p.propertylandusetypeid IN ({', '.join(map(str, config.SINGLE_FAMILY_LAND_USE))}) "
    "AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL "
    "AND p.parcelid NOT IN (SELECT parcelid FROM predictions WHERE transactiondate IS NOT NULL)")
