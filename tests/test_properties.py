"""Properties of the fits and plans, on the real small tables."""

import os

import pytest
from pyspark.sql import functions as F

from parcelframe import config
from parcelframe.operators import missing
from parcelframe.operators.split import add_split
from parcelframe.plans import analysis, extract, prepare, profiling
from parcelframe.sources.tables import read_source


@pytest.fixture(scope="module")
def split_parcels(spark, odd):
    p = read_source(spark, odd, "parcels", nan_as_null=True)
    return add_split(p, "parcelid")


def _fits(df):
    train = df.where(F.col("split") == "train")
    med = missing.MedianFill.fit(train, config.MEDIAN_FILL_COLUMNS).medians
    mode = missing.ModeFill.fit(train, "yearbuilt").value
    city = sorted(tuple(r) for r in missing.GroupModeFill.fit(train, "regionidzip", "regionidcity")
                  .mapping.collect())
    return med, mode, city


def test_fits_ignore_validate_and_test_rows(split_parcels):
    # Overwrite every fitted column outside train; the fits must not move.
    cols = list(config.MEDIAN_FILL_COLUMNS) + ["yearbuilt", "regionidcity", "regionidzip"]
    edited = split_parcels.withColumns({
        c: F.when(F.col("split") == "train", F.col(c)).otherwise(F.lit(None).cast(split_parcels.schema[c].dataType))
        for c in cols})
    assert _fits(split_parcels) == _fits(edited)


def test_imputation_keeps_present_values_and_rows(split_parcels):
    train = split_parcels.where(F.col("split") == "train")
    fill = missing.MedianFill.fit(train, config.MEDIAN_FILL_COLUMNS)
    out = fill.apply(split_parcels)
    assert out.count() == split_parcels.count()
    joined = split_parcels.alias("a").join(out.alias("b"), "id")
    for c in config.MEDIAN_FILL_COLUMNS:
        changed = joined.where(F.col(f"a.{c}").isNotNull()
                               & ~(F.col(f"a.{c}").cast("double") == F.col(f"b.{c}"))).count()
        assert changed == 0, c


def test_split_is_complete_and_independent_of_partitioning(split_parcels):
    a = split_parcels.repartition(13).select("id", "split")
    b = split_parcels.coalesce(1).select("id", "split")
    assert a.exceptAll(b).count() == 0
    assert set(r["split"] for r in a.select("split").distinct().collect()) == {"train", "validate", "test"}


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState")


@pytest.mark.parametrize("job", [
    extract.acquire_parcel_extract, extract.latest_prediction_per_parcel, extract.city_mode_per_zip,
    profiling.describe_measures, profiling.null_profile_by_county, profiling.target_by_land_use_month,
    prepare.wrangle_model_ready, prepare.impute_city_from_zip, prepare.outlier_scores,
    analysis.compare_models, analysis.target_profile, analysis.cluster_parcels,
])
def test_no_python_over_rows_and_no_global_window(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if "Window [" in line and "Scan" in line:
            pytest.fail("window directly over a scan without partitioning: " + line)
        if "Exchange SinglePartition" in line and "Window" in line:
            pytest.fail("unpartitioned window: " + line)


@pytest.mark.parametrize("job,pushed,columns", [
    (extract.geolocated_parcels, ["IsNotNull(latitude)", "IsNotNull(longitude)"], None),
    (extract.parcels_missing_city, ["IsNull(regionidcity)"],
     {"id", "parcelid", "censustractandblock", "regionidcity", "regionidzip"}),
    (extract.exclude_zip, ["Not(EqualNullSafe(regionidzip,74417))"], {"id", "parcelid", "regionidzip"}),
    (profiling.zip_counts_missing_city, ["IsNull(regionidcity)", "IsNotNull(regionidzip)"],
     {"regionidcity", "regionidzip"}),
])
def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf001, job, pushed, columns):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for f in pushed:
        assert f in scan
    if columns is not None:
        schema = scan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
        assert {field.split(":")[0] for field in schema.split(",")} == columns


def test_latest_sale_limits_before_the_shuffle(spark, sf001):
    plan = extract.latest_prediction_per_parcel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)
    assert plan.count("Exchange hashpartitioning(parcelid") == 1
