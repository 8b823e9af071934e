"""Jobs without reference SQL, checked against brute-force computations on the
collected rows of the small data sets."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelframe import config
from parcelframe.functions.distributions import chi2_upper, t_two_sided
from parcelframe.plans import analysis, prepare, profiling
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def ready(spark, source):
    return prepare.model_ready(spark, source).toPandas()


def _train(ready):
    return ready[ready["split"] == "train"]


def test_splits_are_disjoint_by_parcel(ready):
    owners = ready.groupby("parcelid")["split"].nunique()
    assert (owners == 1).all()
    assert ready.notna().all().all()


def test_two_sample_ttest_bath_flag(spark, source, ready):
    tr = _train(ready)
    a = tr.loc[tr["more_than_two_bath"] == 1, "logerror"].to_numpy()
    b = tr.loc[tr["more_than_two_bath"] == 0, "logerror"].to_numpy()
    r = analysis.ttest_bath_flag(spark, source).first()
    sp = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    assert (r["n_a"], r["n_b"]) == (len(a), len(b))
    assert r["t_pooled"] == pytest.approx(t, rel=1e-9)
    assert r["p_pooled"] == pytest.approx(t_two_sided(t, len(a) + len(b) - 2), rel=1e-9)


def test_one_sample_ttest_large_homes(spark, source, ready):
    tr = _train(ready)
    sub = tr.loc[tr["calculatedfinishedsquarefeet"] >= config.SIZE_CUT, "logerror"].to_numpy()
    r = analysis.ttest_large_homes(spark, source).first()
    assert r["n"] == len(sub) and r["mu"] == pytest.approx(tr["logerror"].mean(), rel=1e-12)
    if len(sub) >= 2:
        t = (sub.mean() - tr["logerror"].mean()) / math.sqrt(sub.var(ddof=1) / len(sub))
        assert r["t"] == pytest.approx(t, rel=1e-9) and r["df"] == len(sub) - 1


def test_pearson_matches_numpy(spark, source, ready):
    tr = _train(ready)
    got = {r["feature"]: r for r in analysis.pearson_target_correlations(spark, source).collect()}
    for f, r in got.items():
        x = tr[f].to_numpy(dtype=float)
        if np.std(x) == 0:
            assert r["r"] is None
            continue
        rr = np.corrcoef(x, tr["logerror"].to_numpy())[0, 1]
        assert r["r"] == pytest.approx(rr, rel=1e-9, abs=1e-12)
        assert r["n"] == len(tr) and r["df"] == len(tr) - 2


def test_chi_squared_matches_contingency_table(spark, source, ready):
    tr = _train(ready)
    table = pd.crosstab(tr["heatingorsystemdesc"], tr["fips"]).to_numpy(dtype=float)
    r = analysis.chi_squared_independence(spark, source).first()
    exp = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi2 = ((table - exp) ** 2 / exp).sum()
    dof = (table.shape[0] - 1) * (table.shape[1] - 1)
    assert (r["num_rows_levels"], r["num_col_levels"], r["dof"]) == (*table.shape, dof)
    if dof > 0:
        assert r["chi2"] == pytest.approx(chi2, rel=1e-9)
        assert r["p_value"] == pytest.approx(chi2_upper(chi2, dof), rel=1e-9, abs=1e-300)


def test_screen_selects_by_p_value(spark, source):
    rows = analysis.screen_features(spark, source).collect()
    assert {r["feature"] for r in rows} >= {"more_than_two_bath", "taxvaluedollarcnt"}
    for r in rows:
        assert r["selected"] == (r["p_value"] is not None and r["p_value"] < 0.05)


def test_clusters_are_a_fixed_point_and_profile_agrees(spark, source, ready):
    assigned = analysis.cluster_parcels(spark, source).toPandas()
    prof = {r["cluster"]: r for r in analysis.cluster_profile(spark, source).collect()}
    assert len(assigned) == len(ready)
    tr_rows = ready.assign(cluster=assigned["cluster"].to_numpy())  # same row order as read back
    scaled = analysis.RobustScaler.fit(
        spark.createDataFrame(_train(ready)[list(config.CLUSTER_FEATURES)]), config.CLUSTER_FEATURES)
    x = np.column_stack([(ready[c].to_numpy(float) - scaled.centers[c]) / scaled.scales[c]
                         for c in config.CLUSTER_FEATURES])
    lab = assigned["cluster"].to_numpy()
    train = (assigned["split"] == "train").to_numpy()
    cents = np.array([x[train & (lab == j)].mean(0) for j in range(config.CLUSTER_K)])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) == lab).mean() > 0.999
    assert list(np.argsort(cents[:, 1])) == list(range(config.CLUSTER_K))
    for j, r in prof.items():
        members = tr_rows[(tr_rows["split"] == "train") & (tr_rows["cluster"] == j)]
        assert r["num_rows"] == len(members)
        assert r["mean_logerror"] == pytest.approx(members["logerror"].mean(), rel=1e-9)


def test_approximate_jobs_within_stated_bounds(spark, source):
    con = duck(source)
    got = {r["column_name"]: r for r in profiling.approx_describe_measures(spark, source).collect()}
    for c in config.KEY_MEASURES:
        vals = np.sort(np.array([v for (v,) in con.execute(
            f"SELECT {c}::DOUBLE FROM parcels WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)").fetchall()]))
        n = len(vals)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            i = max(0, math.floor(p * (n - 1) - 0.001 * n))
            j = min(n - 1, math.ceil(p * (n - 1) + 0.001 * n))
            assert vals[i] <= got[c][name] <= vals[j]
        assert got[c]["count"] == n
    zips = profiling.approx_distinct_parcels_per_zip(spark, source).collect()
    exact = dict(con.execute("SELECT regionidzip, count(DISTINCT parcelid) FROM parcels "
                             "WHERE regionidzip IS NOT NULL GROUP BY 1").fetchall())
    for r in zips:
        e = exact[r["regionidzip"]]
        assert abs(r["approx_parcels"] - e) <= max(2, 0.05 * e)


def test_approximate_fences_list_a_measure_without_values(spark, source):
    parcels = spark.read.parquet(f"{source}/parcels.parquet").withColumn("taxamount", F.lit(None).cast("double"))
    got = {r.column_name: r for r in prepare.approx_fences(parcels).collect()}
    assert set(got) == set(config.KEY_MEASURES)
    assert (got["taxamount"].num_present, got["taxamount"].fence) == (0, None)
