"""Hypothesis tests, least squares and k-means against hand-worked values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.functions.distributions import chi2_upper, t_two_sided
from parcelframe.operators import models, stats


def test_p_values_match_published_tables():
    assert t_two_sided(2.228138851986, 10) == pytest.approx(0.05, abs=1e-10)
    assert t_two_sided(2.0, 1) == pytest.approx(0.2951672353, abs=1e-9)
    assert t_two_sided(float("inf"), 3) == 0.0
    assert chi2_upper(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-12)
    assert chi2_upper(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-12)


def test_two_sample_ttest_pooled_and_welch(spark):
    a = [1.0, 2.0, 3.0, 4.0]
    b = [2.0, 4.0, 6.0, 8.0, 10.0]
    df = spark.createDataFrame([(x, 1) for x in a] + [(x, 0) for x in b] + [(None, 1)], "v double, g int")
    r = stats.two_sample_ttest(df, "v", F.col("g") == 1, F.col("g") == 0, "a", "b").first()
    va, vb = np.var(a, ddof=1), np.var(b, ddof=1)
    sp = ((len(a) - 1) * va + (len(b) - 1) * vb) / (len(a) + len(b) - 2)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    assert r["n_a"] == 4 and r["t_pooled"] == pytest.approx(t) and r["df_pooled"] == 7
    se = va / len(a) + vb / len(b)
    dfw = se ** 2 / ((va / len(a)) ** 2 / 3 + (vb / len(b)) ** 2 / 4)
    assert r["t_welch"] == pytest.approx((np.mean(a) - np.mean(b)) / math.sqrt(se))
    assert r["df_welch"] == pytest.approx(dfw)
    assert r["p_pooled"] == pytest.approx(t_two_sided(t, 7))


def test_one_sample_needs_two_rows(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, False)], "v double, s boolean")
    r = stats.one_sample_ttest(df, "v", F.col("s")).first()
    assert r["n"] == 1 and r["t"] is None and r["p_value"] is None and r["mu"] == 1.5


def test_pearson_constant_and_perfect(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.0), (4.0, 5.0, 8.5)],
                               "x double, c double, y double")
    got = {r["feature"]: r for r in stats.pearson_tests(df, ["x", "c"], "y").collect()}
    assert got["c"]["r"] is None and got["c"]["p_value"] is None
    assert got["x"]["r"] == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 4, 6, 8.5])[0, 1])
    perfect = spark.createDataFrame([(float(i), 2.0 * i) for i in range(5)], "x double, y double")
    p = stats.pearson_tests(perfect, ["x"], "y").first()
    assert p["p_value"] == 0.0


def test_chi_squared_counts_empty_cells(spark):
    # Levels a1, a2 by b1, b2, b3 with the cell (a2, b3) empty.
    cells = {("a1", "b1"): 10, ("a1", "b2"): 5, ("a1", "b3"): 5, ("a2", "b1"): 2, ("a2", "b2"): 8}
    rows = [(a, b) for (a, b), n in cells.items() for _ in range(n)] + [(None, "b1")]
    df = spark.createDataFrame(rows, "a string, b string")
    r = stats.chi_squared_independence(df, "a", "b").first()
    obs = np.array([[10, 5, 5], [2, 8, 0]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = ((obs - exp) ** 2 / exp).sum()
    assert (r["num_rows"], r["num_rows_levels"], r["num_col_levels"], r["dof"]) == (30, 2, 3, 2)
    assert r["chi2"] == pytest.approx(chi2)
    assert r["p_value"] == pytest.approx(math.exp(-chi2 / 2))  # chi-squared with 2 dof


def test_least_squares_matches_numpy_and_min_norm(spark):
    rng = np.random.default_rng(3)
    x1 = rng.normal(size=200)
    x2 = rng.normal(size=200) * 1000
    y = 3 + 2 * x1 - 0.004 * x2 + rng.normal(size=200) * 0.1
    df = spark.createDataFrame([(float(a), float(b), float(c), float(2 * a)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 double, y double, x3 double")
    fit = models.LinearModel.fit(df, ["x1", "x2"], "y")
    design = np.column_stack([np.ones(200), x1, x2])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose([fit.intercept, *fit.coefficients], beta, rtol=1e-9)
    collinear = models.LinearModel.fit(df, ["x1", "x3"], "y")
    single = np.polyfit(x1, y, 1)[0]
    b1, b3 = collinear.coefficients
    assert b1 + 2 * b3 == pytest.approx(single, rel=1e-9)
    assert b3 == pytest.approx(2 * b1, rel=1e-9)  # the minimum-norm split of the slope
    rmse = df.agg(models.rmse(F.col("y"), fit.prediction()).alias("e")).first()["e"]
    assert rmse == pytest.approx(np.sqrt(np.mean((design @ beta - y) ** 2)))


def test_wide_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 10)) * np.array([1, 10, 100, 1e3, 1e4, 1e5, 1, 1, 1, 1])
    y = x @ rng.normal(size=10) + 7 + rng.normal(size=300)
    cols = [f"x{i}" for i in range(10)]
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               ", ".join(f"{c} double" for c in cols) + ", y double")
    fit = models.LinearModel.fit(df, cols, "y")
    beta = np.linalg.lstsq(np.column_stack([np.ones(300), x]), y, rcond=None)[0]
    assert np.allclose([fit.intercept, *fit.coefficients], beta, rtol=1e-8, atol=1e-12)
