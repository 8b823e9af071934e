"""Joint regression effects and month-by-month fits against independent solvers."""

import os

import numpy as np
import pytest

from parcelframe import config
from parcelframe.functions.distributions import t_two_sided
from parcelframe.operators import models, stats
from parcelframe.plans import analysis, prepare


def by_numpy(x, y):
    """Coefficients and classical standard errors from the design matrix itself."""
    design = np.column_stack([np.ones(len(x)), x])
    scale = np.abs(design).max(0)
    inverse = np.linalg.inv((design / scale).T @ (design / scale))
    beta = np.linalg.lstsq(design / scale, y, rcond=None)[0] / scale
    variance = ((y - design @ beta) ** 2).sum() / (len(y) - design.shape[1])
    return beta, np.sqrt(variance * np.diag(inverse)) / scale


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_effects_equal_those_of_the_design_matrix(spark, data):
    source = os.path.join(os.environ["TEST_DATA_DIR"], data)
    train = prepare.model_ready(spark, source).where("split = 'train'").toPandas()
    train["above_or_equal_3ksqft"] = (train.calculatedfinishedsquarefeet >= 3000).astype(int)
    beta, error = by_numpy(train[list(analysis.EFFECT_FEATURES)].to_numpy(float), train.logerror.to_numpy())
    rows = analysis.feature_effects(spark, source).collect()
    assert [r.term for r in rows] == ["intercept", *analysis.EFFECT_FEATURES]
    for r, b, e in zip(rows, beta, error):
        assert r.df == len(train) - 6
        assert np.isclose(r.coefficient, b, rtol=1e-6) and np.isclose(r.std_error, e, rtol=1e-6)
        assert np.isclose(r.statistic, b / e, rtol=1e-6) and np.isclose(r.p_value, t_two_sided(b / e, r.df), rtol=1e-5)


@pytest.mark.parametrize("third", ["a + 2 * b", "5", "a"])
def test_no_effect_is_told_where_features_depend_on_each_other(spark, third):
    df = spark.range(50).selectExpr("id * 1.5 as a", "id * id as b", "sin(id) as y").selectExpr("*", f"{third} as c")
    assert {e[1:4] + e[5:] for e in ((x.term, x.coefficient, x.std_error, x.statistic, x.df, x.p_value)
                                     for x in models.joint_effects(df, ["a", "b", "c"], "y"))} == {(None,) * 4}
    few = models.joint_effects(df.limit(3), ["a", "b"], "y")
    assert few[0].df == 0 and few[0].coefficient is None


def test_moments_of_parts_add_up_to_those_of_the_whole(spark):
    df = spark.range(300).selectExpr("id % 3 as g", "rand(1) + 1e6 as a", "rand(2) * id as b")
    a, b, c = models.Moments.by_group(df, ["a", "b"], "g").values()
    whole, parts = models.Moments.of(df, ["a", "b"]), a + b + c
    assert parts.n == 300 and np.allclose(parts.means, whole.means) and np.allclose(parts.cov, whole.cov, rtol=1e-6)


def test_backtest_equals_a_fit_for_each_month(spark, sf001):
    rows = prepare.model_ready_with_origin(spark, sf001).toPandas()
    month = rows.origin_date.map(lambda d: d.replace(day=1))
    x = np.column_stack([np.ones(len(rows)), rows[list(config.MODEL_FEATURE_SETS[config.CHOSEN_MODEL])].to_numpy(float)])
    got = {r.month: r for r in analysis.backtest_chosen_model(spark, sf001).collect()}
    assert sorted(got) == sorted(set(month))[1:]
    for m, r in got.items():
        past, now = (month < m).to_numpy(), (month == m).to_numpy()
        beta = np.linalg.lstsq(x[past], rows.logerror[past], rcond=None)[0]
        assert (r.num_train, r.num_rows) == (past.sum(), now.sum())
        assert np.isclose(r.rmse, np.sqrt(np.mean((rows.logerror[now] - x[now] @ beta) ** 2)))


def test_model_ready_rows_know_their_extract_row(spark, odd):
    rows = prepare.model_ready_with_origin(spark, odd)
    assert rows.count() == prepare.model_ready(spark, odd).count()
    parcels = spark.read.parquet(f"{odd}/parcels.parquet").select("id", "parcelid")
    assert rows.join(parcels, (rows.origin_id == parcels.id) & (rows.parcelid == parcels.parcelid)).count() == rows.count()


def test_screening_reads_the_rows_once(spark, sf001, monkeypatch):
    train = prepare.model_ready(spark, sf001).where("split = 'train'")
    calls = []
    aggregate = type(train).agg
    monkeypatch.setattr(type(train), "agg", lambda self, *a: calls.append(self) or aggregate(self, *a))
    rows = stats.screen(train, ["has_pool", "more_than_two_bath"], ["taxamount", "roomcnt"], "logerror").collect()
    assert len(calls) == 1 and [r.feature for r in rows] == ["has_pool", "more_than_two_bath", "taxamount", "roomcnt"]
    alone = stats.pearson_tests(train, ["taxamount"], "logerror").first()
    assert (rows[2].r, rows[2].p_value) == (alone.r, alone.p_value)


def test_a_pruned_feature_is_reported_not_skipped(spark, sf001, monkeypatch):
    sparse = prepare.model_ready(spark, sf001).drop("taxamount", "more_than_two_bath")
    monkeypatch.setattr(analysis, "model_ready", lambda *_: sparse)
    rows = {r.feature: r for r in analysis.screen_features(spark, sf001).collect()}
    assert len(rows) == 14 and rows["taxamount"].r is None and not rows["more_than_two_bath"].selected
    with pytest.raises(ValueError, match="more_than_two_bath"):
        analysis.fit_linear_model(spark, sf001)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_features_are_chosen_as_by_refitting_every_model(spark, data):
    source = os.path.join(os.environ["TEST_DATA_DIR"], data)
    rows = prepare.model_ready(spark, source).toPandas()
    rows["above_or_equal_3ksqft"] = (rows.calculatedfinishedsquarefeet >= 3000).astype(int)
    names = sorted(c for c in rows.select_dtypes("number") if c not in ("parcelid", "logerror", "fips")
                   and "census" not in c and "regionid" not in c)
    parts = {s: rows[rows.split == s] for s in ("train", "validate", "test")}

    def errors(features):
        design = lambda part: np.column_stack([np.ones(len(part)), part[features].to_numpy(float)])
        x = design(parts["train"])
        scale = np.abs(x).max(0)
        if (scale == 0).any() or np.linalg.matrix_rank(x / scale, tol=1e-6) < x.shape[1]:
            return None
        beta = np.linalg.lstsq(x / scale, parts["train"].logerror, rcond=None)[0] / scale
        return [float(np.sqrt(np.mean((p.logerror - design(p) @ beta) ** 2))) for p in parts.values()]

    chosen, expected = [], [(None, errors([]))]
    while True:
        tried = [(e[1], n, e) for n in names if n not in chosen and (e := errors([*chosen, n]))]
        if not tried or min(tried)[0] >= expected[-1][1][1] * (1 - 1e-9):
            break
        _, name, found = min(tried)
        chosen.append(name)
        expected.append((name, found))
    got = analysis.select_model_features(spark, source).orderBy("step").collect()
    assert [r.feature for r in got] == [name for name, _ in expected]
    assert np.allclose([tuple(r)[2:] for r in got], [e for _, e in expected], rtol=1e-7)
