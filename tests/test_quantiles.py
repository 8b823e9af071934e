"""Exact quantiles agree with NumPy's linear interpolation on awkward groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.operators.quantiles import (approx_quantiles, column_quantiles, exact_quantiles,
                                             quantile_values, to_long)

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(7)
    rows = [("heavy", float(x)) for x in rng.lognormal(8, 2.5, 30000)]
    rows += [("ties", 4.0)] * 20000 + [("ties", 9.0)] * 3
    rows += [("tiny", x) for x in (1.0, 2.0, 3.0, 100.0)]
    rows += [("one", 42.0)]
    rows += [(None, 5.0), (None, 7.0)]
    return spark.createDataFrame(rows, "g string, value double").repartition(7), rows


@pytest.mark.parametrize("direct_max", [1_000_000, 100, 0])
def test_exact_matches_numpy(groups, direct_max):
    # direct_max below a group's size sends it through the bracket-and-band path.
    df, rows = groups
    names = [f"p{i}" for i in range(len(PROBS))]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "value", PROBS, names,
                                              direct_max=direct_max).collect()}
    by = {}
    for g, x in rows:
        by.setdefault(g, []).append(x)
    for g, xs in by.items():
        exp = np.quantile(np.array(xs), PROBS)
        assert got[g]["n"] == len(xs)
        assert np.allclose([got[g][n] for n in names], exp, rtol=1e-12, atol=0), g


def test_unsorted_probabilities_keep_their_names(groups):
    df, _ = groups
    r = exact_quantiles(df.where(F.col("g") == "tiny"), ["g"], "value", [0.75, 0.25], ["hi", "lo"],
                        direct_max=0).first()
    assert (r["lo"], r["hi"]) == (1.75, 27.25)


def test_tiny_group_interpolates(groups):
    df, _ = groups
    r = exact_quantiles(df.where(F.col("g") == "tiny"), ["g"], "value", [0.75], ["q3"]).first()
    assert r["q3"] == 27.25  # 3 + 0.25 * (100 - 3); an approximate quantile would say 3


def test_approx_within_rank_bound(groups):
    df, rows = groups
    xs = np.sort([x for g, x in rows if g == "heavy"])
    n = len(xs)
    r = approx_quantiles(df.where(F.col("g") == "heavy"), ["g"], "value", [0.5], ["m"]).first()
    i = max(0, int(np.floor(0.5 * (n - 1) - 0.001 * n)))
    j = min(n - 1, int(np.ceil(0.5 * (n - 1) + 0.001 * n)))
    assert xs[i] <= r["m"] <= xs[j]


def test_to_long_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), None), (None, 3)], "a double, b int")
    long = to_long(df, ["a", "b"]).collect()
    assert sorted((r["column_name"], r["value"]) for r in long) == [("a", 1.0), ("b", 1.0), ("b", 3.0)]


def test_column_without_values_maps_to_none(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    q = quantile_values(df, ["a", "b"], [0.5])
    assert q == {"a": [None], "b": [1.5]}
    assert column_quantiles(df, ["a"], [0.5]).count() == 0
