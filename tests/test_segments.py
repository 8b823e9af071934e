"""Segments against a search through every division of every part."""

import os

import numpy as np
import pytest

from parcelframe.operators import segments
from parcelframe.plans import analysis, prepare


def by_hand(rows, names, node=1, total=None):
    """All parts with their division, by trying every threshold."""
    total = total or len(rows)
    y = rows.logerror.to_numpy()
    found = {node: (None, None, len(rows), y.mean())}
    if node >= 8:
        return found
    tried = []
    for name in names:
        x = rows[name].to_numpy(float)
        order = np.argsort(x, kind="stable")
        n = np.arange(1, len(x))
        left = np.cumsum(y[order] - y.mean())[:-1]
        gain = left**2 / n + left**2 / (len(x) - n)
        fits = (x[order][1:] != x[order][:-1]) & (n * 100 >= total) & ((len(x) - n) * 100 >= total)
        tried += [(g, name, t) for g, t in zip(gain[fits], x[order][:-1][fits])]
    if not tried or max(tried)[0] <= 1e-12 * (y**2).sum():
        return found
    top = max(tried)[0]
    _, name, threshold = min((t for t in tried if t[0] >= top * (1 - 1e-9)), key=lambda t: t[1:])
    found[node] = (name, threshold, *found[node][2:])
    side = rows[name] <= threshold
    return found | by_hand(rows[side], names, 2 * node, total) | by_hand(rows[~side], names, 2 * node + 1, total)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_segments_equal_a_full_search(spark, data):
    source = os.path.join(os.environ["TEST_DATA_DIR"], data)
    rows = prepare.model_ready(spark, source).toPandas()
    names = [c for c in rows.select_dtypes("number") if c not in ("parcelid", "logerror", "fips")
             and "census" not in c and "regionid" not in c]
    expected = by_hand(rows[rows.split == "train"], names)
    got = {r.node: r for r in analysis.mispriced_segments(spark, source).collect()}
    assert {n: (r.feature, r.threshold, r.num_rows) for n, r in got.items()} == {n: e[:3] for n, e in expected.items()}
    assert all(np.isclose(r.mean_logerror, expected[n][3]) for n, r in got.items())
    validate = rows[rows.split == "validate"]
    assert got[1].num_validate == len(validate)
    if got[1].feature:
        side = validate[validate[got[1].feature] <= got[1].threshold]
        assert got[2].num_validate == len(side) and np.isclose(got[2].mean_validate, side.logerror.mean())


def test_equal_targets_and_no_rows_are_left_whole(spark):
    df = spark.range(500).selectExpr("id as a", "0.1 as y")
    assert segments.fit_segments(df.selectExpr("a", "double(y) as y"), ["a"], "y") == []
    assert segments.fit_segments(df.selectExpr("a", "double(y) as y").limit(0), ["a"], "y") == []
