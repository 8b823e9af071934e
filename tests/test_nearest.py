"""The nearest points against a comparison of all pairs, for evenly and very unevenly spread points."""

import random

from parcelframe.operators import nearest


def by_hand(rows, count):
    out = {}
    for i, x, y, _ in rows:
        others = sorted(((x - a) ** 2 + (y - b) ** 2, j, v) for j, a, b, v in rows if j != i)
        out[i] = [v for _, _, v in others[:count]]
    return out


def check(spark, rows, count, tile):
    df = spark.createDataFrame(rows, "id long, x long, y long, value double").repartition(5)
    got = nearest.nearest_values(df, count, tile).collect()
    assert len(got) == len(rows)
    assert {r.id: r["values"] for r in got} == by_hand(rows, count)


def test_nearest_points_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    spots = [(rng.randrange(-10**9, 10**9), rng.randrange(-10**9, 10**9)) for _ in range(60)]  # far apart
    spots += [(rng.randrange(40), rng.randrange(40)) for _ in range(500)]  # a dense town with many ties
    spots += [(7, 7)] * 150 + [(5000, i) for i in range(150)]  # a tower, and a street
    rng.shuffle(spots)
    rows = [(i * 3, x, y, float(i)) for i, (x, y) in enumerate(spots)]
    check(spark, rows, 4, 16)
    moved = [(i, x + 123_457, y - 98_765, v) for i, x, y, v in rows]
    check(spark, moved, 10, 64)


def test_fewer_points_than_asked_for(spark):
    check(spark, [(1, 0, 0, 1.0), (2, 0, 0, 2.0), (3, 9, 9, 3.0)], 10, 1024)
    check(spark, [(1, 0, 0, 1.0)], 10, 1024)
    assert nearest.nearest_values(spark.createDataFrame([], "id long, x long, y long, value double"), 3).count() == 0
