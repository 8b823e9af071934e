"""Pruning thresholds, constant fills and train-fitted imputation."""

from pyspark.sql import functions as F

from parcelframe.operators import missing


def test_column_threshold_equality_keeps(spark):
    # a: 3 of 5 present (0.6), b: 2 of 5 (0.4), k: never measured.
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, None), (3, 3.0, 2.0), (4, None, None),
                                (5, None, None)], "k long, a double, b double")
    narrowed, shares = missing.drop_sparse_columns(df, 0.6, keep=("k",))
    assert narrowed.columns == ["k", "a"]
    assert shares == {"a": 0.6, "b": 0.4}


def test_row_share_compares_fraction(spark):
    # 25 columns, 7 present: 7/25 = 0.28 passes a 0.28 threshold.
    cols = [f"c{i}" for i in range(25)]
    row = tuple([1.0] * 7 + [None] * 18)
    df = spark.createDataFrame([row], ", ".join(f"{c} double" for c in cols))
    assert missing.drop_sparse_rows(df, 0.28).count() == 1
    assert missing.drop_sparse_rows(df, 0.2801).count() == 0


def test_prune_measures_rows_over_surviving_columns(spark):
    df = spark.createDataFrame([(1, 1.0, None, None), (2, None, 5.0, None), (3, 2.0, 6.0, None)],
                               "k long, a double, b double, c double")
    out = missing.prune_missing(df, 0.6, 1.0, keep=("k",))
    assert out.columns == ["k", "a", "b"]
    assert [r["k"] for r in out.collect()] == [3]


def test_fill_constants_keeps_present_values(spark):
    df = spark.createDataFrame([("None", None), (None, 1), ("Central", None)], "h string, t int")
    got = missing.fill_constants(df, {"h": "None", "t": 0}).collect()
    assert [(r["h"], r["t"]) for r in got] == [("None", 0), ("None", 1), ("Central", 0)]


def test_median_fill_is_fractional_and_train_only(spark):
    train = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "q long")
    other = spark.createDataFrame([(None,), (100,)], "q long")
    fit = missing.MedianFill.fit(train, ["q"])
    assert fit.medians == {"q": 2.5}
    assert [r["q"] for r in fit.apply(other).collect()] == [2.5, 100.0]
    assert [r["q"] for r in fit.apply(other, as_double=False).collect()] == [2, 100]


def test_mode_fill_takes_smallest_on_tie(spark):
    train = spark.createDataFrame([(1990,), (1990,), (1950,), (1950,), (None,), (2000,)], "y long")
    fit = missing.ModeFill.fit(train, "y")
    assert fit.value == 1950
    filled = fit.apply(spark.createDataFrame([(None,), (1960,)], "y long")).collect()
    assert [r["y"] for r in filled] == [1950, 1960]


def test_group_mode_fill(spark):
    train = spark.createDataFrame(
        [(1, 10, 100), (2, 10, 100), (3, 10, 200), (4, 10, None),   # zip 10: city 100 wins
         (5, 20, 300), (6, 20, 400), (7, 20, None),                 # zip 20: tie, smallest 300
         (8, 30, None),                                             # zip 30: no city at all
         (9, 40, 500), (10, 40, 500)],                              # zip 40: no missing city
        "id long, zip long, city long")
    fit = missing.GroupModeFill.fit(train, "zip", "city")
    mapping = {r["zips"]: (r["most_regionid"], r["num_rows"]) for r in fit.mapping.collect()}
    assert mapping == {10: (100, 2), 20: (300, 1)}
    rows = spark.createDataFrame([(1, 10, None), (2, 20, None), (3, 30, None), (4, 40, None),
                                  (5, None, None), (6, 10, 7)], "id long, zip long, city long")
    got = {r["id"]: (r["city"], r["filled"]) for r in fit.apply(rows, "filled").collect()}
    assert got == {1: (100, True), 2: (300, True), 3: (None, False), 4: (None, False),
                   5: (None, False), 6: (7, False)}


def test_drop_incomplete_rows_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "id long, x double")
    assert [r["id"] for r in missing.drop_incomplete_rows(df).collect()] == [1]
    assert missing.drop_incomplete_rows(df, ["id"]).where(F.col("id") > 0).count() == 3
