"""Results follow their sources and hold at the edges: ties in rank, few points, many rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import types as T

from parcelframe.functions.distributions import t_two_sided
from parcelframe.operators.models import _least_squares
from parcelframe.plans import extract, profiling
from parcelframe.sources import csv


def test_extract_jobs_follow_a_changed_source(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        os.symlink(f"{sf001}/{name}", tmp_path / name)
    source = str(tmp_path)
    rows = lambda: [tuple(r) for r in profiling.extract_shape(spark, source).collect()]
    before, cached = rows(), extract.cached_parcel_extract(spark, source).count()
    half = spark.read.parquet(f"{sf001}/parcels.parquet").where("id % 2 = 0").toPandas()
    os.unlink(tmp_path / "parcels.parquet")
    spark.createDataFrame(half, spark.read.parquet(f"{sf001}/parcels.parquet").schema).coalesce(1) \
        .write.parquet(f"{source}/parcels.parquet")
    assert rows() != before
    assert extract.cached_parcel_extract(spark, source).count() == cached


def test_collinear_features_fit_as_well_as_an_independent_solver():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 4)) * [1e6, 1e5, 1, 0.1]
    x = np.column_stack([x, x[:, 0] + x[:, 1], 3 * x[:, 2]])
    y = x @ [1e-6, 2e-6, 0.5, 4, 0, 0] + rng.normal(size=500)
    x, y = x - x.mean(0), y - y.mean()
    got = _least_squares(x.T @ x / 500, x.T @ y / 500)
    scale = x.std(0)
    best = np.linalg.lstsq(x / scale, y, rcond=1e-9)[0] / scale
    assert math.isclose(((y - x @ got) ** 2).sum(), ((y - x @ best) ** 2).sum(), rel_tol=1e-9)
    assert np.linalg.norm(got) <= np.linalg.norm(best) * (1 + 1e-9)


@pytest.mark.parametrize("t", [0.5, 2.0, 5.0, 8.0])
def test_p_values_agree_on_both_sides_of_the_series(t):
    below, above = t_two_sided(t, 1e7), t_two_sided(t, 1e7 * (1 + 1e-9))
    assert math.isclose(below, above, rel_tol=1e-6)
    assert above > math.erfc(t / math.sqrt(2))


def test_csv_keeps_line_breaks_and_judges_whole_rows(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType()),
                           T.StructField("text", T.StringType())])
    rows = [(1, 2, "two\nlines"), (2, None, 'a "quoted", one'), (3, 4, "plain")]
    path = csv.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "good"))
    assert sorted(map(tuple, csv.read_csv(spark, path, schema).rows.collect())) == rows
    (tmp_path / "bad.csv").write_text("id,n,text\n1,x,a\n2,5,b\n")  # made up: x is no number
    read = csv.read_csv(spark, str(tmp_path / "bad.csv"), schema)
    assert [r.id for r in read.rows.select("id").collect()] == [2]
    assert read.rejected.select("id").count() == 1
