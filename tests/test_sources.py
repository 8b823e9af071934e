"""CSV round trips, quarantine, versioned saves and the extract cache."""

import os
import tempfile
import datetime as dt

import pytest
from pyspark.sql import types as T

from parcelframe import schemas
from parcelframe.plans import extract
from parcelframe.sources import csv, versioned
from parcelframe.session import path_exists

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("desc", T.StringType()),
    T.StructField("x", T.DoubleType()), T.StructField("d", T.DateType()),
])


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="parcelframe-src-")


def test_csv_round_trip_keeps_blanks_nulls_and_doubles(spark):
    rows = [(1, "Zoned Electric ", 0.1 + 0.2, dt.date(2017, 1, 31)),
            (2, " 0100", 1e-300, None),
            (3, None, None, dt.date(2017, 12, 1)),
            (4, 'say "hi", then', 123456789.123456789, dt.date(2017, 6, 6))]
    df = spark.createDataFrame(rows, SCHEMA)
    path = csv.write_csv(df, _scratch() + "/out")
    back = csv.read_csv(spark, path, SCHEMA)
    assert sorted(tuple(r) for r in back.rows.collect()) == sorted(rows, key=lambda r: r[0])
    assert csv.quarantine(spark, back, _scratch() + "/rejected") == 0


def test_csv_nan_becomes_null_and_bad_rows_are_quarantined(spark):
    folder = _scratch()
    # Made-up text for the test: one NaN cell and one row whose id does not parse.
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("id,desc,x,d\n1,a,NaN,2017-01-01\nnot-a-number,b,2.0,2017-01-02\n3,c,3.5,2017-01-03\n")
    read = csv.read_csv(spark, folder, SCHEMA)
    good = sorted(tuple(r) for r in read.rows.collect())
    assert good == [(1, "a", None, dt.date(2017, 1, 1)), (3, "c", 3.5, dt.date(2017, 1, 3))]
    assert csv.quarantine(spark, read, _scratch() + "/rejected") == 1


def test_incomplete_version_is_ignored(spark):
    root = _scratch() + "/table"
    assert versioned.latest_complete(spark, root) is None
    first = versioned.write_version(spark.range(3), root)
    # A folder left by a stopped run: newer name, no commit marker.
    os.makedirs(root + "/v-99990101T000000000000-deadbeef")
    assert versioned.latest_complete(spark, root) == first
    second = versioned.write_version(spark.range(5), root)
    assert versioned.read_latest(spark, root).count() == 5
    assert path_exists(spark, first) and second > first


def test_cached_extract_refresh_writes_a_new_copy(spark, sf001):
    root = _scratch() + "/cache"
    first = versioned.write_version(spark.range(1), root)
    built = extract.cached_extract(spark, sf001, root=root, refresh=True)
    assert versioned.latest_complete(spark, root) > first
    assert built.count() == extract.extract_frame(spark, sf001).count()


def test_cached_extract_hit_reads_no_sources(spark, sf001):
    root = _scratch() + "/cache"
    built = extract.cached_extract(spark, sf001, root=root)
    n = built.count()
    again = extract.cached_extract(spark, "/no/such/source/folder", root=root)
    assert again.count() == n
    assert again.schema == built.schema
    assert [(f.name, f.dataType) for f in again.schema] == [(f.name, f.dataType) for f in schemas.EXTRACT]


def test_full_extract_survives_csv(spark, odd):
    ex = extract.extract_frame(spark, odd)
    path = csv.write_csv(ex, _scratch() + "/csv")
    back = csv.read_csv(spark, path, schemas.EXTRACT).rows
    assert [f.dataType for f in back.schema] == [f.dataType for f in schemas.EXTRACT]
    assert back.exceptAll(ex).count() == 0 and ex.exceptAll(back).count() == 0


def test_a_second_export_replaces_the_first(spark):
    root = _scratch() + "/export"
    for n in (3, 5):
        path = csv.write_csv(spark.range(n), root)
    assert os.listdir(root) == [os.path.basename(path)]
    assert csv.read_csv(spark, path, T.StructType([T.StructField("id", T.LongType())])).rows.count() == 5


def test_a_large_file_with_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    # Made up: long texts with line breaks, blank lines, quotes and lone quotes, so that blocks of the file end within them.
    texts = [None, "plain", 'a "b" c', "two\nlines", '"\n"\n\n,x\r\ny', "\n" * 40, 'say "\nno', "z" * 300, " é "]
    rows = [(i, texts[i % len(texts)], i / 7, None) for i in range(900)]
    path = csv.write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path / "big"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert csv._lines(spark, path).rdd.getNumPartitions() > 5
        read = csv.read_csv(spark, path, SCHEMA)
        assert sorted(map(tuple, read.rows.collect())) == rows
        assert read.rejected.count() == 0
        plain = csv.write_csv(spark.createDataFrame(rows[:2] * 400, SCHEMA).coalesce(1), str(tmp_path / "plain"))
        assert csv.read_csv(spark, plain, SCHEMA).rows.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_wrong_header_is_refused_also_with_line_breaks(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,text,x,d\n1,"a\nb",2.0,\n')  # made up: the second column has another name
    with pytest.raises(ValueError):
        csv.read_csv(spark, str(tmp_path / "x.csv"), SCHEMA)
