"""Headed CSV export and schema-checked import.

Export writes one headed file per task into a new version folder (see
``sources.versioned``).  Import reads with an explicit schema, checks the
header against it, keeps white space in strings, turns empty fields and NaN
into NULL, and sets aside rows that do not parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.columns import nans_to_nulls
from parcelframe.sources import versioned

CORRUPT = "_corrupt_record"

# Options shared by writing and reading, so that a file round-trips exactly:
# white space is data, NULL is an empty field, quotes are doubled (RFC 4180).
_COMMON = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, root: str) -> str:
    """Export ``df`` as headed CSV files below ``root``, in place of the export before.

    The new files are complete before the old ones go.  Of those, only exports of this
    process are deleted; readers never look at any but the newest.
    """
    path = versioned.write_version(df, root, fmt="csv", **_COMMON)
    versioned.remove_own_older(df.sparkSession, root, path)
    return path


@dataclass(frozen=True)
class CsvRead:
    rows: DataFrame
    rejected: DataFrame


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files with their place, and whether their number of quotes is odd."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"), (quotes % 2).alias("odd"), "value")


def _records(lines: DataFrame) -> DataFrame:
    """Whole records (file, first, value) where quoted text holds line breaks.

    A record of several lines begins and ends with an odd number of quotes, so counting
    the odd lines before a line tells whether it continues a record, and which.  The
    count is taken within each block of a file and carried on by the sums of the blocks.
    """
    earlier = (Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("n"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    within = Window.partitionBy("file", "block").orderBy("at")
    placed = lines.withColumn("count", F.coalesce(F.sum("odd").over(within.rowsBetween(*earlier)), F.lit(0))) \
        .withColumn("first", (F.col("block") == 0) & (F.row_number().over(within) == 1)) \
        .join(blocks, ["file", "block"]).withColumn("count", F.col("count") + F.col("before"))
    several = (F.col("odd") == 1) | (F.col("count") % 2 == 1)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = placed.where(several).groupBy("file", F.floor(F.col("count") / 2)).agg(
        F.max("first").alias("first"), F.array_join(F.transform(parts, lambda x: x.value), "\n").alias("value"))
    return placed.where(~several).select("file", "first", "value").unionByName(joined.select("file", "first", "value"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> CsvRead:
    """Read headed CSV with ``schema``; rows that fail to parse go to ``rejected``.

    The header must name the schema's columns in order.  ``rejected`` holds
    the raw text of each bad row in ``_corrupt_record`` next to whatever of
    its fields did parse.  Spark parses the file again for every query of
    ``rejected``; write it with ``quarantine`` rather than counting it directly.

    Several tasks share a large file, also if quoted text in it holds line breaks.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    options = {**_COMMON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    lines = _lines(spark, path)
    if lines.where("odd = 1").isEmpty():
        raw = spark.read.format("csv").options(**options).option("enforceSchema", "false").schema(with_corrupt).load(path)
    else:
        records = _records(lines).withColumn("value", F.regexp_replace("value", "\r$", "")).where("value != ''")
        names = ",".join(schema.fieldNames())
        wrong = records.where(F.col("first") & (F.replace("value", F.lit('"'), F.lit("")) != names)).select("file").first()
        if wrong:
            raise ValueError(f"the header of {wrong[0]} is not {names}")
        parsed = F.from_csv("value", with_corrupt.simpleString()[len("struct<"):-1].replace(":", " "), options)
        raw = records.where(~F.col("first")).select(parsed.alias("_row")).select("_row.*")
    # Spark parses only the columns that a query uses; this one uses all, so that a bad
    # cell rejects its row whatever is selected afterwards.
    every = F.size(F.array(*[F.col(f"`{f.name}`").cast("string") for f in schema.fields])) == len(schema.fields)
    good = nans_to_nulls(raw.where(F.col(CORRUPT).isNull() & every).drop(CORRUPT))
    bad = raw.where(F.col(CORRUPT).isNotNull() & every)
    return CsvRead(good, bad)


def quarantine(spark: SparkSession, read: CsvRead, root: str) -> int:
    """Write the rejected rows to a new version below ``root``; returns how many there were."""
    path = versioned.write_version(read.rejected, root)
    return spark.read.parquet(path).count()
