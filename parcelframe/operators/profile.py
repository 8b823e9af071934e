"""Profiling: shapes, types, missing counts, describes, modes and frequencies.

Each profile is one scan with partial aggregation on the executors; the
per-column statistics of a wide table come from a single aggregate reshaped
with ``unpivot``, never from a job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.columns import is_missing, is_present, missing_count, quoted
from parcelframe.operators.quantiles import exact_quantiles, approx_quantiles, to_long


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of integer and floating-point columns, codes and ids included."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``num_rows`` and ``num_columns``."""
    return df.agg(F.count(F.lit(1)).alias("num_rows")).select(
        "num_rows", F.lit(len(df.columns)).cast("int").alias("num_columns"))


def _per_column(df: DataFrame, exprs: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregate of one expression per column, reshaped to one row per column.

    The table's row count rides along as ``_n``.
    """
    names = list(exprs)
    aliases = [f"_c{i}" for i in range(len(names))]
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[exprs[n].alias(a) for n, a in zip(names, aliases)])
    long = wide.unpivot(["_n"], aliases, "_alias", value_name)
    index = df.sparkSession.createDataFrame(
        [(a, n, i + 1) for i, (n, a) in enumerate(zip(names, aliases))],
        "_alias string, column_name string, position int")
    return long.join(F.broadcast(index), "_alias").drop("_alias")


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-missing count of each column."""
    counts = _per_column(df, {f.name: F.count_if(is_present(f.name, f.dataType))
                              for f in df.schema.fields}, "non_null")
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields],
        "column_name string, data_type string")
    return (counts.join(F.broadcast(types), "column_name")
            .select("position", "column_name", "data_type", F.col("non_null").cast("long"))
            .orderBy("position"))


def column_null_profile(df: DataFrame) -> DataFrame:
    """``columns``, ``num_rows_missing`` and ``pct_rows_missing`` per column, in order."""
    counts = _per_column(df, {f.name: F.count_if(is_missing(f.name, f.dataType))
                              for f in df.schema.fields}, "num_rows_missing")
    return (counts.select("position", F.col("column_name").alias("columns"),
                    F.col("num_rows_missing").cast("long"),
                    F.try_divide(F.col("num_rows_missing"), F.col("_n")).alias("pct_rows_missing"))
            .orderBy("position").drop("position"))


def row_null_profile(df: DataFrame) -> DataFrame:
    """Histogram of missing cells per row, with the share of the table width."""
    width = len(df.columns)
    return (df.select(missing_count(df).cast("long").alias("num_cols_missing"))
            .groupBy("num_cols_missing").agg(F.count(F.lit(1)).alias("num_rows"))
            .withColumn("pct_cols_missing", F.col("num_cols_missing") / F.lit(float(width)))
            .orderBy("num_cols_missing"))


def rank_columns_by_nulls(df: DataFrame) -> DataFrame:
    """Columns from most to least missing, ties by name, with a 1-based rank."""
    prof = column_null_profile(df).select("columns", "num_rows_missing")
    # One row per column: the window runs over the schema width, not the data.
    w = Window.orderBy(F.col("num_rows_missing").desc(), F.col("columns"))
    return (prof.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "columns", "num_rows_missing").orderBy("rank"))


def describe(df: DataFrame, columns: Sequence[str] | None = None,
             exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max of present values.

    One row per column (numeric columns by default); a column with no present
    value has count 0 and NULL statistics.
    """
    cols = numeric_columns(df) if columns is None else list(columns)
    long = to_long(df, cols)
    moments = {"mean": F.avg("value"), "std": F.stddev_samp("value"), "min": F.min("value"),
               "max": F.max("value")}
    fn = exact_quantiles if exact else approx_quantiles
    stats = fn(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
               extra=moments)
    index = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _pos int")
    return (F.broadcast(index).join(stats, "column_name", "left")
            .select("_pos", "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "q1", "median", "q3", "max")
            .orderBy("_pos").drop("_pos"))


def mean_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and exact median of present values per column."""
    d = describe(df, columns)
    return d.select("column_name", "mean", "median")


def value_counts(df: DataFrame, column: str, where: Column | None = None,
                 count_name: str = "num_rows") -> DataFrame:
    """Frequency of each non-NULL value, largest first, ties by value."""
    src = df if where is None else df.where(where)
    return (src.where(quoted(column).isNotNull())
            .groupBy(quoted(column)).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), quoted(column)))


def columns_ending(df: DataFrame, suffix: str) -> list[str]:
    """Names of the columns that end in ``suffix``, in table order."""
    return [c for c in df.columns if c.endswith(suffix)]


def value_counts_of(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """Frequency of every value of several columns, missing included: column_name, value, num_rows.

    Rows are first counted by the combination of all values, which for codes are few, so
    the table is read once and no row of it is multiplied.  ``kind`` is the common type.
    """
    together = df.groupBy(*[quoted(c).cast(kind).alias(f"_c{i}") for i, c in enumerate(columns)]).agg(
        F.count(F.lit(1)).alias("_n"))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("value"))
                      for i, c in enumerate(columns)])
    return (together.select(F.explode(cells).alias("_cell"), "_n").groupBy("_cell.column_name", "_cell.value")
            .agg(F.sum("_n").alias("num_rows")))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, the missing value included once."""
    return df.select(quoted(column)).distinct()


def modes(df: DataFrame, column: str, count_name: str = "num_rows") -> DataFrame:
    """Every most frequent non-missing value, with its count."""
    present = df.where(is_present(column, df.schema[column].dataType))
    counts = present.groupBy(quoted(column)).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.agg(F.max(count_name)).first()[0]
    if top is None:
        return counts.limit(0)
    return counts.where(F.col(count_name) == top)


def group_mode(df: DataFrame, key: str, value: str, key_name: str | None = None,
               mode_name: str = "mode", count_name: str = "num_rows") -> DataFrame:
    """Most frequent non-missing ``value`` per non-missing ``key``; ties take the smallest.

    Pre-aggregates ``(key, value)`` counts on the map side, so a hot key costs
    one row per distinct value and map task.  Also returns ``tied``: whether
    another value has the same count.
    """
    kt, vt = df.schema[key].dataType, df.schema[value].dataType
    counts = (df.where(is_present(key, kt) & is_present(value, vt))
              .groupBy(quoted(key).alias("_k"), quoted(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_cnt")))
    top = counts.groupBy("_k").agg(F.max("_cnt").alias("_top"))
    best = (counts.join(top, "_k").where(F.col("_cnt") == F.col("_top"))
            .groupBy("_k").agg(F.min("_v").alias(mode_name), F.first("_top").alias(count_name),
                               (F.count(F.lit(1)) > 1).alias("tied")))
    return best.withColumnRenamed("_k", key_name or key)


def predicate_agreement(df: DataFrame, a: Column, b: Column, name: str = "agreement_pct") -> DataFrame:
    """Percentage (0-100) of rows on which two predicates agree; NULL counts as false."""
    a2 = F.coalesce(a, F.lit(False))
    b2 = F.coalesce(b, F.lit(False))
    return df.agg((F.avg((a2 == b2).cast("double")) * 100).alias(name))


def null_profile_by_group(df: DataFrame, group: str) -> DataFrame:
    """Missing count and share of every column within each group (NULL is a group)."""
    cols = [f for f in df.schema.fields]
    aliases = [f"_c{i}" for i in range(len(cols))]
    wide = df.groupBy(quoted(group).alias("_g")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(a) for f, a in zip(cols, aliases)])
    long = wide.unpivot(["_g", "num_rows"], aliases, "_alias", "num_missing")
    index = df.sparkSession.createDataFrame(
        [(a, f.name) for f, a in zip(cols, aliases)], "_alias string, column_name string")
    return (long.join(F.broadcast(index), "_alias")
            .select(F.col("_g").alias(group), "column_name", "num_rows",
                    F.col("num_missing").cast("long"),
                    (F.col("num_missing") / F.col("num_rows")).alias("pct_missing")))



def summarize(df: DataFrame, exact: bool = True) -> DataFrame:
    """Per column: type, non-missing count, table shape and, if numeric, describe statistics."""
    counts = _per_column(df, {f.name: F.count_if(is_present(f.name, f.dataType))
                              for f in df.schema.fields}, "non_null")
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields],
        "column_name string, data_type string")
    num = describe(df, numeric_columns(df), exact=exact).drop("count")
    return (counts.join(F.broadcast(types), "column_name")
            .join(num, "column_name", "left")
            .select("position", "column_name", "data_type",
                    F.col("non_null").cast("long"), F.col("_n").cast("long").alias("row_count"),
                    F.lit(len(df.columns)).cast("int").alias("column_count"),
                    "mean", "std", "min", "q1", "median", "q3", "max")
            .orderBy("position").drop("position"))
