"""Missing data: sparse column and row pruning, constant fills, train-fitted imputation.

Fits (medians, modes, group modes) are learned from one DataFrame and applied
to any other, so validate and test rows never influence them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.columns import is_missing, is_present, missing_count, quoted
from parcelframe.operators.profile import group_mode
from parcelframe.operators.quantiles import quantile_values
from parcelframe.operators.small import broadcast_if_small


def present_shares(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, float | None]:
    """Share of rows where each column is present (one aggregate, one small row)."""
    cols = list(df.columns if columns is None else columns)
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_present(c, df.schema[c].dataType)).alias(f"_c{i}")
                   for i, c in enumerate(cols)]).first()
    n = row["_n"]
    return {c: (row[f"_c{i}"] / n if n else None) for i, c in enumerate(cols)}


def kept_columns(shares: Mapping[str, float | None], threshold: float) -> list[str]:
    """Columns whose present share reaches ``threshold`` (equality keeps)."""
    return [c for c, s in shares.items() if s is not None and s >= threshold]


def drop_sparse_columns(df: DataFrame, threshold: float,
                        keep: Sequence[str] = ()) -> tuple[DataFrame, dict[str, float | None]]:
    """Keep columns whose present share is >= ``threshold``; ``keep`` columns always stay
    and are not measured.  Returns the narrowed table and the measured shares."""
    measured = [c for c in df.columns if c not in keep]
    shares = present_shares(df, measured)
    kept = set(kept_columns(shares, threshold)) | set(keep)
    return df.select(*[quoted(c) for c in df.columns if c in kept]), shares


def row_present_share(df: DataFrame, columns: Sequence[str]):
    """Present share of each row over ``columns``, as a double column."""
    width = len(columns)
    return (F.lit(width) - missing_count(df, columns)) / F.lit(float(width))


def drop_sparse_rows(df: DataFrame, threshold: float,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose present share over ``columns`` (default all) is >= ``threshold``.

    The share is compared as a fraction, not as a rounded cell count.
    """
    cols = list(df.columns if columns is None else columns)
    return df.where(row_present_share(df, cols) >= F.lit(threshold))


def prune_missing(df: DataFrame, column_threshold: float, row_threshold: float,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Sparse columns first, then rows sparse over the surviving measured columns."""
    narrowed, _ = drop_sparse_columns(df, column_threshold, keep)
    measured = [c for c in narrowed.columns if c not in keep]
    return drop_sparse_rows(narrowed, row_threshold, measured)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace missing values (NULL, NaN) with a constant per column."""
    out = {}
    for name, value in values.items():
        dtype = df.schema[name].dataType
        out[name] = F.when(is_missing(name, dtype), F.lit(value).cast(dtype)).otherwise(quoted(name))
    return df.withColumns(out)


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """Fill a missing ``target`` from ``source`` of the same row; missing in both gives NULL."""
    present = [F.when(is_present(c, df.schema[c].dataType), quoted(c)) for c in (target, source)]
    return df.withColumn(target, F.coalesce(present[0], present[1].cast(df.schema[target].dataType)))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no missing value among ``columns`` (default all)."""
    cols = list(df.columns if columns is None else columns)
    return df.where(missing_count(df, cols) == 0)


# ---------------------------------------------------------------------------
# Fitted imputers


@dataclass(frozen=True)
class MedianFill:
    """Exact (or approximate) medians learned from a training table."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str], exact: bool = True) -> "MedianFill":
        q = quantile_values(train, list(columns), [0.5], exact=exact)
        return cls({c: v[0] for c, v in q.items()})

    def apply(self, df: DataFrame, as_double: bool = True) -> DataFrame:
        """Fill missing values; ``as_double`` keeps fractional medians of integer
        columns, otherwise the column keeps its type (median rounded half to even)."""
        out = {}
        for name, med in self.medians.items():
            dtype = df.schema[name].dataType
            c = F.when(is_present(name, dtype), quoted(name))
            if as_double:
                c = c.cast("double")
                fill = F.lit(med).cast("double")
            elif isinstance(dtype, T.IntegralType):
                fill = F.rint(F.lit(med).cast("double")).cast(dtype)
            else:
                fill = F.lit(med).cast(dtype)
            out[name] = c if med is None else F.coalesce(c, fill)
        return df.withColumns(out)


@dataclass(frozen=True)
class ModeFill:
    """Most frequent training value, the smallest on a tie."""

    column: str
    value: object

    @classmethod
    def fit(cls, train: DataFrame, column: str) -> "ModeFill":
        dtype = train.schema[column].dataType
        counts = (train.where(is_present(column, dtype)).groupBy(quoted(column).alias("_v"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        best = counts.orderBy(F.col("_n").desc(), F.col("_v")).limit(1).collect()
        return cls(column, best[0]["_v"] if best else None)

    def apply(self, df: DataFrame) -> DataFrame:
        if self.value is None:
            return df
        dtype = df.schema[self.column].dataType
        return df.withColumn(self.column, F.when(is_missing(self.column, dtype), F.lit(self.value)
                                                 .cast(dtype)).otherwise(quoted(self.column)))


@dataclass(frozen=True)
class GroupModeFill:
    """Per-key most frequent training value, used to fill the value from the key.

    ``mapping`` has columns ``key_name``, ``mode_name`` and ``num_rows``.
    """

    key: str
    value: str
    mapping: DataFrame
    key_name: str = "zips"
    mode_name: str = "most_regionid"

    @classmethod
    def fit(cls, train: DataFrame, key: str, value: str, only_keys_missing_value: bool = True,
            exclude_keys: Sequence = (), key_name: str = "zips",
            mode_name: str = "most_regionid") -> "GroupModeFill":
        """Learn the key -> most frequent value mapping.

        With ``only_keys_missing_value`` only keys that have a training row with
        a missing value are mapped.  Keys without any present value map to
        nothing.  ``exclude_keys`` are never mapped.
        """
        modes = group_mode(train, key, value, key_name=key_name, mode_name=mode_name)
        if only_keys_missing_value:
            vt, kt = train.schema[value].dataType, train.schema[key].dataType
            wanted = (train.where(is_missing(value, vt) & is_present(key, kt))
                      .select(quoted(key).alias(key_name)).distinct())
            modes = modes.join(wanted, key_name, "left_semi")
        if exclude_keys:
            modes = modes.where(~F.col(key_name).isin(*exclude_keys))
        return cls(key, value, modes.select(key_name, mode_name, "num_rows"), key_name, mode_name)

    def apply(self, df: DataFrame, filled_flag: str | None = None) -> DataFrame:
        """Fill missing values from the mapping; optionally flag rows that were filled."""
        dtype = df.schema[self.value].dataType
        m = broadcast_if_small(self.mapping.select(
            F.col(self.key_name).alias("_mk"), F.col(self.mode_name).alias("_mv")))
        joined = df.join(m, quoted(self.key) == F.col("_mk"), "left")
        need = is_missing(self.value, dtype)
        cols = {self.value: F.when(need, F.col("_mv").cast(dtype)).otherwise(quoted(self.value))}
        if filled_flag:
            cols[filled_flag] = need & F.col("_mv").isNotNull()
        return joined.withColumns(cols).drop("_mk", "_mv")
