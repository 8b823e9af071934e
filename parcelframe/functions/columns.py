"""Missing values, flags and rounding as native Spark expressions.

Missing means NULL, and for floating-point columns also NaN: Spark treats NaN
as an ordinary value (counted, and greater than every number), so every
operator that speaks of "missing" goes through ``is_missing``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def quoted(name: str) -> Column:
    """Column by exact name, even with dots or other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for floating-point columns; never NULL."""
    c = quoted(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(name: str, dtype: T.DataType) -> Column:
    return ~is_missing(name, dtype)


def nan_to_null(name: str) -> Column:
    """The value with NaN turned into NULL."""
    c = quoted(name)
    return F.when(~F.isnan(c), c)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, keeping order and names."""
    targets = {f.name: nan_to_null(f.name) for f in df.schema.fields if is_floating(f.dataType)}
    return df.withColumns(targets) if targets else df


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree, keeping generated code shallow for wide tables."""
    if not terms:
        return F.lit(0)
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0]


def missing_count(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Number of missing cells of each row over ``columns`` (default: all)."""
    names = list(df.columns if columns is None else columns)
    return _balanced_sum([is_missing(n, field_type(df, n)).cast("int") for n in names])


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0; a NULL predicate gives 0, never NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def null_safe_not_equal(c: Column, value) -> Column:
    """``c != value`` where a NULL ``c`` counts as different."""
    return ~c.eqNullSafe(F.lit(value))


def round_half_even(c: Column, decimals: int = 0) -> Column:
    """Round binary doubles half to even the way NumPy does: scale, rint, unscale.

    ``round``/``bround`` round the decimal expansion, so 1.015 gives 1.02; this
    gives 1.01 because 1.015 * 100 is 101.49999... in binary.
    """
    scale = float(10 ** decimals)
    if decimals == 0:
        return F.rint(c)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def ratio_rounded(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """``numerator / denominator`` rounded half to even; NULL for a 0 or missing side."""
    safe_den = F.when(denominator != 0, denominator)
    return round_half_even(F.try_divide(numerator, safe_den), decimals)
