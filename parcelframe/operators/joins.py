"""Joins: latest row per key, lookup attachment, suffixed and null-safe joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.columns import is_present, quoted

# Largest lookup, in rows, that is shipped to every executor.  Beyond it the
# lookup join falls back to a shuffled join.
BROADCAST_MAX_ROWS = 1_000_000


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where every listed column is present."""
    cond = None
    for name in columns:
        c = quoted(name).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows at the greatest ``order`` value of their ``key``; all ties survive.

    NULL keys and NULL order values never count.  ``rank() == 1`` lets Spark
    plan a partial group limit before the shuffle, so each map task only sends
    its local top rows per key: a hot key costs its ties, not its rows.
    """
    w = Window.partitionBy(quoted(key)).orderBy(quoted(order).desc())
    ranked = filter_not_null(df, [key, order]).withColumn("_rank", F.rank().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def group_max(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Greatest non-NULL ``value`` per non-NULL ``key``."""
    return (filter_not_null(df, [key, value])
            .groupBy(quoted(key)).agg(F.max(quoted(value)).alias(alias)))


def newest_present(df: DataFrame, key: str, order: Iterable[str], count: str) -> DataFrame:
    """One row per ``key`` with, for each column on its own, the newest value that is present.

    ``order`` ranks the rows of a key, the greatest first and NULL last; its last column tells
    rows apart, and is taken from the newest row itself.  ``count`` names the number of rows.
    Rows are merged before the shuffle, so a key with very many rows costs one row a task.
    """
    order = list(order)
    age = F.struct(*[quoted(c) for c in order])
    merged = {f.name: F.max_by(quoted(f.name), F.when(is_present(f.name, f.dataType), age)).alias(f.name)
              for f in df.schema.fields if f.name != key}
    merged[order[-1]] = F.max_by(quoted(order[-1]), age).alias(order[-1])
    return df.groupBy(quoted(key)).agg(*merged.values(), F.count(F.lit(1)).alias(count))


def totals_before(events: DataFrame, group: str, order: str, value: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the number and sum of ``value`` over the ``events`` of their group at a smaller ``order``.

    Adds ``num_before`` and ``sum_before``, NULL where there are none.  A row without a group
    has no earlier events.  Only the sums per group and ``order`` value are put in order.
    """
    sums = filter_not_null(events, [group, order]).groupBy(quoted(group), quoted(order)).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(quoted(value)).alias("_sum"))
    # A place where rows but no events stand still needs its totals.
    places = sums.unionByName(filter_not_null(rows, [group, order]).select(group, order).distinct()
                              .withColumns({"_n": F.lit(0).cast("long"), "_sum": F.lit(0.0)}))
    places = places.groupBy(quoted(group), quoted(order)).agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    earlier = Window.partitionBy(quoted(group)).orderBy(quoted(order)).rowsBetween(Window.unboundedPreceding, -1)
    totals = places.select(group, order, F.sum("_n").over(earlier).alias("num_before"),
                           F.sum("_sum").over(earlier).alias("sum_before"))
    return rows.join(totals, [group, order], "left")


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several small tables in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
             for name, df in tables.items()]
    if not parts:
        return {}
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["t"]: r["n"] for r in union.collect()}


def maybe_broadcast(df: DataFrame, num_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only for a side whose counted size is within the bound."""
    return F.broadcast(df) if num_rows <= max_rows else df


def join_lookups(df: DataFrame, lookups: Iterable[tuple[DataFrame, str, str]],
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join code lookups; a NULL or unknown code gives a NULL description.

    ``lookups`` holds ``(table, code column, description column)``.  Each
    table is counted (all in one job) and broadcast when within ``max_rows``.
    Codes are matched by value; NULL codes never match.
    """
    lookups = list(lookups)
    counts = row_counts({f"{i}": t for i, (t, _, _) in enumerate(lookups)})
    out = df
    for i, (table, code, desc) in enumerate(lookups):
        dim = maybe_broadcast(
            table.select(quoted(code).alias("_code"), quoted(desc).alias(desc)),
            counts[f"{i}"], max_rows)
        out = (out.join(dim, quoted(code) == F.col("_code"), "left").drop("_code"))
    return out


def join_left_suffixed(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                       suffixes: tuple[str, str] = ("_x", "_y"),
                       null_safe: bool = False) -> DataFrame:
    """Left join where clashing non-key column names get a suffix per side.

    When the key names are equal the key is kept once; otherwise both stay.
    """
    clash = (set(left.columns) & set(right.columns)) - ({left_on} if left_on == right_on else set())
    lren = {c: c + suffixes[0] for c in clash}
    rren = {c: c + suffixes[1] for c in clash}
    l2 = left.withColumnsRenamed(lren) if lren else left
    r2 = right.withColumnsRenamed(rren) if rren else right
    lk = lren.get(left_on, left_on)
    rk = rren.get(right_on, right_on)
    if left_on == right_on:
        r2 = r2.withColumnRenamed(right_on, "_rkey")
        rk = "_rkey"
    cond: Column = (quoted(lk).eqNullSafe(r2[rk]) if null_safe
                    else quoted(lk) == r2[rk])
    joined = l2.join(r2, cond, "left")
    return joined.drop("_rkey") if left_on == right_on else joined


def join_semi_null_safe(df: DataFrame, keys: DataFrame, on: str, keys_col: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys``; NULL matches NULL.

    Never repeats a row.  The key set is de-duplicated before the join.
    """
    k = keys.select(quoted(keys_col).alias("_k")).distinct()
    return df.join(k, quoted(on).eqNullSafe(F.col("_k")), "left_semi")
