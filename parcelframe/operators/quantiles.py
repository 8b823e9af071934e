"""Exact and approximate quantiles, per group, without whole groups in one task.

Exact quantiles are linearly interpolated: with sorted present values
v(0)..v(n-1), probability p sits at position p(n-1).  Spark's ``percentile``
aggregate keeps every distinct value of a group in one buffer, which does not
scale to large high-cardinality columns.  ``exact_quantiles`` instead

1. takes approximate quantiles just below and above each target rank,
2. counts exactly how many values lie below and up to those bounds, which
   proves (or disproves) that the target ranks lie between them, and
3. ranks only the values inside the proven band, a tiny slice of the group.

A group whose bounds fail the check (only possible for small groups) uses its
full range instead, which is small by the same token.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.columns import is_present, quoted
from parcelframe.operators.small import broadcast_if_small, collect_if_small

DEFAULT_ACCURACY = 10_000


def to_long(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
            name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Present values of ``columns`` in long form: keys, column name, double value.

    NULL and NaN are dropped; repeated rows count each time.
    """
    cols = list(columns)
    wide = df.select(*[quoted(k) for k in keys],
                     *[F.when(is_present(c, df.schema[c].dataType), quoted(c).cast("double"))
                       .alias(c) for c in cols])
    long = wide.unpivot(list(keys), cols, name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str],
                  how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping the keys once."""
    if not keys:
        raise ValueError("quantiles need at least one group key")
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = quoted(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _prob_name(p: float) -> str:
    return "q" + repr(p).replace(".", "_")


# Groups of at most this many values are answered by Spark's exact
# ``percentile``, whose buffer then holds at most this many distinct values.
DIRECT_MAX_VALUES = 1_000_000


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY,
                    extra: Mapping[str, Column] | None = None,
                    direct_max: int = DIRECT_MAX_VALUES) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    ``long`` must hold present (non-NULL, non-NaN) doubles only, as ``to_long``
    gives.  Returns one row per group with at least one value: the keys,
    ``n``, one column per probability (named by ``names``) and the ``extra``
    aggregates (over ``value``), which ride along in the counting pass.

    Groups of at most ``direct_max`` values use Spark's exact ``percentile``.
    Larger groups never meet one task whole: approximate quantiles at
    p -+ 3/accuracy bracket each target rank (their rank error is at most
    n/accuracy), one pass counts the values below each bracket and collects
    the distinct values inside it, and ranks follow from a running count over
    that band only.  A bracket that misses raises an error rather than
    returning an inexact value.
    """
    keys = list(keys)
    names = list(names) if names is not None else [_prob_name(float(p)) for p in probs]
    order = sorted(range(len(probs)), key=lambda i: float(probs[i]))
    probs = [float(probs[i]) for i in order]
    names = [names[i] for i in order]
    extra = dict(extra or {})
    out_cols = [names[order.index(i)] for i in range(len(order))]
    base = long.select(*[quoted(k) for k in keys], F.col(value).alias("_v"), F.col(value))

    stats = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    *[c.alias(n) for n, c in extra.items()])
    rows = collect_if_small(stats)
    if rows is not None:
        stats = F.broadcast(long.sparkSession.createDataFrame(rows, stats.schema))
        large_groups = any(r["n"] > direct_max for r in rows)
        small_groups = not large_groups or any(r["n"] <= direct_max for r in rows)
    else:
        large_groups = small_groups = True

    parts = []
    if small_groups:
        direct = base
        if large_groups:
            direct = _join_on_keys(base, stats.where(F.col("n") <= direct_max).select(*keys), keys,
                                   how="left_semi")
        d = direct.groupBy(*keys).agg(F.percentile("_v", probs).alias("_e"))
        parts.append(d.select(*keys, *[F.col("_e")[i].alias(names[i]) for i in range(len(probs))]))
    if large_groups:
        big = base
        if small_groups:
            big = _join_on_keys(base, stats.where(F.col("n") > direct_max).select(*keys), keys,
                                how="left_semi")
        parts.append(_banded_quantiles(big, keys, probs, names, accuracy))
    answers = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _join_on_keys(stats, answers, keys).select(*keys, "n", *out_cols, *extra)


def _banded_quantiles(base: DataFrame, keys: list[str], probs: list[float], names: list[str],
                      accuracy: int) -> DataFrame:
    """Exact quantiles of large groups from an approximate bracket and a narrow band.

    ``probs`` must be ascending, so the brackets ascend too.
    """
    eps = 3.0 / accuracy
    idx = range(len(probs))
    inner = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-eps, eps)}
                   - {0.0, 1.0})
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max")]
    if inner:
        aggs.append(F.percentile_approx("_v", inner, accuracy).alias("_approx"))
    stats = base.groupBy(*keys).agg(*aggs)

    small = F.col("_n") < F.lit(2 * accuracy)

    def bound(p: float, whole: str) -> Column:
        if p <= 0.0:
            return F.col("_min")
        if p >= 1.0:
            return F.col("_max")
        return F.when(small, F.col(whole)).otherwise(F.col("_approx")[inner.index(p)])

    pos = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    bounds = broadcast_if_small(stats.select(
        *keys, "_n",
        F.array(*pos).alias("_pos"),
        F.array(*[F.floor(x) for x in pos]).alias("_kf"),
        F.array(*[F.ceil(x) for x in pos]).alias("_kc"),
        F.array(*[bound(min(max(p - eps, 0.0), 1.0), "_min") for p in probs]).alias("_lo"),
        F.array(*[bound(min(max(p + eps, 0.0), 1.0), "_max") for p in probs]).alias("_hi"),
    ))

    # One row out per value: how many brackets start at or below it, and the
    # value itself when it lies inside any bracket.
    v = F.col("_v")
    starts = None
    inside = None
    for i in idx:
        term = F.when(v >= F.col("_lo")[i], F.lit(1)).otherwise(F.lit(0))
        starts = term if starts is None else starts + term
        hit = (v >= F.col("_lo")[i]) & (v <= F.col("_hi")[i])
        inside = hit if inside is None else inside | hit
    counted = (_join_on_keys(base, bounds.select(*keys, "_lo", "_hi"), keys)
               .groupBy(*keys, starts.alias("_r"), F.when(inside, v).alias("_bv"))
               .agg(F.count(F.lit(1)).alias("_cnt")))

    params = bounds.select(*keys, F.posexplode(F.arrays_zip("_pos", "_kf", "_kc", "_lo", "_hi"))
                           .alias("_i", "_z"))
    params = params.select(*keys, "_i", F.col("_z._pos").alias("_p"), F.col("_z._kf").alias("_f"),
                           F.col("_z._kc").alias("_c"), F.col("_z._lo").alias("_lo"),
                           F.col("_z._hi").alias("_hi"))
    # Values below bracket i are those with at most i bracket starts under them.
    per_prob = _join_on_keys(counted, params, keys)
    below = (per_prob.where(F.col("_r") <= F.col("_i"))
             .groupBy(*keys, "_i").agg(F.sum("_cnt").alias("_b")))
    band = per_prob.where(F.col("_bv").isNotNull() & (F.col("_bv") >= F.col("_lo"))
                          & (F.col("_bv") <= F.col("_hi")))
    band = (band.groupBy(*keys, "_i", "_p", "_f", "_c", F.col("_bv").alias("_v"))
            .agg(F.sum("_cnt").alias("_cnt")))
    band = _join_on_keys(band, below, keys + ["_i"], how="left").withColumn(
        "_b", F.coalesce(F.col("_b"), F.lit(0)))
    w = (Window.partitionBy(*[quoted(k) for k in keys], F.col("_i")).orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = band.withColumn("_last", F.col("_b") + F.sum("_cnt").over(w) - 1)
    ranked = ranked.withColumn("_first", F.col("_last") - F.col("_cnt") + 1)

    def holds(k: str) -> Column:
        return (F.col("_first") <= F.col(k)) & (F.col(k) <= F.col("_last"))

    picked = (ranked.groupBy(*keys, "_i", "_p", "_f", "_c")
              .agg(F.max(F.when(holds("_f"), F.col("_v"))).alias("_vf"),
                   F.max(F.when(holds("_c"), F.col("_v"))).alias("_vc")))
    q = (F.when(F.col("_vf").isNull() | F.col("_vc").isNull(),
                F.raise_error(F.lit("quantile bracket missed its target rank")))
         .when(F.col("_vf") == F.col("_vc"), F.col("_vf"))
         .otherwise(F.col("_vf") + (F.col("_p") - F.col("_f")) * (F.col("_vc") - F.col("_vf"))))
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, q.cast("double"))).alias(names[i]) for i in idx])


def approx_quantiles(long: DataFrame, keys: Sequence[str], value: str,
                     probs: Sequence[float], names: Sequence[str] | None = None,
                     accuracy: int = DEFAULT_ACCURACY,
                     extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One-pass approximate quantiles per group (rank error at most n/accuracy)."""
    keys = list(keys)
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [_prob_name(p) for p in probs]
    extra = dict(extra or {})
    out = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx(value, probs, accuracy).alias("_a"),
                                  *[c.alias(n) for n, c in extra.items()])
    return out.select(*keys, "n", *[F.col("_a")[i].alias(names[i]) for i in range(len(probs))],
                      *extra)


def column_quantiles(df: DataFrame, columns: Iterable[str], probs: Sequence[float],
                     names: Sequence[str] | None = None, exact: bool = True,
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles of several columns of ``df``: one row per column with a value.

    Columns: ``column_name``, ``n`` and one per probability.
    """
    long = to_long(df, list(columns))
    fn = exact_quantiles if exact else approx_quantiles
    return fn(long, ["column_name"], "value", probs, names, accuracy)


def quantile_values(df: DataFrame, columns: Iterable[str], probs: Sequence[float],
                    exact: bool = True) -> dict[str, list[float | None]]:
    """Quantiles as driver-side numbers per column, for fitted parameters.

    A column with no present value maps to ``None`` for every probability.
    """
    cols = list(columns)
    names = [f"_p{i}" for i in range(len(probs))]
    rows = column_quantiles(df, cols, probs, names, exact).collect()
    found = {r["column_name"]: [r[n] for n in names] for r in rows}
    return {c: found.get(c, [None] * len(probs)) for c in cols}
