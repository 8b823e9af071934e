"""Segments of a table whose members have a similar target: a shallow regression tree, fitted exactly.

Every value of every feature is a possible threshold.  Rows are first summed per part,
feature and value.  Running totals over the sorted values then give both sides of every
division; they are taken in ranges of values side by side, so a feature with very many
values is no more than a task can hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.session import work_dir

#: Relative difference up to which two divisions are equally good.
EQUAL = 1e-9


@dataclass(frozen=True)
class Division:
    """Part ``node`` falls into 2 node (``feature <= threshold``) and 2 node + 1."""

    node: int
    feature: str
    threshold: float


def node_of(divisions: Sequence[Division]) -> Column:
    """The smallest part that each row belongs to; 1 is the whole.  Parts come before their own parts."""
    node = F.lit(1)
    for d in divisions:
        side = F.when(quoted(d.feature) <= F.lit(d.threshold), 2 * d.node).otherwise(2 * d.node + 1)
        node = F.when(node == d.node, side).otherwise(node)
    return node


def fit_segments(train: DataFrame, features: Sequence[str], target: str, depth: int = 3,
                 least_percent: int = 1) -> list[Division]:
    """Divide the rows ``depth`` times, each part where its sides differ most in their target.

    A side holds at least ``least_percent`` of all rows.  Equally good divisions go by
    feature name and then by the lowest threshold.  Rows need all features and the target.
    """
    mean, total = train.agg(F.avg(quoted(target)), F.count(F.lit(1))).first()
    divisions: list[Division] = []
    for level in range(depth if total else 0):
        rows = train.select(node_of(divisions).alias("node"), (quoted(target) - F.lit(mean)).alias("y"),
                            *[quoted(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
        found = _best_divisions(rows.where(F.col("node") >= 2**level), features, total * least_percent / 100)
        if not found:
            break
        divisions += found
    return divisions


def _best_divisions(rows: DataFrame, features: Sequence[str], least: float) -> list[Division]:
    """The best division of each part that has one."""
    parts = {r["node"]: r for r in rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("squares")).collect()}
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_x{i}").alias("value")) for i, f in enumerate(features)])
    sums = rows.select("node", "y", F.explode(cells).alias("c")).groupBy("node", "c.feature", "c.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
    work_dir(rows.sparkSession)
    # Saved, so that the ranges stay the same when their totals are carried on.
    ranges = sums.repartitionByRange("node", "feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    order = Window.partitionBy("node", "feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("node", "feature", "range").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).select(
        "node", "feature", "range", *[F.coalesce(F.sum(c).over(order), F.lit(0)).alias(f"{c}0") for c in ("n", "s")])
    within = Window.partitionBy("node", "feature", "range").orderBy("value")
    left = ranges.join(before, ["node", "feature", "range"]).select(
        "node", "feature", "value", (F.sum("n").over(within) + F.col("n0")).alias("n"),
        (F.sum("s").over(within) + F.col("s0")).alias("s"))
    whole = rows.sparkSession.createDataFrame([(k, r["n"], r["s"], r["squares"]) for k, r in parts.items()],
                                              "node int, all_n long, all_s double, squares double")
    other = F.col("all_n") - F.col("n")
    gap = F.col("s") / F.col("n") - (F.col("all_s") - F.col("s")) / other
    sides = left.join(F.broadcast(whole), "node").where((F.col("n") >= least) & (other >= least) & (other > 0))
    sides = sides.withColumn("gain", F.col("n") * other / F.col("all_n") * gap * gap).where("gain > 1e-12 * squares")
    top = {r[0]: r[1] for r in sides.groupBy("node").agg(F.max("gain")).collect()}
    if not top:
        return []
    limit = rows.sparkSession.createDataFrame([(k, g * (1 - EQUAL)) for k, g in top.items()], "node int, least double")
    chosen = sides.join(F.broadcast(limit), "node").where("gain >= least").groupBy("node").agg(
        F.min(F.struct("feature", "value")).alias("d")).orderBy("node").collect()
    return [Division(r["node"], r["d"]["feature"], r["d"]["value"]) for r in chosen]
