"""The nearest other points of every point of a plane, exactly and without comparing all pairs.

1. Points are sorted along a curve that keeps near places together, and cut into tiles of
   bounded size.
2. The points of its own tile bound how far a place has to look.  It asks every tile that has
   a box within that distance; most places ask one or two.
3. Tiles answer with their nearest points, and the answers of a place are merged.

Any spot lies within reach of few places of a tile, so no tile is asked by many however
unevenly the points are spread.  Points that share a place ask once for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.session import work_dir

TILE = 1024  # least number of points in a tile
MAX_TILES = 50_000  # their boxes are broadcast; beyond it tiles grow instead
SPLITS = 3  # a tile has up to 2**SPLITS boxes
BLOCK = 1 << 21  # distances held at a time


def curve_position(x: Column, y: Column) -> Column:
    """The bits of two coordinates in turn (Morton order).  Coordinates beyond 2**30 share the last place."""
    def spread(c: Column) -> Column:
        bits = F.least(F.greatest(c + F.lit(1 << 30), F.lit(0)), F.lit((1 << 31) - 1)).cast("long")
        for step, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                           (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, step)).bitwiseAND(F.lit(mask))
        return bits

    return spread(x).bitwiseOR(F.shiftleft(spread(y), 1))


def cut_tiles(points: DataFrame, size: int) -> DataFrame:
    """Rows ``tile`` and ``points`` (a list) of ``size`` to twice as many neighbouring points."""
    ordered = points.repartitionByRange(curve_position(F.col("x"), F.col("y")), F.col("id")) \
        .sortWithinPartitions(curve_position(F.col("x"), F.col("y")), "id").select(F.struct("id", "x", "y", "value").alias("p"))
    schema = "tile long, points array<struct<id:long,x:long,y:long,value:double>>"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def tile(rows):
            nonlocal number
            number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], ["tile", "points"])

        held = None
        for batch in batches:
            held = batch.column(0) if held is None else pa.concat_arrays([held, batch.column(0)])
            while len(held) >= 2 * size:
                yield tile(pa.concat_arrays([held[:size]]))
                held = held[size:]
        if held is not None and len(held):
            yield tile(pa.concat_arrays([held]))

    return ordered.mapInArrow(work, schema)


def columns_of(points: pa.Array) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in points.flatten()]


def squares(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Squared distance of each place of the first list from each of the second."""
    return (ax[:, None] - bx) ** 2 + (ay[:, None] - by) ** 2


def tight_boxes(x: np.ndarray, y: np.ndarray, splits: int = SPLITS) -> list[tuple[int, int, int, int]]:
    """Boxes around all points, parted at the widest gaps.

    The curve leaps now and then, and a single box around both ends of a leap would hold
    many points of other tiles.
    """
    cuts = []
    for side in (x, y) if splits else ():
        ordered = np.sort(side)
        steps = np.diff(ordered)
        if len(steps):
            cuts.append((steps.max(), side > ordered[steps.argmax()]))
    widest, above = max(cuts, key=lambda c: c[0]) if cuts else (0, None)
    if not widest:
        return [(x.min(), x.max(), y.min(), y.max())]
    return tight_boxes(x[above], y[above], splits - 1) + tight_boxes(x[~above], y[~above], splits - 1)


def boxes_of(tiles: DataFrame) -> np.ndarray:
    """Rows (tile, least x, greatest x, least y, greatest y); at most 2**SPLITS a tile."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tile, *box) for tile, points in zip(batch.column(0).to_pylist(), batch.column(1))
                    for box in tight_boxes(*columns_of(points.values)[1:3])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(rows, np.int64).reshape(-1, 5).T],
                                             ["tile", "x0", "x1", "y0", "y1"])

    return np.array(tiles.mapInArrow(work, "tile long, x0 long, x1 long, y0 long, y1 long").collect(), np.int64).reshape(-1, 5)


def questions(tiles: DataFrame, count: int) -> DataFrame:
    """Rows (tile, x, y, reach): which tiles may hold one of the ``count`` nearest points of a place."""
    held = tiles.sparkSession.sparkContext.broadcast(boxes_of(tiles))

    def gap(low, high, at_low, at_high):
        return np.maximum(np.maximum(low - at_high, at_low - high), 0)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = held.value
        for points in (p for batch in batches for p in batch.column(0)):
            _, x, y, _ = columns_of(points.values)
            places = np.unique(np.stack([x, y], 1), axis=0)
            reach = np.full(len(places), np.iinfo(np.int64).max)
            step = max(1, BLOCK // len(x))
            for i in range(0, len(places) if len(x) >= count else 0, step):
                far = squares(*places[i:i + step].T, x, y)
                reach[i:i + step] = np.partition(far, count - 1, 1)[:, count - 1]
            near = every[gap(every[:, 1], every[:, 2], x.min(), x.max()) ** 2
                         + gap(every[:, 3], every[:, 4], y.min(), y.max()) ** 2 <= reach.max()]
            step = max(1, BLOCK // len(near))
            for i in range(0, len(places), step):
                px, py = places[i:i + step, :1], places[i:i + step, 1:]
                asks, asked = np.nonzero(gap(near[:, 1], near[:, 2], px, px) ** 2 + gap(near[:, 3], near[:, 4], py, py) ** 2
                                         <= reach[i:i + step, None])
                asks, tile = np.unique(np.stack([asks, near[asked, 0]]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (tile, *places[i + asks].T, reach[i + asks])], ["tile", "x", "y", "reach"])

    return tiles.select("points").mapInArrow(work, "tile long, x long, y long, reach long")


def answers(asked: DataFrame, tiles: DataFrame, count: int) -> DataFrame:
    """Rows (x, y, far, id, value): the ``count`` nearest points of each tile that a place asked."""

    def work(places: pa.Table, tile: pa.Table) -> pa.Table:
        ids, x, y, value = columns_of(tile["points"].combine_chunks().values)
        px, py, reach = (places[c].to_numpy() for c in ("x", "y", "reach"))
        found = [np.zeros((3, 0), np.int64)]
        step = max(1, BLOCK // len(x))
        for i in range(0, len(px), step):
            far = squares(px[i:i + step], py[i:i + step], x, y)
            most = reach[i:i + step]
            if len(x) > count:
                most = np.minimum(most, np.partition(far, count - 1, 1)[:, count - 1])
            place, point = np.nonzero(far <= most[:, None])
            order = np.lexsort((ids[point], far[place, point], place))
            place, point = place[order], point[order]
            first = np.arange(len(place)) - np.searchsorted(place, place) < count
            place, point = place[first], point[first]
            found.append(np.stack([place + i, point, far[place, point]]))
        place, point, far = np.concatenate(found, axis=1)
        return pa.table({"x": px[place], "y": py[place], "far": far, "id": ids[point], "value": value[point]})

    return asked.groupBy("tile").cogroup(tiles.groupBy("tile")).applyInArrow(
        work, "x long, y long, far long, id long, value double")


def nearest_values(points: DataFrame, count: int, tile: int = TILE) -> DataFrame:
    """``id``, ``value`` and ``values``: those of the ``count`` nearest other points, nearest first.

    ``points`` has a unique ``id``, whole-numbered coordinates ``x`` and ``y`` and a ``value``,
    none of them null.  Of points equally far away, those with smaller ids come first.  With
    fewer other points, all are returned.
    """
    work_dir(points.sparkSession)
    points = points.select("id", "x", "y", "value").checkpoint()
    # Only the first points of a crowded place can be among the nearest of any point.
    rank = F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
    seen = points.withColumn("rank", rank).where(F.col("rank") <= count + 1).drop("rank")
    tiles = cut_tiles(seen, max(tile, points.count() // MAX_TILES)).checkpoint()
    found = answers(questions(tiles, count + 1), tiles, count + 1)
    near = F.slice(F.array_sort(F.collect_set(F.struct("far", "id", "value"))), 1, count + 1)
    places = found.groupBy("x", "y").agg(near.alias("near"))
    others = F.slice(F.filter("near", lambda p: p.id != F.col("id")), 1, count)
    return points.join(places, ["x", "y"]).select("id", "value", F.transform(others, lambda p: p.value).alias("values"))
