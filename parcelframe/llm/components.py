"""Groups of similar items: which candidates to compare, and what the links connect."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.session import work_dir

BLOCK = 1024  # members of a bucket that are compared at a time
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries built within delete their shuffle files when they end.

    Otherwise the files stay on the executors' disks for as long as the result is in use.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no rework."""
    work_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    It does so when the driver collects its garbage, which a loop of small jobs seldom
    causes; the files would pile up on the executors' disks until the end.
    """
    spark.sparkContext._jvm.System.gc()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Each round hangs the neighbours of a node on its smallest one, first the larger and
    then the smaller neighbours, which halves long chains; a group that is already a star
    stays as it is.  It ends when a round changes nothing.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
                  .where("node != up").distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            free_shuffles(stars.sparkSession)
            return stars.select("node", F.col("up").alias("component")).union(
                stars.select("up", "up").distinct())
        before = now
        both = stars.union(stars.select("up", "node"))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("up > node").select(F.col("up").alias("node"), F.col("least").alias("up"))
        least = larger.groupBy("node").agg(F.min("up").alias("least"))
        smaller = larger.join(least, "node").where("up != least").select(F.col("up").alias("node"), "least")
        stars = saved(smaller.union(least).toDF("node", "up").distinct())


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, component) after further links; only the groups they touch are searched."""
    for end in ("a", "b"):
        links = links.join(groups.toDF(end, "component"), end, "left") \
            .withColumn(end, F.coalesce("component", end)).drop("component")
    moved = saved(components(links))
    old = groups.join(moved.toDF("component", "now"), "component", "left") \
        .select("node", F.coalesce("now", "component").alias("component"))
    return saved(old.union(moved.join(groups, "node", "left_anti")))


def cut_runs(batches: Iterator[pa.RecordBatch], key: str, longest: float = np.inf) -> Iterator[pa.Table]:
    """The rows of a stream sorted by ``key``, cut between keys or within runs of at least ``longest`` rows."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        keys = table[key].to_numpy()
        if len(keys):
            cut = int(np.searchsorted(keys, keys[-1]))
            cut = len(keys) if len(keys) - cut >= longest else cut
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut)
    if held:
        yield held


def mark_rows(column: pa.ChunkedArray) -> np.ndarray:
    """The marks as numbers, or as rows of bytes."""
    if pa.types.is_integer(column.type):
        return column.to_numpy()
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


#: How alike the rows i and j are by their marks, from 0 to 1.
Likeness = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def equal_marks(marks: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The share of bytes in which the marks of the rows agree; their width is a multiple of eight."""
    return np.bitwise_count((marks[i] == marks[j]).view(np.uint64)).sum(1, dtype=np.int64) / marks.shape[1]


def shared_buckets(items: DataFrame, likely: float) -> DataFrame:
    """``likely_members`` of the buckets of ``items``, which have an id, their marks and a list of bands."""
    return likely_members(items.select("id", "marks", F.explode("bands").alias("band")), likely)


def likely_members(members: DataFrame, likely: float, alike: Likeness = equal_marks) -> DataFrame:
    """The rows (band, id, marks) that have a likely partner in their bucket, and the first such id.

    An id may come several times in a bucket and counts once.  Rows of a bucket of ``BLOCK``
    or more members all stay; ``first`` is then the id itself if the row is unlike the
    first one of its block.
    """
    kind = members.schema["marks"].dataType.simpleString()
    members = members.repartition("band").sortWithinPartitions("band", "id").select("band", "id", "marks")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = None
        for table in cut_runs(batches, "band", BLOCK):
            band, ids = table["band"].to_numpy(), table["id"].to_numpy()
            again = (band[1:] == band[:-1]) & (ids[1:] == ids[:-1])
            if again.any():
                table = table.filter(pa.array(np.concatenate([[True], ~again])))
                band, ids = table["band"].to_numpy(), table["id"].to_numpy()
            marks = mark_rows(table["marks"])
            rows = np.arange(len(band))
            begin, end = np.searchsorted(band, band), np.searchsorted(band, band, "right")
            huge = (end - begin >= BLOCK) | (band == cut if cut is not None else False)
            first, stays = rows.copy(), huge.copy()
            far = rows[huge]
            far = far[alike(marks, begin[far], far) >= likely]
            first[far] = begin[far]
            i, step = rows[~huge], 1
            while len(i := i[i + step < end[i]]):
                near = i[alike(marks, i, i + step) >= likely]
                first[near + step] = near  # steps grow, so the earliest row is written last
                stays[near] = stays[near + step] = True
                step += 1
            cut = band[-1] if huge[-1] else None
            table = table.append_column("first", pa.array(ids[first])).filter(pa.array(stays))
            yield from table.combine_chunks().to_batches()

    found = saved(members.mapInArrow(work, f"band long, id long, marks {kind}, first long"))
    del members
    free_shuffles(found.sparkSession)
    return found


def groups_in_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame], likely: float,
                      alike: Likeness = equal_marks, most: int = 2) -> DataFrame:
    """``node`` and ``component`` of the items that are linked through their buckets.

    ``members`` comes from ``likely_members``; ``alike`` tells from the marks how alike two
    items are.  ``verify`` returns the pairs (a, b) that are similar.  Every member is
    compared with the first likely one of its bucket.  Then, while a bucket still holds
    several groups, the members outside its largest one are compared with the likeliest
    members of the other groups: with ``most`` at first, and with more when no link is found.
    It ends when every likely pair between two groups of a bucket has been compared.
    """
    tried = saved(members.where("id != first").select(F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b")).distinct())
    groups = components(verify(tried))
    while True:
        placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
            "band", "id", "marks", F.coalesce("component", "id").alias("component"))
        best = saved(likeliest_elsewhere(placed, likely, most, alike))
        pairs = best.select("id", F.explode("best.other").alias("other")) \
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        pairs = saved(pairs.join(tried, ["a", "b"], "left_anti"))
        more = saved(verify(pairs))
        tried = tried.union(pairs)
        if not more.isEmpty():
            groups = merged(groups, more)
        elif best.where(F.size("best") >= most).isEmpty():
            return groups
        else:
            most *= 8


def dealt(placed: DataFrame) -> DataFrame:
    """Rows (cell, asks, id, marks, component) of the buckets that hold several groups.

    The members of a bucket are dealt into blocks of about ``BLOCK``, and so are those
    outside its largest group, which ask.  A cell is a block of each, so every asking
    member meets every member once and no cell grows with its bucket.
    """
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                      F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
    blocks, askers = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("most")) / BLOCK)
    rows = placed.join(sizes, "band").withColumn("asks", F.col("component") != F.col("largest"))
    member, asker = F.pmod(F.xxhash64("id"), blocks), F.pmod(F.xxhash64("id", F.lit(1)), askers)

    def cell(asks: bool, i: Column, j: Column) -> Column:
        return F.struct(F.xxhash64("band", i.cast("long"), j.cast("long")).alias("cell"), F.lit(asks).alias("asks"))

    cells = F.transform(F.sequence(F.lit(0).cast("long"), askers - 1), lambda j: cell(False, member, j))
    asking = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda i: cell(True, i, asker))
    return rows.select(F.explode(F.when(F.col("asks"), F.concat(cells, asking)).otherwise(cells)).alias("at"),
                       "id", "marks", "component").select("at.*", "id", "marks", "component")


def likeliest_elsewhere(placed: DataFrame, likely: float, most: int, alike: Likeness = equal_marks) -> DataFrame:
    """For each item outside the largest group of a bucket, up to ``most`` likely items of other groups.

    The rows have the id and ``best``, a list of (likeness, other id), best first.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut_runs(batches, "cell"):
            cell, asks, ids, groups = (table[c].to_numpy() for c in ("cell", "asks", "id", "component"))
            marks = mark_rows(table["marks"])
            begin = np.searchsorted(cell, cell)
            found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
            for i in np.flatnonzero(asks):  # the members of a cell stand before those that ask
                others = begin[i] + np.flatnonzero(~asks[begin[i]:i] & (groups[begin[i]:i] != groups[i]))
                equal = alike(marks, np.full(len(others), i), others)
                good = np.flatnonzero(equal >= likely)
                good = good[np.argsort(-equal[good], kind="stable")[:most]]
                found.append((np.full(len(good), ids[i]), equal[good], ids[others[good]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "equal", "other"])

    cells = dealt(placed).repartition("cell").sortWithinPartitions("cell", "asks")
    best = F.sort_array(F.collect_set(F.struct("equal", "other")), False)
    return cells.mapInArrow(work, "id long, equal double, other long").groupBy("id").agg(F.slice(best, 1, most).alias("best"))
