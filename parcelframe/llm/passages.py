"""Removal of byte strings that already stand earlier in a corpus.

1. Every string of ``LENGTH`` bytes holds a rarest sub-string, the one of ``GRAM`` bytes
   with the least hash.  Equal strings share it, so only places with a repeated least
   hash can repeat.  Neighbouring strings with one least hash form a block.
2. Blocks with a repeated hash are cut out of the documents and brought together by it.
3. A task reads its blocks in shards.  It sorts the suffixes of a shard by Larsson-Sadakane
   refinement, finds the common prefixes of neighbours by Kasai's rule, and so the groups
   of equal strings, of which all but the earliest are repeats.
4. If a hash goes on in the next shard, the strings seen under it are kept sorted and those
   of the next shard are merged with them by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.llm.text import BASE, annotate, buffers, byte_codes, list_array, slices

LENGTH = 100  # bytes of a repeated string
GRAM = 32  # a power of two
MOST_STRINGS = 1 << 16  # of a block, so that a monotonous text makes several blocks
COUNT_BITS = 17
SHARD = 1 << 20  # bytes of blocks sorted together
PLACE = np.uint64(21)  # bits of a place in a shard, which is at most SHARD plus one block


def least_hashes(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each ``GRAM`` bytes, and the least one in each string of ``LENGTH`` bytes."""
    x, size = codes[data], 1
    while size < GRAM:
        x = x[:-size] * np.uint64(pow(BASE, size, 2**64)) + x[size:]
        size *= 2
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    grams, size, count = x, 1, LENGTH - GRAM + 1
    while 2 * size <= count:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return grams, np.minimum(x[:len(x) - (count - size)], x[count - size:])


def blocks():
    """Blocks of each text: place (see ``unpacked``) and 48 bits of the least hash.

    A hash only brings equal strings together, so a chance match costs work, not results.
    """
    codes = byte_codes(b"")

    def part(data, offsets):
        n = len(offsets) - 1
        if len(data) < LENGTH:
            return np.zeros(n, np.int64), *(np.zeros(0, np.int64),) * 4
        grams, least = least_hashes(data, codes)
        begins = np.ones(len(least), bool)
        begins[1:] = least[1:] != least[:-1]
        inner = offsets[:-1][offsets[:-1] < len(least)]
        begins[inner] = True
        begins[(offsets[1:-1] - LENGTH + 1).clip(0)[offsets[1:-1] - LENGTH + 1 < len(least)]] = True
        first = np.flatnonzero(begins)
        count = np.diff(np.append(first, len(least)))
        text = np.searchsorted(offsets, first, "right") - 1
        inside = first + LENGTH <= offsets[text + 1]
        first, count, text = first[inside], count[inside], text[inside]
        # A block can repeat within itself only if it holds its least hash twice.
        room = count + LENGTH - GRAM
        begin = np.cumsum(room) - room
        same = grams[np.repeat(first - begin, room) + np.arange(room.sum())] == np.repeat(least[first], room)
        looped = np.add.reduceat(same, begin, dtype=np.int64) > 1 if len(begin) else np.zeros(0, bool)
        hashes = least[first].view(np.int64)
        pieces = -(-count // MOST_STRINGS)
        if len(pieces) and pieces.max() > 1:
            step = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * MOST_STRINGS
            first, text, hashes, looped = np.repeat(first, pieces) + step, *(
                np.repeat(x, pieces) for x in (text, hashes, looped))
            count = np.minimum(np.repeat(count, pieces) - step, MOST_STRINGS)
        return np.bincount(text, minlength=n), first - offsets[text], count, hashes, looped

    def apply(column):
        data, offsets = buffers(column)
        parts = [part(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                 for a, b in slices(offsets, 1 << 18)] or [(np.zeros(0, np.int64),) * 5]
        number, *values = (np.concatenate(x) for x in zip(*parts))
        first, count, hashes, looped = values
        return [list_array(number, pa.StructArray.from_arrays(
            [pa.array((first << COUNT_BITS | count) << 1 | looped, pa.int64()), pa.array(hashes & ~0xFFFF, pa.int64())],
            ["place", "hash"]))]

    return apply


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and number of strings of a block.

    They travel as one number, whose last bit tells that the block can repeat in itself.
    """
    return place >> (COUNT_BITS + 1), (place >> 1) & ((1 << COUNT_BITS) - 1)


def cut_blocks():
    """The bytes of the blocks named for each text."""

    def apply(column):
        data, offsets = buffers(column.field(0))
        lists = column.field(1)
        named = lists.flatten()
        size = np.diff(lists.offsets.to_numpy())
        place, count = unpacked(named.field(0).to_numpy())
        first = place + np.repeat(offsets[:-1], size)
        length = count + LENGTH - 1
        begin = np.cumsum(length) - length
        raw = data[np.repeat(first - begin, length) + np.arange(length.sum())]
        edge = np.append(begin, length.sum()).astype(np.int32)
        body = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(edge), pa.py_buffer(raw)])
        return [list_array(size, pa.StructArray.from_arrays(
            [pa.array(place), named.field(1), body], ["first", "hash", "bytes"]))]

    return apply


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Places in the order of their suffixes.

    Suffixes start in groups of four equal bytes.  A round sorts the members of each group
    of several by the group that follows them, which doubles the depth.
    """
    n = len(data)
    places = np.arange(n, dtype=np.uint64)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(3, np.uint64)])  # the end sorts first
    keys = np.zeros(n, np.uint64)
    for i in range(4):
        keys = (keys << np.uint64(9)) | padded[i:i + n]
    keys = np.sort((keys << PLACE) | places)
    mask = np.uint64((1 << int(PLACE)) - 1)
    place = (keys & mask).astype(np.int64)
    fresh = np.concatenate([[True], (keys[1:] >> PLACE) != (keys[:-1] >> PLACE)])
    depth = 4
    rank = np.zeros(n + 1, np.int64)  # 0 beyond the end
    slot = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank[place] = slot + 1
    order = place.copy()
    while True:
        alone = fresh & np.append(fresh[1:], True)
        place, slot = place[~alone], slot[~alone]
        if not len(place):
            return order
        keys = (slot.astype(np.uint64) << np.uint64(2 * int(PLACE))) | \
            (rank[np.minimum(place + depth, n)].astype(np.uint64) << PLACE) | place.astype(np.uint64)
        keys.sort()
        place = (keys & mask).astype(np.int64)
        old = (keys >> np.uint64(2 * int(PLACE))).astype(np.int64)
        at = np.arange(len(keys))
        group = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), at, 0))
        fresh = np.concatenate([[True], (keys[1:] >> PLACE) != (keys[:-1] >> PLACE)])
        order[old + at - group] = place
        slot = old + np.maximum.accumulate(np.where(fresh, at, 0)) - group
        rank[place] = slot + 1
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, lane: int = 64) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, at most ``LENGTH``.

    By Kasai's rule the next place shares at most one byte less, so little is compared
    again.  All lanes of ``lane`` consecutive places advance together.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    shared = np.zeros(n, np.int64)
    height = np.zeros(-(-n // lane), np.int64)
    for step in range(lane):
        place = np.arange(step, n, lane)
        height = (height[:len(place)] - 1).clip(0)
        other = before[place]
        height[other < 0] = 0
        going = np.flatnonzero(other >= 0)
        while len(going):
            a, b, h = place[going], other[going], height[going]
            going = going[(h < LENGTH) & (np.maximum(a, b) + h < n) & (padded[a + h] == padded[(b + h).clip(0, n)])]
            height[going] += 1
        shared[place] = height
    return shared


def strings(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The strings of ``LENGTH`` bytes at the given places, comparable and sortable.

    A closing byte of 1 keeps trailing zero bytes, which such arrays ignore.
    """
    rows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[places]
    return np.ascontiguousarray(np.pad(rows, ((0, 0), (0, 1)), constant_values=1)).view(f"S{LENGTH + 1}").ravel()


class Shards:
    """Finds repeats among blocks that arrive sorted by hash, document and place."""

    def __init__(self) -> None:
        self.hash: int | None = None
        self.seen = np.zeros(0, f"S{LENGTH + 1}")  # sorted strings under ``hash`` so far

    def repeats(self, hashes: np.ndarray, bodies: list[bytes], same_place: np.ndarray) -> tuple:
        """Block number, first string and number of strings of every run of repeats.

        ``same_place`` marks blocks that are the block before them, read again.
        """
        source = np.arange(len(bodies))
        source[same_place] = -1
        source = np.maximum.accumulate(source)
        known: dict[tuple[int, bytes], int] = {}
        first = np.array([known.setdefault((h, b), i) for i, (h, b) in enumerate(zip(hashes.tolist(), bodies))])
        own = np.flatnonzero(first == np.arange(len(bodies)))
        size = np.array([len(bodies[i]) for i in own])
        data = np.frombuffer(b"".join([bodies[i] for i in own]), np.uint8)
        begin = np.cumsum(size) - size
        place_in = np.arange(len(data)) - np.repeat(begin, size)
        is_string = place_in <= np.repeat(size, size) - LENGTH

        order = suffix_order(data)
        fresh = common_prefixes(data, order)[order] < LENGTH
        group = np.cumsum(fresh) - 1
        earliest = np.full(group[-1] + 1, len(data))
        real = is_string[order]
        np.minimum.at(earliest, group[real], order[real])
        repeated = np.zeros(len(data), bool)
        repeated[order[real]] = earliest[group[real]] < order[real]

        old = np.flatnonzero(hashes[own] == self.hash) if self.hash is not None else np.zeros(0, np.int64)
        if len(old) and len(self.seen):
            at = np.flatnonzero(is_string[:begin[old[-1]] + size[old[-1]]])
            asked = strings(data, at)
            spot = np.minimum(np.searchsorted(self.seen, asked), len(self.seen) - 1)
            repeated[at] |= self.seen[spot] == asked
        last = np.flatnonzero(hashes[own] == hashes[-1])
        at = np.flatnonzero(is_string & ~repeated)
        fresh_strings = strings(data, at[at >= begin[last[0]]])
        if hashes[-1] == self.hash:
            fresh_strings = np.concatenate([self.seen, fresh_strings])
        self.hash, self.seen = int(hashes[-1]), np.sort(fresh_strings)

        edge = np.diff(np.concatenate([[0], (repeated & is_string).view(np.int8), [0]]))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        block = np.searchsorted(begin, starts, "right") - 1
        number, from_string, count = own[block], starts - begin[block], ends - starts
        copies = np.flatnonzero(first != np.arange(len(bodies)))
        again = source[copies] == source[first[copies]]  # the very same place, so no repeat of itself
        whole = copies[~again]
        length = np.array([len(bodies[i]) for i in whole], np.int64) - LENGTH + 1
        return (np.concatenate([number, whole]), np.concatenate([from_string, np.zeros(len(whole), np.int64)]),
                np.concatenate([count, length]))


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove, from blocks (hash, doc_id, first, row, bytes) in that order."""
    shards = Shards()
    before = None

    def work(table: pa.Table) -> pa.RecordBatch:
        nonlocal before
        hashes, first, row = (table[c].to_numpy() for c in ("hash", "first", "row"))
        same = np.zeros(len(row), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (first[1:] == first[:-1]) & (row[1:] == row[:-1])
        if before == (hashes[0], first[0], row[0]):
            shift = int(np.argmin(np.append(same[1:], False))) + 1  # read again across a shard's end
            table, hashes, first, row, same = table.slice(shift), hashes[shift:], first[shift:], row[shift:], same[shift:]
        if not len(row):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["row", "first", "after"])
        before = hashes[-1], first[-1], row[-1]
        number, start, count = shards.repeats(hashes, table["bytes"].to_pylist(), same)
        begin = first[number] + start
        return pa.RecordBatch.from_arrays([pa.array(row[number]), pa.array(begin), pa.array(begin + count + LENGTH - 1)],
                                          ["row", "first", "after"])

    held, size = [], 0
    for batch in batches:
        at = 0
        ends = np.cumsum([len(x) for x in batch.column(4).to_pylist()]) if len(batch) else np.zeros(0)
        while at < len(batch):
            done = ends[at - 1] if at else 0
            stop = min(int(np.searchsorted(ends, done + SHARD - size)) + 1, len(batch))
            held.append(batch.slice(at, stop - at))
            size += int(ends[stop - 1] - done)
            at = stop
            if size >= SHARD:
                yield work(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield work(pa.Table.from_batches(held))


def without_ranges():
    """Counts, digest and text of what is left of each text."""

    def apply(column):
        data, offsets = buffers(column.field(0))
        ranges = column.field(1)
        size = np.diff(ranges.offsets.to_numpy()) if len(ranges) else np.zeros(0, np.int64)
        named = ranges.flatten()
        edge = np.zeros(len(data) + 1, np.int64)
        base = np.repeat(offsets[:-1], size)
        np.add.at(edge, named.field(0).to_numpy() + base, 1)
        np.add.at(edge, named.field(1).to_numpy() + base, -1)
        gone = np.cumsum(edge[:-1]) > 0
        out = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = gone[a:b]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((int(b - a), int(own.sum()), spans, data[a:b][~own].tobytes() if spans else data[a:b].tobytes()))
        n, removed, spans, left = zip(*out) if out else ((),) * 4
        return [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()), pa.array(left, pa.binary())]

    return apply


def remove_repeats(documents: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``document`` (the columns ``keep``) and ``found`` for every row.

    ``found`` has n_bytes, n_removed, n_spans (runs removed), kept_sha256 and kept, the
    bytes left, which can end inside a character.  A byte goes if it lies in a string of
    ``LENGTH`` bytes that also starts earlier: in a document with a smaller id, or before
    in the same one.  Rows equal in id and text count as one document; a missing id is the
    smallest; a null text is empty.
    """
    order, body = quoted(doc_id).cast("long"), F.coalesce(quoted(text).cast("string"), F.lit(""))
    # The id and 24 bits of a hash: unique, and shorter in compressed shuffles than a full hash.
    row = F.shiftleft(F.coalesce(order, F.lit(-1)), 24).bitwiseXOR(F.xxhash64(order, body).bitwiseAND((1 << 24) - 1))
    rows = documents.select(row.alias("row"), order.alias("doc_id"), body.alias("text"),
                            F.struct(*[quoted(c) for c in keep]).alias("document"))
    found = annotate(rows, "text", ["row"], "blocks array<struct<place:long,hash:long>>", blocks)
    every = found.select("document.row", F.explode("found.blocks").alias("b")).select("row", "b.*")
    shared = every.withColumn("n", F.count("*").over(Window.partitionBy("hash"))).where("n > 1 or place % 2 = 1")
    named = shared.groupBy("row").agg(F.collect_list(F.struct("place", "hash")).alias("blocks"))
    # Both joins take the same columns of the documents, so their texts are shuffled once.
    cut = rows.join(named, "row").select("row", "doc_id", "document", F.struct("text", "blocks").alias("input"))
    cut = annotate(cut, "input", ["row", "doc_id", "document"], "blocks array<struct<first:long,hash:long,bytes:binary>>", cut_blocks)
    cut = cut.select("document.row", "document.doc_id", F.explode("found.blocks").alias("b")).select("b.hash", "doc_id", "b.first", "row", "b.bytes")
    ranges = cut.repartition("hash").sortWithinPartitions("hash", "doc_id", "row", "first") \
        .mapInArrow(find_repeats, "row long, first long, after long")
    ranges = ranges.groupBy("row").agg(F.collect_set(F.struct("first", "after")).alias("ranges"))
    left = rows.join(ranges, "row", "left").select("doc_id", "document", F.struct("text", F.coalesce("ranges", F.array().cast("array<struct<first:long,after:long>>")).alias("ranges"))
        .alias("input"))
    return annotate(left, "input", ["doc_id", "document"],
                    "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary", without_ranges) \
        .select("document.document", "found")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document already stands earlier, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), ["doc_id"])
    return found.select("document.doc_id", *[f"found.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])
