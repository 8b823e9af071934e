"""Near-duplicate documents by the weighted Jaccard similarity of their word 5-grams.

1. ``signatures``: BagMinHash.  Every 5-gram of a text spawns Poisson processes, one for
   each doubling of its count, whose points fall on random registers; a register keeps
   its earliest point.  Two texts agree in a register with a probability equal to the
   similarity of their 5-gram multisets.
2. Exact copies fold into the copy with the smallest id.
3. Registers are joined in bands; ``groups_in_buckets`` chooses what to compare among
   texts with an equal band.
4. Compared pairs count as linked if their 5-grams overlap enough, and linked texts form
   a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.llm.components import groups_in_buckets, saved, shared_buckets
from parcelframe.llm.text import (DOC_BITS, Powers, annotate, buffers, mix64, owner, plain_word_codes,
                                  run_hashes, slices, windows)

WORDS = 5
SIMILARITY = 0.8
REGISTERS = 96
BAND = 4  # registers a band; texts at the threshold share one with probability 0.999997
LIKELY = 0.64  # share of equal registers; texts at the threshold have fewer with probability 0.0001

HASH_BITS = np.uint64(64 - DOC_BITS)


def counted_shingles(hashes: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (text number above a 52-bit hash) of the 5-grams, and their counts.

    A text of one to four words has one shingle: all of it, whose hash is in ``whole``.
    """
    grams, at = windows(hashes, bounds, WORDS)
    text = owner(bounds)[at] if len(at) else at
    size = np.diff(bounds)
    short = np.flatnonzero((size > 0) & (size < WORDS))
    keys = np.concatenate([text, short]).astype(np.uint64) << HASH_BITS
    keys |= np.concatenate([grams, whole[short]]) >> np.uint64(DOC_BITS)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def whole_hashes(hashes: np.ndarray, bounds: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of each text's words in their order; 0 without words."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        up, down = powers.upto(len(hashes))
        out[full] = mix64(np.add.reduceat(hashes * up[:len(hashes)], bounds[full]) * down[bounds[full]])
    return out


def uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def bag_minhash(keys: np.ndarray, counts: np.ndarray, texts: int, patience: float = 6.0) -> np.ndarray:
    """Earliest point of each register for each text (infinite for texts without 5-grams).

    A count c is covered by levels [0,1), [1,2), [2,4), [4,8) ...; a level's process has
    its width as rate, and a point counts if its height in the level is below c.  Points
    are drawn until a time by which all registers are almost surely filled; texts with an
    empty register are drawn again for longer, which changes no register already filled.
    """
    text = (keys >> HASH_BITS).astype(np.int64)
    bag = np.bincount(text, counts, texts)
    end = REGISTERS * (np.log(REGISTERS) + patience) / np.maximum(bag, 1)
    registers = np.full(texts * REGISTERS, np.inf)
    level = 0
    keep = np.arange(len(keys))
    while len(keep):
        low, width = (0.0, 1.0) if not level else (2.0**(level - 1), 2.0**(level - 1))
        state = mix64((keys[keep] << np.uint64(DOC_BITS)) + np.uint64(level))
        where, height, time = text[keep], counts[keep], np.zeros(len(keep))
        while len(state):
            time = time - np.log(uniform(state)) / width
            on = time <= end[where]
            state, where, height, time = state[on], where[on], height[on], time[on]
            spot = mix64(state + np.uint64(1))
            counted = low + width * uniform(spot) < height
            register = (mix64(spot + np.uint64(1)) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(registers, (where * REGISTERS + register)[counted], time[counted])
            state = mix64(state + np.uint64(2))
        level += 1
        keep = keep[counts[keep] > (1 if level == 1 else 2**(level - 1))]
    registers = registers.reshape(texts, REGISTERS)
    again = np.flatnonzero(np.isinf(registers).any(1) & (bag > 0))
    if len(again):
        chosen = np.isin(text, again)
        number = np.searchsorted(again, text[chosen]).astype(np.uint64)
        # The text number only tells texts apart; the processes depend on the hash alone.
        own = (keys[chosen] & np.uint64(2**int(HASH_BITS) - 1)) | (number << HASH_BITS)
        registers[again] = bag_minhash(own, counts[chosen], len(again), patience * 2)
    return registers


def sign():
    codes, powers = plain_word_codes(), Powers()

    def part(data, offsets):
        _, hashes, bounds = run_hashes(data, offsets, codes, powers)
        whole = whole_hashes(hashes, bounds, powers)
        other = whole_hashes(mix64(hashes + np.uint64(7)), bounds, powers)
        keys, counts = counted_shingles(hashes, bounds, whole)
        registers = mix64(bag_minhash(keys, counts, len(offsets) - 1).view(np.uint64))
        return np.diff(bounds), whole.view(np.int64), other.view(np.int64), registers

    def apply(column):
        data, offsets = buffers(column)
        parts = [part(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
        if not parts:
            parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros((0, REGISTERS), np.uint64),)]
        words, whole, other, registers = (np.concatenate(x) for x in zip(*parts))
        bands = np.zeros((len(words), REGISTERS // BAND), np.uint64)
        for i in range(BAND):
            bands = mix64(bands + registers[:, i::BAND])
        bands += np.arange(bands.shape[1], dtype=np.uint64)
        marks = (registers & np.uint64(255)).astype(np.uint8)
        return [pa.array(words, pa.int64()), pa.array(whole), pa.array(other),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), bands.shape[1])
                .cast(pa.list_(pa.int64())), pa.array([m.tobytes() for m in marks], pa.binary())]

    return apply


def signatures(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """id, n_words, two hashes of the word sequence, band hashes and a byte per register."""
    found = annotate(documents.select(quoted(doc_id).cast("long").alias("id"), quoted(text).cast("string").alias("text")),
                     "text", ["id"], "n_words long, whole long, other long, bands array<long>, marks binary", sign)
    return found.select("document.id", "found.*")


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the 5-grams of each pair of texts."""
    codes, powers = plain_word_codes(), Powers()

    def occurrences(column):
        data, offsets = buffers(column)
        _, hashes, bounds = run_hashes(data, offsets, codes, powers)
        keys, counts = counted_shingles(hashes, bounds, whole_hashes(hashes, bounds, powers))
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = np.repeat(keys, counts)
        pair = (keys >> HASH_BITS).astype(np.int64)
        own = mix64(keys + mix64(number)) >> np.uint64(DOC_BITS)
        return (pair.astype(np.uint64) << HASH_BITS) | own, np.bincount(pair, minlength=len(column))

    a, n_a = occurrences(left)
    b, n_b = occurrences(right)
    both = np.bincount((np.intersect1d(a, b) >> HASH_BITS).astype(np.int64), minlength=len(left))
    return both / np.maximum(n_a + n_b - both, 1)


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those pairs (a, b) whose texts are at least ``least`` similar."""
    full = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "left", "right"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                yield part.select(["a", "b"]).filter(pa.array(overlap(part.column(2), part.column(3)) >= least))

    return full.mapInArrow(work, "a long, b long")


def near_copy_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      least: float = SIMILARITY) -> DataFrame:
    """One row per distinct non-null id: doc_id, class_id (smallest id of its class), n_words.

    Texts without words (null, empty, only signs) are alone in their class.  Rows that
    share an id are one document.  Letter case and punctuation do not count.
    """
    signed = saved(signatures(documents, doc_id, text).where("id is not null"))
    folded = signed.where("n_words > 0").groupBy("whole", "other").agg(
        F.min_by(F.struct("id", "bands", "marks"), "id").alias("one"))
    folded = saved(folded.select("whole", "other", "one.*"))
    members = shared_buckets(folded, LIKELY)
    texts = documents.select(quoted(doc_id).cast("long").alias("id"), quoted(text).cast("string").alias("text"))
    # Texts are moved once, by shuffle at any size; only those that share a bucket go on.
    texts = saved(texts.join(members.select("id").distinct().hint("merge"), "id", "left_semi"))
    groups = groups_in_buckets(members, lambda pairs: similar_pairs(pairs, texts, least), LIKELY)
    placed = folded.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "whole", "other", F.coalesce("component", "id").alias("class_id"))
    placed = signed.join(placed, ["whole", "other"], "left")
    return placed.groupBy(F.col("id").alias("doc_id")).agg(
        F.min(F.coalesce("class_id", "id")).alias("class_id"), F.max("n_words").alias("n_words"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents, unchanged, without those that are near copies of one with a smaller id.

    Documents without an id cannot be named by a class and stay.
    """
    gone = near_copy_classes(documents).where("class_id != doc_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_copy_classes(spark.read.parquet(f"{source_dir}/documents.parquet"))
