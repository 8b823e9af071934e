"""Removal of documents that contain passages of evaluation benchmarks.

Every task turns its documents, a shard at a time, into a suffix array over words and
looks up every suffix of the benchmark texts in it by binary search.  A match gives the
exact places of the passage, so no candidate has to be checked again.  Matches that follow
each other in both texts join into the longest verbatim match.

The benchmark is read in blocks of bounded size and each block is broadcast; the words
that a document shares with several blocks are merged afterwards.  Executors hold all
blocks, so their memory bounds the size of the benchmark, but not that of the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.llm.text import (Powers, annotate, buffers, list_array, owner, plain_word_codes,
                                  run_hashes, slices)

WINDOW = 13  # words of a benchmark text that count as a copied passage
BLOCK_CHARS = 16_000_000  # benchmark text held in a task at once
SHARD_BYTES = 8 << 20


class Queries:
    """The suffixes of a block of benchmark texts, each cut to the window length.

    ``low`` and ``high`` bound the document suffixes that begin with the same words:
    word numbers are written as big-endian bytes, padded with the least or the greatest.
    """

    def __init__(self, rows: list[tuple[str, str]], window: int) -> None:
        texts = pa.array([text or "" for _, text in rows], pa.string())
        data, offsets = buffers(texts)
        _, hashes, bounds = run_hashes(data, offsets, plain_word_codes(), Powers())
        self.window = window
        self.words, numbers = np.unique(hashes, return_inverse=True)
        numbers = numbers.astype(np.uint32) + np.uint32(1)
        size = np.diff(bounds)
        count = np.where(size > 0, size - np.minimum(size, window) + 1, 0)
        self.item = np.repeat(np.arange(len(rows)), count)
        self.offset = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.length = np.minimum(size, window)[self.item]
        keys = np.zeros((len(self.item), window), ">u4")
        for i in range(window):
            has = np.flatnonzero(self.length > i)
            keys[has, i] = numbers[bounds[self.item[has]] + self.offset[has] + i]
        self.low = as_keys(keys)
        self.high = as_keys(np.where(np.arange(window) < self.length[:, None], keys, 2**32 - 1).astype(">u4"))
        self.names = [name for name, _ in rows]
        self.rank = np.unique(np.array(self.names, object), return_inverse=True)[1] if rows else np.zeros(0, np.int64)


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort as the rows do."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel() if len(rows) else np.zeros(0, "S4")


def suffix_array(numbers: np.ndarray, bounds: np.ndarray, least: int,
                 window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, cut to ``window`` words, and their places.

    Number 0 stands for words that no benchmark text has.  Suffixes that meet one within
    their first ``least`` words cannot match and are left out.
    """
    unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero(numbers)
    at = at[at + least <= ends[at]]
    at = at[unknown[at + least] == unknown[at]]
    columns = at[:, None] + np.arange(window)
    inside = columns < ends[at][:, None]
    keys = as_keys(np.where(inside, numbers[np.minimum(columns, len(numbers) - 1)], 0).astype(">u4"))
    order = np.argsort(keys, kind="stable")
    return keys[order], at[order]


def occurrences(queries: Queries, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and query number of every occurrence of a benchmark window in the shard."""
    if not len(queries.low) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    spot = np.minimum(np.searchsorted(queries.words, hashes), len(queries.words) - 1)
    numbers = np.where(queries.words[spot] == hashes, spot + 1, 0)
    suffixes, places = suffix_array(numbers, bounds, int(queries.length.min()), queries.window)
    first = np.searchsorted(suffixes, queries.low, "left")
    count = np.searchsorted(suffixes, queries.high, "right") - first
    query = np.repeat(np.arange(len(first)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return places[np.repeat(first, count) + within], query


def longest_matches(queries: Queries, places: np.ndarray, query: np.ndarray,
                    bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, words, first word, item and first word in the item of each matching text's longest match.

    Of equally long ones the first in the text counts, then the least item name.
    """
    text, item, offset = np.searchsorted(bounds, places, "right") - 1, queries.item[query], queries.offset[query]
    shift = places - offset
    order = np.lexsort((places, shift, item, text))
    text, item, offset, shift, places = (x[order] for x in (text, item, offset, shift, places))
    joins = np.zeros(len(places), bool)
    joins[1:] = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(shift) == 0) & (np.diff(places) == 1)
    first = np.flatnonzero(~joins)
    words = np.diff(np.append(first, len(places))) - 1 + queries.length[query[order][first]]
    text, item, offset, begin = text[first], item[first], offset[first], places[first]
    best = np.lexsort((offset, queries.rank[item], begin, -words, text))
    best = best[np.unique(text[best], return_index=True)[1]]
    return text[best], words[best], begin[best] - bounds[text[best]], item[best], offset[best]


def spans_of(covered: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every maximal covered run of words within one text."""
    begin, end = covered.copy(), covered.copy()
    begin[1:] &= ~covered[:-1]
    end[:-1] &= ~covered[1:]
    inner = bounds[(bounds > 0) & (bounds < len(covered))]
    begin[inner] = covered[inner]
    end[inner - 1] = covered[inner - 1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def matcher(block) -> Callable[[], Callable[[pa.Array], list]]:
    def make():
        queries, codes, powers = block.value, plain_word_codes(), Powers()

        def shard(data, offsets):
            _, hashes, bounds = run_hashes(data, offsets, codes, powers)
            places, query = occurrences(queries, hashes, bounds)
            marks = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(marks, places, 1)
            np.add.at(marks, places + queries.length[query], -1)
            begin, end = spans_of(np.cumsum(marks[:-1]) > 0, bounds)
            text = np.searchsorted(bounds, begin, "right") - 1
            pairs = np.unique(np.stack([np.searchsorted(bounds, places, "right") - 1,
                                        queries.item[query]], 1), axis=0)
            n = len(offsets) - 1
            longest = np.full((n, 4), -1)
            matched, *match = longest_matches(queries, places, query, bounds)
            longest[matched] = np.stack(match, 1)
            return (np.diff(bounds), np.bincount(text, minlength=n), begin - bounds[text], end - bounds[text],
                    np.bincount(pairs[:, 0], minlength=n), pairs[:, 1], longest)

        def apply(column):
            data, offsets = buffers(column)
            parts = [shard(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                     for a, b in slices(offsets, SHARD_BYTES)]
            if not parts:
                parts = [(np.zeros(0, np.int64),) * 6 + (np.zeros((0, 4), np.int64),)]
            words, spans, begin, end, found, item, longest = (np.concatenate(x) for x in zip(*parts))
            span = pa.StructArray.from_arrays([pa.array(begin, pa.int64()), pa.array(end, pa.int64())],
                                              ["first", "after"])
            names = pa.array(queries.names, pa.string()).take(pa.array(item, pa.int64()))
            none = longest[:, 0] < 0
            match = pa.StructArray.from_arrays(
                [pa.array(longest[:, 0], pa.int64()), pa.array(longest[:, 1], pa.int64()),
                 pa.array(queries.names, pa.string()).take(pa.array(longest[:, 2], pa.int64(), mask=none)),
                 pa.array(longest[:, 3], pa.int64())], ["words", "first", "item", "item_first"], mask=pa.array(none))
            return [pa.array(words, pa.int64()), list_array(spans, span), list_array(found, names), match]

        return apply

    return make


def blocks(spark: SparkSession, benchmark: DataFrame, item: str, text: str) -> Iterator[list]:
    """Benchmark rows in groups of at most about ``BLOCK_CHARS`` characters.

    Rows come to the driver one partition at a time and leave it as broadcast blocks.
    """
    rows, size = [], 0
    for name, body in benchmark.select(quoted(item).cast("string"), quoted(text).cast("string")).toLocalIterator():
        rows.append(("" if name is None else name, body))
        size += len(body or "")
        if size >= BLOCK_CHARS:
            yield rows
            rows, size = [], 0
    yield rows


def find_passages(documents: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                  item: str = "item_id", benchmark_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: ``document`` (its columns ``keep``) and ``found``.

    ``found`` holds n_words, n_hit (words inside a shared passage), n_items, items (their
    ids, sorted as strings) and longest: the longest verbatim match that holds a passage, with
    its words, first word, item and first word there; null without one.  A passage is
    ``window`` consecutive words of a benchmark text, or all words of a shorter one.  A
    null text has no words; a null id counts as an empty one; repeated rows and repeated
    benchmark texts change nothing; an empty benchmark finds nothing.
    """
    spark = documents.sparkSession
    schema = "n_words long, spans array<struct<first:long,after:long>>, items array<string>, " \
             "match struct<words:long,first:long,item:string,item_first:long>"
    held = [spark.sparkContext.broadcast(Queries(rows, window))
            for rows in blocks(spark, benchmark, item, benchmark_text)]
    found = documents.select(F.struct(*[quoted(c) for c in keep]).alias("document"),
                             quoted(text).cast("string").alias("text"))
    for k, block in enumerate(held):
        carried = [c for c in found.columns if c != "text" or block is not held[-1]]
        found = annotate(found, "text", carried, schema, matcher(block)).select(
            "document.*", F.col("found").alias(f"found_{k}"))
    each = [f"found_{k}" for k in range(len(held))]
    found = found.select("document", F.struct(
        F.col("found_0.n_words").alias("n_words"),
        F.concat(*[f"{c}.spans" for c in each]).alias("spans"),
        F.concat(*[f"{c}.items" for c in each]).alias("items"),
        F.array(*[f"{c}.match" for c in each]).alias("matches")).alias("found"))
    merged = F.aggregate(
        F.array_sort("found.spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("till")),
        lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.after - F.greatest(s["first"], a.till))).alias("n"),
                              F.greatest(a.till, s.after).alias("till")))
    items = F.array_sort(F.array_distinct("found.items"))
    best = F.array_min(F.transform(F.filter("found.matches", lambda m: m.isNotNull()), lambda m: F.struct(
        (-m.words).alias("order"), m["first"].alias("first"), m["item"].alias("item"), m.item_first.alias("item_first"),
        m.alias("match"))))
    return found.select("document", F.struct(
        F.col("found.n_words").alias("n_words"), merged.n.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), items.alias("items"),
        best.match.alias("longest")).alias("found"))


def is_contaminated(found: str = "found"):
    """A shared passage that makes up a twentieth of the document's words or more."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, unchanged, without those that ``is_contaminated`` names."""
    found = find_passages(documents, benchmark, documents.columns)
    return found.where(~is_contaminated()).select("document.*")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that contaminates it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = find_passages(documents, benchmark, ["doc_id"])
    return found.select(
        "document.doc_id", "found.n_words", "found.n_hit", "found.n_items",
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), F.coalesce("found.longest.words", F.lit(0)).alias("longest_match"),
        F.col("found.longest.first").alias("match_first_word"), F.col("found.longest.item").alias("match_item_id"),
        F.col("found.longest.item_first").alias("match_item_first_word"))
