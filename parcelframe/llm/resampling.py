"""Choice of documents whose words are spread like those of a target collection.

Every run of one or two words falls into a bucket by the CRC-32 of its bytes.  What the
target has more of than the corpus earns a document weight; random noise on the weights
turns "the highest scores" into a draw in proportion to them (the Gumbel trick).

A task finds its words with an Aho-Corasick automaton.  Its dictionary holds words between
two delimiters, and each carries its CRC and its length.  The CRC of two words follows
from both payloads alone, so no pair of words is ever built.  The dictionary is learnt from
the first texts of the task; words that it lacks get their payload directly.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.llm.components import saved
from parcelframe.llm.text import annotate, buffers, per_text, slices

BUCKETS = 10_000
SHARE = 25  # percent of the eligible documents that are drawn
MIN_WORDS = 20
SEED = 7
DICTIONARY = 1 << 16  # words of the automaton

# Letters, digits and bytes of non-ASCII characters stay, A-Z become a-z, the rest becomes a space.
PLAIN = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)]
                 + list(range(128, 256)), np.uint8)


def shift_tables(bits: int = 31) -> np.ndarray:
    """What 2**k zero bytes do to a CRC, for k below ``bits``: an entry for each byte of the CRC."""
    zero = zlib.crc32(b"\0")
    first = [[zlib.crc32(b"\0", value << 8 * byte) ^ zero for value in range(256)] for byte in range(4)]
    tables = [np.array(first, np.uint32)]
    while len(tables) < bits:
        tables.append(shifted(tables[-1], tables[-1]))
    return np.stack(tables)


def shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    out = table[0][crc & 255]
    for byte in (1, 2, 3):
        out = out ^ table[byte][(crc >> np.uint32(8 * byte)) & 255]
    return out


class WordScanner:
    """Buckets of the words and word pairs of many texts."""

    def __init__(self, buckets: int = BUCKETS) -> None:
        self.buckets, self.tables, self.automaton = buckets, shift_tables(), None

    def learn(self, text: bytes) -> None:
        self.automaton = ahocorasick.Automaton()
        for word in dict.fromkeys(text.split()):
            self.automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
            if len(self.automaton) == DICTIONARY:
                break
        self.automaton.make_automaton()

    def payloads(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, CRC and length of each word; ``data`` begins and ends with a space."""
        text = data.tobytes()
        solid = data != 32
        ends = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
        if not len(ends):
            return ends, np.zeros(0, np.uint32), ends
        if self.automaton is None:
            self.learn(text[:1 << 20])
        found = np.zeros((0, 2), np.int64)
        if len(self.automaton):
            flat = chain.from_iterable(self.automaton.iter(text.decode("latin-1")))  # a character for each byte
            found = np.fromiter(flat, np.int64).reshape(-1, 2)
        payload = np.zeros(len(data), np.int64)
        payload[found[:, 0]] = found[:, 1]
        payload = payload[ends]
        unknown = np.flatnonzero(payload == 0)
        begins = np.flatnonzero(~solid[:-1] & solid[1:])[unknown] + 1
        words = (text[a:b] for a, b in zip(begins.tolist(), ends[unknown].tolist()))
        payload[unknown] = np.fromiter((len(w) << 32 | zlib.crc32(w) for w in words), np.int64, len(unknown))
        return ends, (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text, number of features before each text, and all buckets."""
        n = len(offsets) - 1
        ends, crc, length = self.payloads(np.insert(PLAIN[data], offsets, 32))
        bounds = np.searchsorted(ends, offsets + np.arange(n + 1) + 1)  # a space was put before each text
        pair = np.ones(len(crc), bool)
        pair[bounds[:-1][bounds[:-1] < len(crc)]] = False
        pair = np.flatnonzero(pair)
        before = shifted(crc[pair - 1], self.tables[0]) ^ np.uint32(zlib.crc32(b" "))
        size = length[pair]
        for k in range(int(size.max(initial=0)).bit_length()):
            longer = (size >> k & 1).astype(bool)
            before[longer] = shifted(before[longer], self.tables[k])
        # Each pair stands behind its second word, so the features of a text stay together.
        features = np.insert(crc, pair + 1, before ^ crc[pair])
        words = np.diff(bounds)
        return words, np.append(0, np.cumsum(words + (words - 1).clip(0))), features % np.uint32(self.buckets)


def bucket_counts(texts: DataFrame, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, total = WordScanner(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            for a, b in slices(offsets):
                _, _, found = scan(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    source = texts.select(quoted(text).cast("string").alias("text"))
    counts = source.mapInArrow(work, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts:
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's share of a bucket to the corpus's, one added to each count."""
    a, b, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (a + size) / ((s + 1) * (b + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """``document`` (the columns ``keep``) and ``found``: n_words, n_features and their mean gain."""
    held = documents.sparkSession.sparkContext.broadcast(gains)

    def make():
        scan = WordScanner(len(held.value))

        def part(data, offsets):
            words, edge, found = scan(data, offsets)
            number = np.diff(edge)
            return words, number, per_text(held.value[found], edge) // number.clip(1)

        def apply(column):
            data, offsets = buffers(column)
            parts = [part(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
            return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3

        return apply

    return annotate(documents, text, keep, "n_words long, n_features long, weight long", make)


def noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of standard Gumbel noise that depends on the key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def ranked(scored: DataFrame, eligible: Column, score: str, key: str, share: int = SHARE) -> DataFrame:
    """Adds ``rank``: 1, 2, 3 ... for the ``share`` percent of eligible rows with the highest scores.

    Equal scores go by the smaller key.  Rows are counted by score, which gives the first
    rank of every score from a short table; only rows of one score are sorted together.
    """
    rows = scored.withColumn("_in", F.coalesce(eligible, F.lit(False)))
    counts = rows.where("_in").groupBy(quoted(score).alias("_score")).agg(F.count("*").alias("_n")).collect()
    before, firsts = 0, []
    for value, n in sorted(counts, reverse=True):
        firsts.append((value, before))
        before += n
    first = scored.sparkSession.createDataFrame(firsts, "_score long, _before long")
    place = F.row_number().over(Window.partitionBy("_in", quoted(score)).orderBy(quoted(key))) + F.col("_before")
    rows = rows.join(F.broadcast(first), (quoted(score) == F.col("_score")) & F.col("_in"), "left")
    return rows.withColumn("rank", place.cast("long")) \
        .withColumn("rank", F.when(F.col("rank") <= before * share // 100, F.col("rank"))) \
        .drop("_in", "_score", "_before")


def score(documents: DataFrame, target: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
          target_text: str = "text") -> DataFrame:
    """``document`` (the columns ``keep`` and the key), n_features, weight, score and rank of every document.

    A null text has no words.  Documents of fewer than ``MIN_WORDS`` words are never drawn,
    and have no rank, like those that were not drawn.  Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(documents, text), bucket_counts(target, target_text))
    rows = weigh(documents, gains, list(dict.fromkeys([*keep, key])), text)
    identity = F.col("document").getField(key)
    rows = rows.select("document", identity.alias("key"), "found.*") \
        .withColumn("score", F.col("weight") + noise(F.col("key")))
    return ranked(saved(rows), F.col("n_words") >= MIN_WORDS, "score", "key").drop("key")


def draw(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The drawn documents, with their columns as they are."""
    return score(documents, target, documents.columns, key, text).where("rank is not null").select("document.*")


def target_draw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and rank of every document of the table, with the benchmark texts as the target."""
    documents, target = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return score(documents, target, ["doc_id"]).select("document.doc_id", "n_features", "weight", "score", "rank",
                                                       "n_words")
