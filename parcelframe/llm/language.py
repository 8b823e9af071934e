"""Language identification for documents that may mix languages.

Spark counts the byte trigrams of the labelled documents per language.  For a document,
expectation-maximisation finds the shares of the languages that best explain its words.
Languages are then added in the order of these shares, and the shares fitted anew, while the
gain in likelihood outweighs a penalty for one more language.  The largest share within the
chosen set names the document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.llm.quality import count_grams
from parcelframe.llm.text import annotate, buffers, slices

UNKNOWN = "und"
STILL = 1e-3  # a fit has settled when no share moves further in a round
LETTER = re.compile(r"[^\W\d_]")


def letter_trigrams():
    """Three bytes up to each byte; A-Z equal a-z, every other ASCII sign is a space."""
    code = np.arange(256, dtype=np.int64)
    code[:128] = 32
    code[65:91] = code[97:123] = np.arange(97, 123)

    def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        x = code[data]
        one, two = np.roll(x, 1), np.roll(x, 2)
        first = offsets[:-1][offsets[1:] > offsets[:-1]]
        one[first] = two[first] = 32
        second = first + 1
        two[second[second < len(x)]] = 32
        return (two << 16) | (one << 8) | x

    return trigrams


class Profiles:
    """Log probability of each known trigram (rows, sorted) in each language (columns)."""

    def __init__(self, counts: pa.Table) -> None:
        self.names = sorted(set(counts["lang"].to_pylist()))
        self.grams, row = np.unique(counts["gram"].to_numpy(), return_inverse=True)
        column = np.searchsorted(self.names, counts["lang"].to_pylist()) if self.names else np.zeros(0, np.int64)
        seen = np.full((len(self.grams) + 1, len(self.names)), 0.5)  # the last row: any other trigram
        seen[row, column] += counts["n"].to_numpy()
        self.log = np.log(seen / seen.sum(0)).astype(np.float32) if self.names else seen


def settled(likely: np.ndarray, size: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Shares of each text after expectation-maximisation; a share of 0 stays 0.

    ``likely`` has a row per word, ``size`` the words of each text.  Texts leave as they settle.
    """
    share, moving = start.copy(), np.arange(len(start))
    while len(moving):
        part = likely * np.repeat(share[moving], size, 0)
        part /= np.maximum(part.sum(1, keepdims=True), 1e-30)
        now = np.add.reduceat(part, np.cumsum(size) - size)
        now /= np.maximum(now.sum(1, keepdims=True), 1e-30)
        on = np.abs(now - share[moving]).max(1) > STILL
        share[moving] = now
        if not on.all():
            likely, size, moving = likely[np.repeat(on, size)], size[on], moving[on]
    return share


def shares(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main language of each text and its share; ``words`` has a log likelihood per word and language.

    Every text has a word.
    """
    size, count = np.diff(bounds), words.shape[1]
    likely = np.exp(words - words.max(1, keepdims=True))
    every = settled(likely, size, np.full((len(size), count), 1.0 / count))
    order = np.argsort(-every, 1, kind="stable")
    best, number, chosen = np.full(len(size), -np.inf), order[:, 0].copy(), np.ones(len(size))
    growing = np.arange(len(size))
    for n in range(1, count + 1):
        some = np.zeros((len(growing), count))
        top = order[growing, :n]
        np.put_along_axis(some, top, np.maximum(np.take_along_axis(every[growing], top, 1), STILL), 1)
        some = settled(likely, size, some / some.sum(1, keepdims=True))
        fit = np.log(np.maximum((likely * np.repeat(some, size, 0)).sum(1), 1e-30))
        fit = np.add.reduceat(fit, np.cumsum(size) - size) - (n - 1) * np.log(size + 1.0)
        better = fit > best[growing]
        growing, some = growing[better], some[better]
        best[growing], number[growing], chosen[growing] = fit[better], some.argmax(1), some.max(1)
        if not len(growing):
            break
        likely, size = likely[np.repeat(better, size)], size[better]
    return number, chosen


def predictor(profiles):
    def make():
        model, trigrams = profiles.value, letter_trigrams()

        def part(data, offsets):
            n = len(offsets) - 1
            number, share = np.full(n, -1), np.zeros(n)
            if not len(data) or not model.names:
                return number, share
            keys = trigrams(data, offsets)
            spot = np.minimum(np.searchsorted(model.grams, keys), len(model.grams) - 1)
            spot[model.grams[spot] != keys] = len(model.grams)
            live = (keys & 255) != 32
            begins = live.copy()
            begins[1:] &= ~live[:-1]
            first = offsets[:-1][offsets[1:] > offsets[:-1]]
            begins[first] = live[first]
            at = np.flatnonzero(live)
            starts = np.flatnonzero(begins[at])
            if not len(starts):
                return number, share
            words = np.stack([np.add.reduceat(model.log[:, k][spot[at]], starts) for k in range(len(model.names))], 1)
            bounds = np.searchsorted(at[starts], offsets)
            full = np.flatnonzero(np.diff(bounds))
            number[full], share[full] = shares(words, np.append(bounds[full], len(starts)))
            return number, share

        def apply(column):
            data, offsets = buffers(column)
            parts = [part(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                     for a, b in slices(offsets, 1 << 19)]
            number, share = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0))
            for i in np.flatnonzero(number >= 0):  # a word may consist of signs outside ASCII
                if not LETTER.search(column[int(i)].as_py()):
                    number[i], share[i] = -1, 0.0
            names = pa.array([*model.names, UNKNOWN], pa.string())
            return [names.take(pa.array(np.where(number < 0, len(model.names), number), pa.int64())),
                    pa.array(np.clip(share, 0, 1), pa.float64())]

        return apply

    return make


def identify(labelled: DataFrame, documents: DataFrame, keep: list[str], text: str = "text",
             language: str = "lang") -> DataFrame:
    """``document`` (the columns ``keep``) and ``found``: lang (``und`` without a letter) and score.

    The model is learned from the rows of ``labelled`` that have a language; score is the
    share of the document that is in the language.  Without labelled rows all is ``und``.
    """
    counts = count_grams(labelled.where(quoted(language).isNotNull()), text, language, letter_trigrams)
    profiles = documents.sparkSession.sparkContext.broadcast(Profiles(counts.toArrow()))
    return annotate(documents, text, keep, "lang string, score double", predictor(profiles))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of every document, by a model that never saw the held-out quarter."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify(documents.where(~is_held_out(F.col("doc_id"))), documents, ["doc_id"])
    return found.select("document.doc_id", is_held_out(F.col("document.doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score")
