"""Periodic runs: stretches in which a text repeats the same words over and over.

A run of period p is a longest stretch whose words equal those p places on.  It holds two
neighbouring points of the grid 0, p, 2p ... with equal words, so looking at the grids of
all periods finds every run in n log n steps (the harmonic series).  From such a pair of
points the run reaches as far as the texts behind and before them agree.

How far two places agree is answered by a difference cover: among any two places, a few
words on, both belong to a sparse set of places.  Only the suffixes at those places are
sorted; the least common prefix between them comes from a sparse table of range minima.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.llm.text import (Powers, annotate, buffers, list_array, mix64, run_hashes, slices,
                                  spaced_word_codes)

LEAST_WORDS = 12
CYCLE = 31
COVER = (0, 1, 3, 8, 12, 18)  # every difference modulo 31 lies between two of them
QUERIES = 1 << 20  # pairs of places compared at a time

_IN_COVER = np.isin(np.arange(CYCLE), COVER)
#: Words from places of these remainders to the next two places that both belong to the cover.
_STEPS = np.array([[next(k for k in range(CYCLE) if _IN_COVER[(a + k) % CYCLE] and _IN_COVER[(b + k) % CYCLE])
                    for b in range(CYCLE)] for a in range(CYCLE)])


class Agreement:
    """How many words two places of one text have in common from there on.

    ``words`` are numbers; every text is followed by a number of its own.  ``text`` tells
    the text of each place, and only places with ``wanted`` are looked up.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, wanted: np.ndarray) -> None:
        self.words = words
        places = np.flatnonzero(_IN_COVER[np.arange(len(words)) % CYCLE] & wanted)
        self.sample = np.zeros(len(words), np.int32)
        self.sample[places] = np.arange(len(places))
        _, first = np.unique(text[places], return_index=True)
        rank = np.repeat(first, np.diff(np.append(first, len(places)))).astype(np.int32)
        tied, depth, self.levels = np.arange(len(places)), 0, []
        while len(tied):  # suffixes of one text that agree in their first ``depth`` words
            key = words[places[tied] + depth] if depth < CYCLE else rank[self.sample[places[tied] + depth]]
            order = np.lexsort((key, rank[tied]))
            tied, key = tied[order], key[order]
            group = rank[tied]
            new_group = np.append(True, group[1:] != group[:-1])
            new_key = new_group | np.append(True, key[1:] != key[:-1])
            at = np.arange(len(tied))
            begin = at[new_group][np.cumsum(new_group) - 1]
            rank[tied] = group + at[new_key][np.cumsum(new_key) - 1] - begin
            alone = new_key & np.append(new_key[1:], True)
            tied = tied[~alone]
            depth = depth + 1 if depth < CYCLE else 2 * depth
            if depth >= CYCLE:
                self.levels.append(rank.copy())
        self.rank = rank
        order = np.zeros_like(places)
        order[rank] = places
        least = [self.neighbours(order[:-1], order[1:]).astype(np.int32)]
        while len(least[-1]) > 1 << (len(least) - 1):
            half = 1 << (len(least) - 1)
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        self.least = least

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of places that follow each other in the order, of one text or not."""
        common = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            i, j = self.sample[a + common], self.sample[b + common]
            common += np.where(self.levels[k][i] == self.levels[k][j], CYCLE << k, 0)
        return self.compared(a, b, common, np.full(len(a), CYCLE))[0]

    def compared(self, a: np.ndarray, b: np.ndarray, common: np.ndarray, most: np.ndarray) -> tuple:
        """Compares up to ``most`` further words one by one; also which pairs agreed in all of them."""
        common, open_, step = common.copy(), np.arange(len(a)), 0
        agreed = np.zeros(len(a), bool)
        while len(open_):
            over = most[open_] == step
            agreed[open_[over]] = True
            open_ = open_[~over]
            at = common[open_]
            open_ = open_[self.words[a[open_] + at] == self.words[b[open_] + at]]
            common[open_] += 1
            step += 1
        return common, agreed

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common, agreed = self.compared(a, b, np.zeros(len(a), np.int64), _STEPS[a % CYCLE, b % CYCLE])
        rest = np.flatnonzero(agreed)
        i, j = (self.rank[self.sample[x[rest] + common[rest]]] for x in (a, b))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp(high - low)[1] - 1  # the greatest power of two within the range
        for k in np.unique(level):
            own = level == k
            common[rest[own]] += np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return common


def grid_pairs(words: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods such that a grid point and the next one may lie in a run.

    The texts stand from the longest to the shortest, each between two numbers of its own,
    so that a period only looks at the texts that hold it twice.
    """
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    edge = np.cumsum(lengths + 1)
    longest = int(lengths.max(initial=0))
    upto = np.searchsorted(-lengths, -2 * np.arange(longest // 2 + 1), "right")  # texts of two periods or more
    for period in range(1, longest // 2 + 1):
        part = words[:edge[upto[period] - 1] + 1]
        at = np.flatnonzero(part[:-period:period] == part[period::period]) * period
        # A run has ``least`` words, so it goes on for several equal words to one side.
        if least - period > 1 or period > 1:
            at = at[(part[at - 1] == part[at + period - 1]) | (part[at + 1] == part[at + period + 1])]
        places.append(at)
        periods.append(np.full(len(at), period))
    return np.concatenate(places), np.concatenate(periods)


def word_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of all texts as rows (text, start, length, period), sorted; text i has words[bounds[i]:bounds[i + 1]].

    A run has at least ``least`` words and two periods, and counts under its smallest period.
    """
    count = np.diff(bounds)
    order = np.argsort(-count, kind="stable")
    length = count[order]
    begin = np.cumsum(length + 1) - length  # in the new order, after a number that ends the text before
    line = mix64(np.arange(len(words) + len(count) + 1, dtype=np.uint64) + np.uint64(1 << 40))
    text = np.repeat(np.arange(len(count)), length)
    at = np.arange(len(text)) + text + 1
    line[at] = words[np.arange(len(text)) - (np.cumsum(length) - length)[text] + bounds[order][text]]
    places, periods = grid_pairs(line, length, least)
    if not len(places):
        return np.zeros((0, 4), np.int64)
    before = np.zeros(len(line), np.int64)
    before[begin - 1] = 1
    before = np.cumsum(before) - 1  # the text of each word, and of the number before it
    before[-1] = len(count)
    after = np.append(-1, before[:-1])  # the text of each word, and of the number after it
    touched = np.zeros(len(count) + 1, bool)
    touched[before[places]] = True
    ahead = Agreement(line, after, touched[after])
    back = Agreement(line[::-1], len(count) - before[::-1], touched[before[::-1]])
    found = []
    for i in range(0, len(places), QUERIES):
        a, period = places[i:i + QUERIES], periods[i:i + QUERIES]
        last = len(line) - 1
        more, less = ahead(a, a + period), back(last - a - period, last - a) - 1
        runs = np.column_stack([a - less, less + more + period, period])
        runs = runs[(runs[:, 1] >= least) & (runs[:, 1] >= 2 * period)]
        found.append(np.unique(runs, axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The multiples of a period give the same stretch, after the period itself.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
    own = before[runs[:, 0]]
    rows = np.column_stack([order[own], runs[:, 0] - begin[own], runs[:, 1], runs[:, 2]])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def collapse(documents: DataFrame, keep: list[str], text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``document`` (the columns ``keep``) and ``found``: the runs of each text, and the text without repeats.

    Words are what white space parts, numbered from 0.  Of a run only the first period
    stays; ``collapsed`` holds the remaining words, joined by one space.  A null text has
    no words, no runs and an empty ``collapsed``.  Each row is looked at on its own, so
    tasks need no other rows; only a single text must fit into memory.
    """

    def make():
        codes, powers = spaced_word_codes(), Powers()

        def part(data, offsets):
            starts, words, bounds = run_hashes(data, offsets, codes, powers)
            runs = word_runs(words, bounds, least)
            first = bounds[runs[:, 0]] + runs[:, 1]
            covers = np.bincount(first + runs[:, 3], minlength=len(words) + 1)
            covers -= np.bincount(first + runs[:, 2], minlength=len(words) + 1)
            kept = np.cumsum(covers)[:len(words)] == 0
            followed = kept.copy()  # by another kept word of the text
            number = np.concatenate([[0], np.cumsum(kept)])
            followed &= number[1:] < np.repeat(number[bounds[1:]], np.diff(bounds))
            solid = codes[data] != 0
            word = np.repeat(np.arange(-1, len(words)), np.diff(np.concatenate([[0], starts, [len(data)]])))
            stays = np.zeros(len(data), bool)
            stays[solid] = kept[word[solid]]
            space = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
            stays[space] = followed[word[space - 1]]
            size = np.concatenate([[0], np.cumsum(stays)])[offsets]
            return (np.bincount(runs[:, 0], minlength=len(offsets) - 1), runs[:, 1:], np.diff(size),
                    np.where(solid, data, 32).astype(np.uint8)[stays])

        def apply(column):
            data, offsets = buffers(column)
            parts = [part(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                     for a, b in slices(offsets, 4 << 20)]
            if not parts:
                parts = [(np.zeros(0, np.int64), np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8))]
            number, runs, size, body = (np.concatenate(x) for x in zip(*parts))
            named = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in runs.T], ["start", "length", "period"])
            edge = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            texts = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(edge), pa.py_buffer(body)])
            return [list_array(number, named), texts]

        return apply

    return annotate(documents, text, keep, "runs array<struct<start: long, length: long, period: long>>, "
                                           "collapsed string", make)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its runs in figures, the longest one, and digests of all runs and of the collapsed text."""
    rows = collapse(documents, ["doc_id"]).select("document.doc_id", "found.runs", "found.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    digest = lambda text: F.sha2(text, 256)
    return rows.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
