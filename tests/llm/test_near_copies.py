import random
import re
from collections import Counter

import numpy as np

from parcelframe.llm import near_copies as nc
from parcelframe.llm import components as groups
from parcelframe.llm.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def bag(text):
    w = WORD.findall((text or "").lower())
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def classes(rows):
    """Smallest id reachable over pairs of similar texts."""
    up = {i: i for i, _ in rows}

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for k, (i, x) in enumerate(rows):
        for j, y in rows[:k]:
            if similarity(x, y) >= 0.8:
                a, b = sorted((root(i), root(j)))
                up[b] = a
    return {i: root(i) for i, _ in rows}


def made():
    rng = random.Random(5)
    text = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(n)]
    rows = []
    for n in (3, 40, 150, 400, 700):
        base = text(n)
        for _ in range(14):  # copies with a few words changed
            own = base[:]
            for _ in range(rng.randrange(0, max(1, n // 80) + 1)):
                own[rng.randrange(n)] = "edit%d" % rng.randrange(10**6)
            rows.append(" ".join(own))
    rows += [" ".join(text(90)) for _ in range(60)] + ["hum " * 3000, "hum " * 3100, "hum " * 5000]
    rows += [None, None, "", "?!", "one", "One!", "two"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_classes_equal_all_pairs_compared_by_hand(spark):
    rows = made()
    df = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in nc.near_copy_classes(df).collect()}
    assert got == classes(rows)


def test_registers_agree_as_often_as_the_bags_overlap():
    rng = np.random.default_rng(1)
    agree, true = [], []
    for _ in range(60):
        keys = np.unique(rng.integers(0, 2**52, 80).astype(np.uint64))
        a, b = rng.integers(0, 12, (2, len(keys)))
        sign = [nc.bag_minhash(keys[x > 0], x[x > 0], 1)[0] for x in (a, b)]
        agree.append((sign[0] == sign[1]).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.02


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nc.near_copy_classes(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f", 1), (1, "a b c d e f", 2), (2, "A b, c d e f", 3)],
                                "doc_id long, text string, class_id int")
    kept = nc.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r.class_id for r in kept.collect()) == [1, 2]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 150)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in [*range(100, 160), 200]}}


def test_every_likely_pair_between_groups_is_compared(spark, monkeypatch):
    """The marks favour many partners that fail; the one true link comes last, in buckets of any size."""
    marks = lambda equal: bytes([1] * equal + [0] * (16 - equal))
    rows = [(0, marks(15), [7]), (1, marks(16), [7])] + [(i, marks(14), [7]) for i in range(2, 60)] + [(60, marks(9), [7])]
    rows += [(61, bytes([1] * 2 + [5] * 14), [7]), (62, marks(16), [8])]
    items = spark.createDataFrame(rows, "id long, marks binary, bands array<long>")
    for block in (1024, 16):
        monkeypatch.setattr(groups, "BLOCK", block)
        seen = []

        def verify(pairs):
            seen.extend((r.a, r.b) for r in pairs.collect())
            return pairs.where("a = 1 and b = 60 or a >= 2 and b < 60")

        found = groups.groups_in_buckets(groups.shared_buckets(items, 0.5), verify, 0.5).collect()
        got = {r.node: r.component for r in found}
        assert got == {1: 1, 60: 1, **{i: 2 for i in range(2, 60)}}
        assert len(seen) == len(set(seen)) and not {61, 62} & {i for pair in seen for i in pair}
