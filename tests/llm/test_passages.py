import hashlib
import random

import numpy as np
import pytest

from parcelframe.llm import passages


def by_hand(rows):
    """Result per row; rows of equal id and text are one document."""
    seen, out = set(), {}
    for i, text in sorted({(-1 if i is None else i, t or "") for i, t in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(part)
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i, text] = (i, len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return sorted(out[-1 if i is None else i, t or ""] for i, t in rows)


def made(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé \n\x00") for _ in range(n))
    shared = [text(n) for n in (80, 99, 100, 101, 150, 400, 900)]
    rows = []
    for i in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.6 else text(rng.randrange(200)) for _ in range(rng.randrange(5))]
        rows.append((i, "".join(parts)))
    base = text(1500)
    for i in range(60, 90):  # near copies
        at = rng.randrange(1500)
        rows.append((i, base[:at] + "EDIT" + base[at + rng.randrange(5):]))
    rows += [(100, None), (101, ""), (102, "x" * 1000), (103, "ab" * 700), (104, "x" * 99), (None, shared[6]),
             (105, shared[6] * 3), (105, shared[6] * 3), (106, "é" * 70)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, shard, most", [(1, 1 << 20, 1 << 16), (2, 3000, 150)])
def test_removed_bytes_equal_a_search_by_hand(spark, monkeypatch, seed, shard, most):
    monkeypatch.setattr(passages, "SHARD", shard)
    monkeypatch.setattr(passages, "MOST_STRINGS", most)
    rows = made(seed)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, first int").repartition(3)
    got = sorted((-1 if r.document.doc_id is None else r.document.doc_id, *r.found[:4])
                 for r in passages.remove_repeats(df, ["doc_id", "first"]).collect())
    assert got == by_hand(rows)


def test_suffixes_are_sorted_and_prefixes_counted():
    rng = np.random.default_rng(0)
    for letters in (1, 2, 20):
        data = rng.integers(0, letters, 700).astype(np.uint8)
        order = passages.suffix_order(data)
        raw = data.tobytes()
        ranked = [raw[i:] for i in order]
        assert sorted(order) == list(range(700)) and all(a <= b for a, b in zip(ranked, ranked[1:]))
        shared = passages.common_prefixes(data, order)[order]
        for a, b, n in zip(ranked, ranked[1:], shared[1:]):
            assert a[:n] == b[:n] and (n == 100 or a[n:n + 1] != b[n:n + 1])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeats(empty, ["doc_id"]).count() == 0
