import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from parcelframe.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def by_hand(documents, target):
    found = [(i, *features(t)) for i, t in documents]
    s, t = Counter(x for *_, f in found for x in f), Counter(x for text in target for x in features(text)[1])
    a, b = sum(s.values()), sum(t.values())
    gain = lambda k: math.floor(1000 * math.log((t[k] + 1) * (a + 10_000) / ((s[k] + 1) * (b + 10_000))))
    rows = []
    for i, n, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(eligible[:25 * len(eligible) // 100])}
    return sorted((i, f, w, score, rank.get(i)) for i, _, f, w, score in rows)


def tables(spark, folder, documents, target):
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{folder}/benchmark.parquet")
    return sorted(tuple(r)[:5] for r in resampling.target_draw(spark, str(folder)).collect())


def test_draw_equals_a_plain_calculation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resampling, "DICTIONARY", 7)  # so that most words are not in it
    rng = random.Random(4)
    part = lambda: rng.choice(["the", "The", "é|", "\n", "##", "x9", "b-c", " ", "\x00q", "漢字", "word" * 40, str(rng.randrange(99))])
    documents = [(i, " ".join(part() for _ in range(rng.randrange(70)))) for i in range(200)]
    documents += [(900, None), (901, ""), (902, "- - -"), (903, "w " * 70_000), (904, "x" * 70_000)]
    target = [" ".join(part() for _ in range(30)) for _ in range(9)] + [None, ""]
    assert tables(spark, tmp_path, documents, target) == by_hand(documents, target)


def test_empty_tables(spark, tmp_path):
    assert tables(spark, tmp_path / "none", [], []) == []
    documents = [(1, "one two " * 30), (2, "three four " * 30)]
    assert tables(spark, tmp_path / "target", documents, []) == by_hand(documents, [])


def test_drawn_documents_keep_their_columns_and_resemble_the_target(spark):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choice(words) for _ in range(60))
    rows = [(i, text(["sun", "moon", "star"] if i % 4 == 0 else ["tax", "law", "court"]), i, 0) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank long, score int")
    target = spark.createDataFrame([(text(["sun", "moon", "star"]),)] * 9, "text string")
    drawn = resampling.draw(documents, target)
    assert drawn.schema == documents.schema and drawn.count() == 100
    assert drawn.where("doc_id % 4 = 0").count() > 60
    twice = resampling.draw(documents.union(documents).withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id"))), target)
    assert twice.count() == 200


def test_shifted_crc_equals_that_of_the_joined_bytes():
    tables, rng = resampling.shift_tables(), random.Random(6)
    for k in (0, 1, 5, 12):
        head, tail = rng.randbytes(9), rng.randbytes(1 << k)
        moved = resampling.shifted(np.array([zlib.crc32(head)], np.uint32), tables[k])[0]
        assert int(moved) ^ zlib.crc32(tail) == zlib.crc32(head + tail)
