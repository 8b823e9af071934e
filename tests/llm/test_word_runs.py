import hashlib
import random
import re

import numpy as np

from parcelframe.llm import word_runs
from parcelframe.llm.text import mix64

WORD = re.compile("[^\x20\x09-\x0D]+")


def by_hand(words):
    """All runs (start, length, period), by comparing the words of every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= max(period, 12 - period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng, size):
    letters = rng.choice([1, 2, 3, 50, 10**6])
    words = [rng.randrange(letters) for _ in range(rng.randrange(size))]
    if words and rng.random() < 0.5:
        start, period = rng.randrange(len(words)), rng.randrange(1, 8 + len(words) // 3)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


def test_runs_equal_those_by_hand():
    rng = random.Random(0)
    for _ in range(200):
        texts = [looping(rng, rng.choice([4, 40, 150])) for _ in range(rng.randrange(1, 7))]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
        words = mix64(np.array([x for text in texts for x in text], np.uint64))
        assert word_runs.word_runs(words, bounds).tolist() == [[i, *r] for i, x in enumerate(texts) for r in by_hand(x)]


def test_report_equals_that_by_hand(spark):
    rng = random.Random(1)
    gaps = [" ", "\n", "\t ", "  ", "\r\n"]
    texts = ["".join(f"{'é#aB漢'[w % 5]}{w}{rng.choice(gaps)}" for w in looping(rng, 120)) for _ in range(150)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n "), (903, "a b " * 9000), (904, " x" * 12), (904, " x" * 12),
            (905, "x " * 11), (None, "\x00 " * 30)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, found int")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = by_hand(words) if i != 903 else [(0, 18_000, 2)]
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        expected.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         digest("".join("%d,%d,%d\n" % r for r in runs)),
                         digest(" ".join(w for k, w in enumerate(words) if k not in again))))
    got = [tuple(r) for r in word_runs.run_report(documents).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert word_runs.run_report(documents.limit(0)).count() == 0
