import hashlib
import random
import re

from parcelframe.llm import benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    w = words(text)
    hit, found = set(), set()
    for name, body in items:
        q = words(body)
        n = min(13, len(q))
        grams = {tuple(q[i:i + n]) for i in range(len(q) - n + 1)} if n else set()
        for i in range(len(w) - n + 1) if n else ():
            if tuple(w[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add("" if name is None else str(name))
    return len(w), len(hit), sorted(found)


def longest_by_hand(text, items):
    """Length, place, item and place there of the longest run of equal words that holds a passage."""
    w, found = words(text), []
    for name, body in items:
        q = words(body)
        places = {}
        for j, x in enumerate(q):
            places.setdefault(x, []).append(j)
        for i, x in enumerate(w):
            for j in places.get(x, ()):
                if i and j and w[i - 1] == q[j - 1]:
                    continue
                n = 1
                while i + n < len(w) and j + n < len(q) and w[i + n] == q[j + n]:
                    n += 1
                if n >= min(13, len(q)):
                    found.append((-n, i, "" if name is None else str(name), j))
    return (-min(found)[0], *min(found)[1:]) if found else None


def made(seed=3):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice("ab Cd é ef, gh. x1".split()) for _ in range(n))
    items = [(1, text(30)), (2, text(5)), (10, "One-word"), (11, ""), (12, None), (3, text(14)), (None, text(15)),
             (3, text(20))]
    docs = [(i, text(rng.randrange(40)) + " " + (rng.choice(items)[1] or "") + "!" + text(rng.randrange(9)))
            for i in range(200)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, "one WORD"), (503, "one WORD"), (None, "x" * 50_000),
             (504, text(60_000))]
    return docs, items


def check(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    b = spark.createDataFrame(items, "item_id int, text string")
    rows = benchmark.find_passages(d, b, ["doc_id"]).collect()
    got = sorted((r.document.doc_id or -1, r.found.n_words, r.found.n_hit, list(r.found["items"])) for r in rows)
    assert got == sorted((i or -1, *by_hand(t, items)) for i, t in docs)
    longest = {r.document.doc_id: r.found.longest and tuple(r.found.longest) for r in rows}
    assert longest == {i: longest_by_hand(t, items) for i, t in docs}


def test_passages_equal_a_search_by_hand(spark):
    check(spark, *made())


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(benchmark, "BLOCK_CHARS", 60)
    check(spark, *made(4))


def test_empty_tables(spark):
    docs, items = made()
    check(spark, docs[:5], [])
    check(spark, [], items)


def test_removal_keeps_clean_rows_and_all_columns(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item, 7), (2, "w1 w2 w3", 8), (3, item + " z" * 900, 9)],
                                 "doc_id long, text string, n_words int")
    kept = benchmark.remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_digest_of_item_names(spark, sf001):
    rows = benchmark.benchmark_overlap(spark, sf001).collect()
    assert len(rows) == 200
    clean = next(r for r in rows if r.n_items == 0)
    assert clean.items_sha256 == hashlib.sha256(b"").hexdigest() and not clean.contaminated
    assert any(r.contaminated for r in rows)
