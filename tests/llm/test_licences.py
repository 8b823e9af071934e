import random
import re

from parcelframe.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in licences.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_equal_a_search_by_hand(spark):
    rng = random.Random(4)
    words = "cc by CC-BY all rights Reserved. general public license K K é ı -- , 4.0 \x00 all".split()
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(60))), 1) for i in range(200)]
    docs += [(900, None, 1), (901, "", 1), (902, "cc", 1), (903, "cc by " * 20_000, 1), (904, "CC by", 1),
             (904, "CC by", 1), (None, "cc by", 1), (905, "...", 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, row int")
    got = licences.find_notices(df, ["doc_id", "row"]).collect()
    key = lambda x: (x[0] or -1, repr(x))
    assert sorted([(r.document.doc_id, *r.found[:5]) for r in got], key=key) == \
        sorted([(i, *by_hand(t)) for i, t, _ in docs], key=key)
    assert licences.find_notices(df.limit(0), ["doc_id"]).count() == 0


def test_notices_survive_small_changes(spark):
    notice = dict((b, a) for a, b in licences.NOTICES)
    bsd = next(t for t in notice if t.startswith("redistribution"))
    changed = bsd.replace("source and", "source code and").replace("following ", "")
    docs = [(1, f"Some words. {changed}! More."), (2, "Licensed under CC BY-NC 4.0."), (3, "under the of and use in"),
            (4, "Redistribution and use in source " + "x " * 80 + " following conditions are met")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.document.doc_id: r.found for r in licences.find_notices(df, ["doc_id"]).collect()}
    assert got[1].labels == "bsd" and got[1].base_labels == "" and 0.8 <= got[1].score < 1
    assert got[2].labels == "cc-by,cc-by-nc" and got[2].base_labels == "cc-by" and got[2].score == 1
    assert got[3].labels == got[4].labels == ""
