import numpy as np

from parcelframe.llm import language


def test_language_set_equals_a_search_over_all_mixtures():
    """Two languages: every mixture in steps of 0.001 against either language alone."""
    rng = np.random.default_rng(2)
    grid = np.linspace(0, 1, 1001)
    texts, expected = [], []
    for _ in range(150):
        n, part = rng.integers(1, 60), rng.choice([0, 0.1, 0.3, 0.6, 1])
        first = rng.random(n) < part
        words = rng.normal(0, 1.5, (n, 2)) + np.where(first[:, None], [2.0, -2.0], [-2.0, 2.0])
        fit = np.log(np.exp(words) @ np.stack([grid, 1 - grid])).sum(0)
        alone = max(fit[0], fit[-1])
        mixed = fit.max() - np.log(n + 1) > alone
        if abs(fit.max() - np.log(n + 1) - alone) < 0.05 or abs(grid[fit.argmax()] - 0.5) < 0.03:
            continue  # either answer is right
        share = grid[fit.argmax()] if mixed else float(fit[-1] > fit[0])
        texts.append(words)
        expected.append((int(share < 0.5), max(share, 1 - share)))
    number, share = language.shares(np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts]))
    assert len(texts) > 80 and 0.1 < np.mean([e[1] < 1 for e in expected]) < 0.9
    assert number.tolist() == [e[0] for e in expected]
    assert np.allclose(share, [e[1] for e in expected], atol=0.02)


def test_empty_table_and_clashing_names(spark):
    labelled = spark.createDataFrame([("one two", "en"), ("un deux", "fr")], "text string, lang string")
    documents = spark.createDataFrame([("un deux", 1, 2.0)], "text string, lang int, score double")
    rows = language.identify(labelled, documents, ["lang", "score"]).collect()
    assert [(r.document.lang, r.document.score, r.found.lang) for r in rows] == [(1, 2.0, "fr")]
    assert language.identify(labelled, documents.limit(0), ["lang"]).count() == 0


def test_held_out_documents_are_recognised(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = language.document_languages(spark, sf01).join(documents.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == documents.count() and 0.2 < len(held) / len(rows) < 0.3
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixtures_and_texts_without_letters(spark, sf01):
    source = spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id < 60").orderBy("n_chars")
    texts = {r.lang: r.text for r in source.collect()}  # the longest of each language
    mixed = texts["en"][:3000] + " " + texts["de"][:1000]
    rows = [(1, mixed), (2, texts["de"]), (3, None), (4, ""), (5, "12 — !?"), (None, texts["fr"]), (6, "語"), (6, "語"),
            (7, texts["de"] * 300)]
    source = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(t, k) for k, t in texts.items()] + [("zzz", None)], "text string, lang string")
    got = {r.document.doc_id: r.found for r in language.identify(labelled, source, ["doc_id"]).collect()}
    assert got[1].lang == "en" and 0.6 < got[1].score < 0.9
    assert got[2].lang == got[7].lang == "de" and got[2].score > 0.95 and got[None].lang == "fr"
    assert [(got[i].lang, got[i].score) for i in (3, 4, 5)] == [("und", 0)] * 3 and got[6].lang != "und"
    nothing = language.identify(labelled.limit(0), source, ["doc_id"]).collect()
    assert {r.found.lang for r in nothing} == {"und"}
