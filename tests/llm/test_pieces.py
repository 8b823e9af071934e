import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelframe.llm import pieces
from parcelframe.llm.text import list_array

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")
MODEL = open(PATH, "rb").read() if os.path.exists(PATH) else b""


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return pieces.WordEncoder(pieces.Vocabulary(MODEL))


@settings(max_examples=600, deadline=None)
@given(st.text(st.sampled_from("aabeehinorst  .,\n1€漢ß T"), max_size=60) | st.text(max_size=12))
def test_ids_equal_the_library(library, encoder, text):
    assert encoder([pieces.marked(text)])[1].tolist() == library.encode(text)


def test_chunks_join_to_the_encoding_of_the_whole(library, encoder):
    rng = random.Random(0)
    vocabulary, margin = encoder.vocabulary, encoder.vocabulary.longest
    for letters in ("aehinorst ", "aehinorst", "ab", "  x", "漢字a"):
        text = "".join(rng.choice(letters) for _ in range(700))
        full = pieces.marked(text)
        edge = [0, 150, 151 + rng.randrange(60), 420, len(full)]
        parts = [(full[max(0, a - margin):b + margin], not a, b == len(full)) for a, b in zip(edge, edge[1:])]
        states = pieces.crossings([pieces.transfer(vocabulary, *p) for p in parts])
        ids = [i for p, a, b in zip(parts, states, states[1:]) for i in pieces.chunk_ids(encoder, *p, a, b).tolist()]
        assert ids == library.encode(text)


def test_documents_of_every_size(spark, library, monkeypatch, sf001):
    rng = random.Random(1)
    long = "".join(rng.choice("aeinst  \né") for _ in range(120_000))
    rows = [(1, "Some text."), (2, None), (3, ""), (4, long), (5, long.replace(" ", "")), (5, "twice"), (5, "twice"),
            (None, " \x00 é"), (6, "x" * pieces.CHUNK)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int").repartition(3)
    got = sorted((r.doc_id or 0, r.ids, r.exact, r.n_pieces) for r in pieces.document_pieces(df, PATH).collect())
    want = [(i or 0, library.encode(t or "")) for i, t in rows]
    assert got == sorted((i, ids, True, len(ids)) for i, ids in want)
    assert pieces.document_pieces(df.limit(0), PATH).count() == 0


def test_a_large_batch_is_decoded_in_parts(spark, encoder, monkeypatch):
    """Memory follows the ids decoded at a time, not the rows of a batch."""
    sizes, decode = [], pieces.Vocabulary.decode

    def measured(self, ids, bounds):
        sizes.append(len(ids))
        return decode(self, ids, bounds)

    monkeypatch.setattr(pieces.Vocabulary, "decode", measured)
    monkeypatch.setattr(pieces, "DECODED", 100)
    monkeypatch.setattr(pieces, "annotate", lambda df, ids, keep, schema, make: make())
    texts = [f"made-up text number {i}" for i in range(400)] + ["", None]
    size, ids = encoder([pieces.marked(x) for x in texts])
    apply = pieces.decode(spark.range(1), MODEL, [])
    (got,) = apply(list_array(size, pa.array(ids, pa.int32())))
    assert got.to_pylist() == [x or "" for x in texts] and max(sizes) <= 100
