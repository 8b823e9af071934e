import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelframe.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 40) | st.integers(1, 500), max_size=60))
def test_windows_are_full_and_hold_every_id_once(sizes):
    sizes = np.array(sizes, np.int64)
    pieces = packing.arranged(sizes, longest=64, shortest=8)
    place = [0] * len(sizes)
    for document, start, length, *_ in pieces.tolist():
        assert start == place[document] and length > 0
        place[document] += length
    assert place == sizes.tolist()
    for number in range(pieces[:, 3].max(initial=-1) + 1):
        parts = pieces[pieces[:, 3] == number]
        parts = parts[np.argsort(parts[:, 4])]
        assert (parts[:, 4] == np.cumsum(parts[:, 2]) - parts[:, 2]).all()
        assert parts[:, 2].sum() == parts[0, 5] and (parts[:, 5] == parts[0, 5]).all()
        assert parts[0, 5] <= 64 and parts[0, 5] & (parts[0, 5] - 1) == 0


def test_short_documents_stay_whole_and_steps_are_even():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 1500, 20_000)
    pieces = packing.arranged(sizes)
    assert len(pieces) < 1.2 * len(sizes)
    load = np.bincount(packing.steps(pieces[:, 3], pieces[:, 5]), pieces[:, 2])
    assert len(load) > 50 and load.max() - load.min() <= 0.06 * packing.STEP


@needs_vocabulary
def test_every_piece_equals_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOAD", 3000)
    rng = random.Random(3)
    part = lambda: rng.choice(["the", "Don't", "it's.", "É", "é,", "漢字", "x9", "..!", "a,b", " ", "\n\t", "\x00", "I'LL",
                               "<|endoftext|>", " ", "K.'s", "12.5"])
    texts = [" ".join(part() for _ in range(rng.randrange(300))) for _ in range(60)]
    rows = list(enumerate([*texts, None, "", "word " * 9000, "w", "w"])) + [(None, "twice"), (None, "twice")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, found string").repartition(3)
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    pieces = packing.document_pieces(documents, PATH).collect()
    of = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    expected = {i: of(t) for i, t in rows}
    covered = {}
    for p in pieces:
        ids = expected[p.doc_id]
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
        covered[p.doc_id] = covered.get(p.doc_id, 0) + p.length
    assert covered == {i: len(x) * (2 if i is None else 1) for i, x in expected.items()}
    held = {}
    for p in pieces:
        held.setdefault(p.sequence_id, []).append((p.offset, p.length, p.window))
    for parts in held.values():
        parts.sort()
        assert [o for o, *_ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) == parts[0][2] <= packing.LONGEST


@needs_vocabulary
def test_empty_table(spark):
    assert packing.document_pieces(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
