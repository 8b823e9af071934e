"""Packing of documents into training sequences of several context sizes, without padding.

A task tokenises documents until it holds ``LOAD`` ids and then packs them on its own, so
nothing is shuffled and memory stays bounded however large the corpus is:

1. Every full longest window is cut off a document.  What is left of it is routed to the
   tier of the shortest window that holds it; windows are powers of two.
2. The tiers are packed from the longest to the shortest.  The gap of a window is filled
   with whole pieces of shorter tiers, the largest that fits first, and only then by
   cutting one piece; what is cut off goes to the tier of its own size.
3. The sequences of each tier are dealt evenly to the training steps of the load, so that
   every step has about the same number of ids and the same mix of context sizes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from parcelframe.functions.columns import quoted
from parcelframe.llm.text import buffers, slices

LONGEST = 2048
SHORTEST = 256  # only the very last pieces of a load go to shorter windows
STEP = 64 * LONGEST  # ids of a training step
LOAD = 1 << 22  # ids packed together
MEMORY = 1 << 19  # distinct words whose ids a task remembers
END_OF_DOCUMENT = 1

PIECES = ("start long, length long, ids binary, document_ids long, sequence long, offset long, "
          "window int, step long")


LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
POINTS = np.isin(np.arange(256), list(b".,;:!?"))
BREAK = "\x00"  # stands between words that are tokenised together


class WordIds:
    """Ids of many texts by a tokenizer that lower-cases and never joins what white space parts,
    nor a letter and the sign after it.

    Every distinct word is tokenised once.
    """

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # a text cannot forge them
        self.pause, = self.ids(BREAK)
        self.forget()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.table, self.first, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new words, which are tokenised in one text unless one holds the break."""
        if any(BREAK in word for word in words):
            parts = [[*self.ids(word), self.pause] for word in words]
            ids = np.array([i for x in parts for i in x], np.uint32)
            ends = np.cumsum([len(x) for x in parts]) - 1
        else:
            ids = np.array(self.ids(f" {BREAK} ".join([*words, ""])), np.uint32)
            ends = np.flatnonzero(ids == self.pause)
        begins = np.append(0, ends[:-1] + 1)
        self.first = np.concatenate([self.first, len(self.table) + begins])
        self.size = np.concatenate([self.size, ends - begins])
        self.table = np.concatenate([self.table, ids])
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text with the one that ends it, and all ids; null is empty."""
        if len(self.number) > MEMORY:
            self.forget()
        data, offsets = buffers(pc.ascii_lower(texts))
        apart = np.flatnonzero(LETTERS[data[:-1]] & POINTS[data[1:]]) + 1
        data, offsets = np.insert(data, apart, 32), offsets + np.searchsorted(apart, offsets)
        texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.number]:
            self.learn(new)
        spot = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        spot = spot[words.indices.to_numpy()]
        edge = lists.offsets.to_numpy().astype(np.int64)
        edge -= edge[0]
        # A word of one id stands at the end of each text.
        length = np.insert(self.size[spot], edge[1:], 1)
        first = np.insert(self.first[spot], edge[1:], len(self.table))
        begin = np.cumsum(length) - length
        ids = np.append(self.table, np.uint32(END_OF_DOCUMENT))[
            np.repeat(first - begin, length) + np.arange(length.sum())]
        total = np.append(begin, len(ids))[edge + np.arange(len(edge))]
        return np.diff(total), ids


def arranged(sizes: np.ndarray, longest: int = LONGEST, shortest: int = SHORTEST) -> np.ndarray:
    """Pieces as rows (document, start, length, sequence, offset, window), by document and start.

    Every window is full, since a window for which nothing is left is closed at the
    greatest power of two, and the rest goes on.
    """
    full = sizes // longest
    document = np.repeat(np.arange(len(sizes)), full)
    start = (np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)) * longest
    number, whole = len(document), np.full(len(document), longest)
    rows: list[tuple[int, ...]] = []
    shelf: list[list[tuple[int, int]]] = [[] for _ in range(longest)]
    lengths = 0  # bit n is set if a piece of n ids is on the shelf

    def put(document: int, start: int, length: int) -> None:
        nonlocal lengths
        shelf[length].append((document, start))
        lengths |= 1 << length

    def take(length: int) -> tuple[int, int, int]:
        nonlocal lengths
        piece = shelf[length].pop()
        if not shelf[length]:
            lengths ^= 1 << length
        return *piece, length

    for i, rest in enumerate((sizes % longest).tolist()):
        if rest:
            put(i, int(full[i]) * longest, rest)
    while lengths:
        parts = [take(lengths.bit_length() - 1)]
        filled = parts[0][2]
        window = max(shortest, 1 << (filled - 1).bit_length())
        while filled < window and lengths:
            room = window - filled
            if fits := lengths & ((2 << room) - 1):
                parts.append(take(fits.bit_length() - 1))
            else:
                i, at, length = take((lengths & -lengths).bit_length() - 1)
                put(i, at + room, length - room)
                parts.append((i, at, room))
            filled += parts[-1][2]
        if filled < window:
            window = 1 << (filled.bit_length() - 1)
            while filled > window:
                i, at, length = parts.pop()
                spare = min(length, filled - window)
                put(i, at + length - spare, spare)
                if length > spare:
                    parts.append((i, at, length - spare))
                filled -= spare
        offset = 0
        for i, at, length in parts:
            rows.append((i, at, length, number, offset, window))
            offset += length
        number += 1
    first = np.column_stack([document, start, whole, np.arange(len(document)), np.zeros_like(start), whole])
    pieces = np.concatenate([first, np.array(rows, np.int64).reshape(-1, 6)])
    return pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]


def steps(sequence: np.ndarray, window: np.ndarray, step: int = STEP) -> np.ndarray:
    """Training step of each piece: the sequences of each window size are dealt evenly to all steps."""
    numbers, at, back = np.unique(sequence, return_index=True, return_inverse=True)
    size = window[at]
    count = max(1, round(int(size.sum()) / step))
    out = np.zeros(len(numbers), np.int64)
    for one in np.unique(size):
        own = np.flatnonzero(size == one)
        out[own] = np.arange(len(own)) * count // len(own)
    return out[back]


def pack(documents: DataFrame, model: str, keep: list[str], text: str = "text") -> DataFrame:
    """The pieces of all documents: ``document`` (the columns ``keep``) and ``found`` (``PIECES``).

    ``model`` is the JSON text of a tokenizer that drops white space.  ``ids`` holds the ids
    of a piece as little-endian 32-bit numbers, ``start`` and ``document_ids`` count ids of
    its document.  A null text is an empty one, whose only id is the end of a document.
    Repeated rows are documents of their own, and an empty table gives no pieces.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.select(F.struct(*[quoted(c) for c in keep]).alias("document"),
                              quoted(text).cast("string").alias("text"))
    found = T.StructType.fromDDL(PIECES)
    out = T.StructType([source.schema["document"], T.StructField("found", found)])

    def packed(load: list, base: int) -> tuple[pa.RecordBatch, int]:
        rows, sizes, ids = (list(x) for x in zip(*load))
        sizes, ids = np.concatenate(sizes), np.concatenate(ids)
        document, start, length, sequence, offset, window = arranged(sizes).T
        step = steps(sequence, window)
        edge = np.concatenate([[0], np.cumsum(length)]) * 4
        body = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(edge), pa.py_buffer(ids)])
        columns = [pa.array(start), pa.array(length), body.cast(pa.binary()), pa.array(sizes[document]),
                   pa.array(base + sequence), pa.array(offset), pa.array(window.astype(np.int32)), pa.array(base + step)]
        batch = pa.RecordBatch.from_arrays([pa.concat_arrays(rows).take(pa.array(document)),
                                            pa.StructArray.from_arrays(columns, found.names)], ["document", "found"])
        return batch, base + int(sequence.max()) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, load, count = WordIds(held.value), [], 0
        base = TaskContext.get().partitionId() << 40  # numbers of sequences and steps never meet those of another task
        for batch in batches:
            _, offsets = buffers(batch.column(1))
            for a, b in slices(offsets, 4 << 20):
                load.append((batch.column(0).slice(a, b - a), *word_ids(batch.column(1).slice(a, b - a))))
                count += len(load[-1][2])
                if count >= LOAD:
                    result, base = packed(load, base)
                    load, count = [], 0
                    yield result
        if load:
            yield packed(load, base)[0]

    return source.mapInArrow(work, out)


def document_pieces(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each part of each document stands in the packed sequences.

    Without a path, the tokenizer is the one in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    pieces = pack(documents, model, ["doc_id"])
    return pieces.select("document.doc_id", "found.start", "found.length", F.crc32("found.ids").alias("ids_crc32"),
                         F.col("found.document_ids").alias("doc_tokens"), F.col("found.sequence").alias("sequence_id"),
                         "found.offset", "found.window", F.col("found.step").alias("step_id"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of the table, packed."""
    return document_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
