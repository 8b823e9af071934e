"""SentencePiece encoding and decoding with a published BPE vocabulary.

A sequence of pieces is the BPE encoding of a text exactly if every two neighbouring
pieces are the encoding of their own two strings.  So encoding is a best-path search in
which a step scores 0 if allowed and minus infinity if not, and exactly one path remains.

Best paths over max-plus matrices combine in any order.  A giant document is therefore
cut into chunks at fixed places.  Each chunk yields a matrix from the pieces that may
cross its left border to those that may cross its right one; the matrices of a document
are multiplied up, which settles the crossing pieces; then each chunk is encoded on its
own.  Text between two words never lies inside a piece, so equal words are encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.columns import quoted
from parcelframe.llm.components import saved
from parcelframe.llm.text import annotate, list_array, slices

SPACE = "▁"
CHUNK = 1 << 15  # characters; longer documents are encoded in chunks
MEMORY = 1 << 19  # distinct words whose pieces a task remembers, and pairs of pieces
DECODED = 1 << 18  # ids decoded at a time

#: A piece that crosses a border: where it ends after the border, and its length.
State = tuple[int, int]


class Vocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback and the identity normaliser."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [processor.id_to_piece(i) for i in range(len(processor))]
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) for i in range(len(processor))]
        self.ids = {x: i for i, (x, odd) in enumerate(zip(self.names, special)) if not odd}
        self.scores = {x: processor.get_score(i) for x, i in self.ids.items()}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        if any(SPACE in x.lstrip(SPACE) for x in self.ids) or not all(map(processor.is_byte, self.bytes)):
            raise ValueError("the vocabulary must start words with the space sign and have all bytes")
        raw = [b"" if odd else x.replace(SPACE, " ").encode() for x, odd in zip(self.names, special)]
        for b, i in enumerate(self.bytes):
            raw[i] = bytes([b])
        self.table = np.frombuffer(b"".join(raw), np.uint8)
        self.length = np.array([len(x) for x in raw])
        self.first = np.cumsum(self.length) - self.length
        self.allowed: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Encoding of a short string by its definition: merge the best pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may stand after ``before`` (empty at the start of a word)."""
        key = (before, piece)
        if key not in self.allowed:
            if len(self.allowed) >= MEMORY:
                self.allowed.clear()
            self.allowed[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self.allowed[key]

    def paths(self, text: str, start: int, before: str) -> list[int]:
        """Length of the last piece of the only path from ``start`` to each place; 0 without one."""
        last = [0] * (len(text) + 1)
        ending: list[str | None] = [None] * (len(text) + 1)
        ending[start] = before
        ids, allowed = self.ids, self.allowed
        for end in range(start + 1, len(text) + 1):
            for begin in range(max(start, end - self.longest), end):
                known = ending[begin]
                if known is None:
                    continue
                piece = text[begin:end]
                if piece in ids or end - begin == 1:
                    fits = allowed.get((known, piece))
                    if fits if fits is not None else self.follows(known, piece):
                        last[end], ending[end] = end - begin, piece
                        break
        return last

    def back(self, text: str, last: list[int], start: int, end: int) -> list[int]:
        """Ids of the path from ``start`` to ``end``; an unknown character becomes its bytes."""
        found: list[int] = []
        while end > start:
            piece = text[end - last[end]:end]
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found.extend(self.bytes[b] for b in reversed(piece.encode()))
            end -= last[end]
        return found[::-1]

    def word(self, text: str) -> list[int]:
        return self.back(text, self.paths(text, 0, ""), 0, len(text))

    def border_states(self, around: str, at: int) -> list[State]:
        """Pieces that begin before place ``at`` and end there or later."""
        return [(end - at, end - begin) for end in range(at, min(at + self.longest, len(around) + 1))
                for begin in range(max(0, end - self.longest), at)
                if end - begin == 1 or around[begin:end] in self.ids]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Text of each run of ids; bytes that are no UTF-8 become replacement characters."""
        length = self.length[ids]
        begin = np.cumsum(length) - length
        data = self.table[np.repeat(self.first[ids] - begin, length) + np.arange(length.sum())]
        edge = np.concatenate([[0], np.cumsum(length)])[bounds]
        lead = edge[:-1][np.diff(edge) > 0]  # the space put before every text
        keep = np.ones(len(data), bool)
        keep[lead] = False
        edge = np.concatenate([[0], np.cumsum((np.diff(edge) - 1).clip(0))]).astype(np.int32)
        raw = pa.Array.from_buffers(pa.binary(), len(edge) - 1, [None, pa.py_buffer(edge), pa.py_buffer(data[keep])])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.as_py().decode("utf-8", "replace") for x in raw], pa.string())


WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class WordEncoder:
    """Encodes texts word by word, each different word once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.table, self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        ids = [self.vocabulary.word(w) for w in words]
        size = np.array([len(x) for x in ids])
        self.first = np.concatenate([self.first, len(self.table) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.table = np.concatenate([self.table, np.array([i for x in ids for i in x], np.int32)])
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids."""
        if len(self.number) > MEMORY:
            self.forget()
        words = [WORD.findall(x) for x in texts]
        flat = [w for x in words for w in x]
        if not flat:
            return np.zeros(len(texts), np.int64), np.zeros(0, np.int32)
        if new := [w for w in set(flat) if w not in self.number]:
            self.learn(new)
        spot = np.fromiter(map(self.number.__getitem__, flat), np.int64, len(flat))
        length = self.size[spot]
        begin = np.cumsum(length) - length
        ids = self.table[np.repeat(self.first[spot] - begin, length) + np.arange(length.sum())]
        total = np.concatenate([[0], np.cumsum(length)])
        edge = np.concatenate([[0], np.cumsum([len(x) for x in words])])
        return np.diff(total[edge]), ids


def marked(text: str | None) -> str:
    """The text as the vocabulary spells it: a leading space, and a sign for each space."""
    return SPACE + text.replace(" ", SPACE) if text else ""


# Chunks of giant documents.  A chunk holds ``longest`` characters more on either side.


def chunk_ends(vocabulary: Vocabulary, text: str, first: bool, last: bool) -> tuple[int, int, list, list]:
    """Place of both borders in a chunk's text, and the states there."""
    left = 0 if first else vocabulary.longest
    right = len(text) if last else len(text) - vocabulary.longest
    states = lambda at, outer: [(0, 0)] if outer else vocabulary.border_states(text, at)
    return left, right, states(left, first), states(right, last)


def path_from(vocabulary: Vocabulary, text: str, left: int, state: State) -> tuple[int, list[int]]:
    start = left + state[0]
    return start, vocabulary.paths(text, start, text[start - state[1]:start])


def transfer(vocabulary: Vocabulary, text: str, first: bool, last: bool) -> np.ndarray:
    """0 where a path leads from a left state (row) to a right state (column), else -inf."""
    left, right, rows, columns = chunk_ends(vocabulary, text, first, last)
    matrix = np.full((len(rows), len(columns)), -np.inf)
    # Every path passes the first and the last beginning of a word that no state reaches.
    breaks = [m.start() for m in re.finditer(f"(?<!{SPACE}){SPACE}", text)
              if left + vocabulary.longest <= m.start() <= right - vocabulary.longest]
    head = text[:breaks[0]] if breaks else text
    ends = [right + end for end, _ in columns]
    if breaks:
        tail = text[breaks[-1]:]
        reach = vocabulary.paths(tail, 0, "")
        after = np.array([0.0 if last or reach[e - breaks[-1]] == size else -np.inf
                          for e, (_, size) in zip(ends, columns)])
    for i, state in enumerate(rows):
        start, reach = path_from(vocabulary, head, left, state)
        if breaks:
            matrix[i] = after + (0.0 if reach[len(head)] else -np.inf)
        else:
            matrix[i] = [0.0 if reach[e] and (last or reach[e] == size) else -np.inf for e, (_, size) in zip(ends, columns)]
    return matrix


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (a[:, :, None] + b[None]).max(1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """Number of the state at each border from the first to the last, on the path that remains."""
    reached = list(accumulate(matrices, times))
    at = [0]
    for before, matrix in zip(reached[-2::-1], matrices[:0:-1]):
        at.append(int(np.argmax(before[0] + matrix[:, at[-1]])))
    return [0, *at[::-1]]


def chunk_ids(encoder: WordEncoder, text: str, first: bool, last: bool, enter: int, leave: int) -> np.ndarray:
    """Ids of the pieces that end after the left border, up to the one that crosses the right."""
    vocabulary = encoder.vocabulary
    left, right, rows, columns = chunk_ends(vocabulary, text, first, last)
    start, end = left + rows[enter][0], right + columns[leave][0]
    before = text[start - rows[enter][1]:start]
    own = text[:end]
    cut = re.compile(f"(?<!{SPACE}){SPACE}").search(own, start)
    stop = cut.start() if cut else end
    head = vocabulary.back(own, vocabulary.paths(own[:stop], start, before), start, stop)
    return np.concatenate([np.array(head, np.int32), encoder([own[stop:]])[1]])


def encode(documents: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """``document`` (the columns ``keep``) and ``found``: ids, for every row.

    The ids equal those of the SentencePiece library.  Null and empty texts have none.
    """
    spark = documents.sparkSession
    held = spark.sparkContext.broadcast(model)
    rows = documents.select(F.struct(*[quoted(c) for c in keep]).alias("document"), quoted(text).cast("string").alias("text"))
    giant = F.coalesce(F.length("text") >= CHUNK, F.lit(False))

    def make():
        encoder = WordEncoder(Vocabulary(held.value))

        def apply(column):
            parts = [encoder([marked(x) for x in column.slice(i, 512).to_pylist()]) for i in range(0, len(column), 512)]
            size, ids = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, np.int32))
            return [list_array(size, pa.array(ids, pa.int32()))]

        return apply

    small = annotate(rows.where(~giant), "text", ["document"], "ids array<int>", make)
    return small.select("document.document", "found").unionByName(encode_giants(rows.where(giant), held))


def encode_giants(rows: DataFrame, held) -> DataFrame:
    """Encodes documents of several chunks, which tasks share."""
    numbered = saved(rows.select(F.monotonically_increasing_id().alias("row"), "document", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = Vocabulary(held.value).longest
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = marked(text.as_py())
                count = max(1, (len(text) - 4 * margin) // CHUNK)
                edge = [k * CHUNK for k in range(count)] + [len(text)]
                parts = [text[max(0, a - margin):b + margin] for a, b in zip(edge, edge[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([row] * count), pa.array(range(count), pa.int32()),
                                                  pa.array([count] * count, pa.int32()), pa.array(parts)],
                                                 ["row", "chunk", "chunks", "text"])

    chunks = saved(numbered.select("row", "text").mapInArrow(cut, "row long, chunk int, chunks int, text string")
                   .repartition("row", "chunk"))

    def measure():
        vocabulary = Vocabulary(held.value)

        def apply(column):
            found = [transfer(vocabulary, x["text"], x["chunk"] == 0, x["chunk"] == x["chunks"] - 1)
                     for x in column.to_pylist()]
            return [pa.array([m.shape[0] for m in found], pa.int32()),
                    pa.array([np.isfinite(m).tobytes() for m in found], pa.binary())]

        return apply

    whole = chunks.select("row", "chunk", F.struct("chunk", "chunks", "text").alias("part"))
    measured = annotate(whole, "part", ["row", "chunk"], "rows int, open binary", measure)
    lists = measured.groupBy("document.row").agg(
        F.array_sort(F.collect_list(F.struct("document.chunk", "found.rows", "found.open"))).alias("matrices"))

    def settle():
        def apply(column):
            out = []
            for matrices in column.to_pylist():
                scores = [np.where(np.frombuffer(m["open"], bool), 0.0, -np.inf).reshape(m["rows"], -1) for m in matrices]
                out.append(crossings(scores))
            return [pa.array(out, pa.list_(pa.int32()))]

        return apply

    borders = annotate(lists, "matrices", ["row"], "states array<int>", settle)
    ready = chunks.join(borders.select("document.row", "found.states"), "row").select(
        "row", "chunk", F.struct("chunk", "chunks", "text", F.get("states", F.col("chunk")).alias("enter"),
                                 F.get("states", F.col("chunk") + 1).alias("leave")).alias("part"))

    def finish():
        encoder = WordEncoder(Vocabulary(held.value))

        def apply(column):
            return [pa.array([chunk_ids(encoder, x["text"], x["chunk"] == 0, x["chunk"] == x["chunks"] - 1,
                                        x["enter"], x["leave"]) for x in column.to_pylist()], pa.list_(pa.int32()))]

        return apply

    done = annotate(ready, "part", ["row", "chunk"], "ids array<int>", finish)
    ids = done.groupBy("document.row").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("document.chunk", "found.ids"))), lambda x: x.ids)).alias("ids"))
    return numbered.join(ids, "row").select("document", F.struct("ids").alias("found"))


def decode(encoded: DataFrame, model: bytes, keep: list[str], ids: str = "ids") -> DataFrame:
    """``document`` (the columns ``keep``) and ``found``: the text of each list of ids."""
    held = encoded.sparkSession.sparkContext.broadcast(model)

    def make():
        vocabulary = Vocabulary(held.value)

        def apply(column):
            column = column.fill_null([]) if column.null_count else column
            bounds = column.offsets.to_numpy().astype(np.int64)
            bounds, ids = bounds - bounds[0], column.flatten().to_numpy()
            parts = [vocabulary.decode(ids[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                     for a, b in slices(bounds, DECODED)]
            return [pa.concat_arrays(parts) if parts else pa.array([], pa.string())]

        return apply

    return annotate(encoded, ids, keep, "text string", make)


def document_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, n_pieces, ids, and whether the ids decode to the very text, for every document.

    Without a path, the vocabulary is the one in the folder that TOKENIZER_DIR names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = encode(documents, model, ["doc_id", "text"])
    back = decode(rows.select("document", F.col("found.ids").alias("ids")), model, ["document", "ids"])
    return back.select("document.document.doc_id", F.size("document.ids").alias("n_pieces"), "document.ids",
                       (F.coalesce("document.document.text", F.lit("")) == F.col("found.text")).alias("exact"))


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document of the table."""
    return document_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
