"""Array helpers for Arrow text columns: words, their hashes and per-document counts.

All functions work on the UTF-8 bytes of many texts at once.  ``offsets`` has one entry
more than there are texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.columns import quoted

BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
SLICE_BYTES = 1 << 20
DOC_BITS = 12  # texts per slice; leaves 52 bits of hash in a (text, hash) sort key


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x ^= x >> np.uint64(33)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def byte_codes(separators: bytes, lower: bool = False) -> np.ndarray:
    """A random code per byte; 0 for separators.  ``lower`` gives A-Z the codes of a-z."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def spaced_word_codes() -> np.ndarray:
    """Words are runs without a space or the control characters tab to carriage return."""
    return byte_codes(b"\x20\x09\x0a\x0b\x0c\x0d")


def plain_word_codes() -> np.ndarray:
    """Words are runs of letters, digits and non-ASCII characters; A-Z equal a-z."""
    keep = set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return byte_codes(bytes(b for b in range(128) if b not in keep), lower=True)


class Powers:
    """Powers of ``BASE`` and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; nulls become empty texts."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    kind = np.int64 if large else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(where, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    first, last = offsets[0], offsets[-1]
    raw = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return raw, offsets - first


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), n, row + (1 << DOC_BITS))
        yield row, end
        row = end


def run_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray,
               powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and per-text bounds of every maximal run of bytes whose code is not 0."""
    values = codes[data]
    live = values != 0
    begins = live.copy()
    begins[1:] &= ~live[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = live[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = powers.upto(len(data))
    values *= up[:len(data)]
    hashes = mix64(np.add.reduceat(values, starts) * down[starts])
    return starts, hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within one text, and the position of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = len(hashes) - n + 1
    out = np.zeros(total, np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + hashes[i:i + total]
    room = np.repeat(bounds[1:], np.diff(bounds))[:total]
    at = np.flatnonzero(np.arange(total) + n <= room)
    return mix64(out[at]), at


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def owner(bounds: np.ndarray) -> np.ndarray:
    """Index of the text that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def annotate(df: DataFrame, text: str, keep: Sequence[str], schema: str,
             make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """Add per-text results: one row per input row with the structs ``document`` and ``found``.

    ``document`` has the columns ``keep`` under their own names, whatever they are, and
    ``found`` the fields of ``schema``, so the two never clash.  ``make`` is called once
    per task and returns the function that turns a text column into the result columns.
    """
    kept = F.struct(*[quoted(c) for c in keep]) if keep else F.struct(F.lit(0).alias("none"))
    source = df.select(kept.alias("document"), quoted(text).alias("text"))
    found = T.StructType.fromDDL(schema)
    out = T.StructType([source.schema["document"], T.StructField("found", found)])
    names = found.names

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            columns = [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c)
                       for c in apply(batch.column(1))]
            result = pa.StructArray.from_arrays(columns, names)
            yield pa.RecordBatch.from_arrays([batch.column(0), result], ["document", "found"])

    return source.mapInArrow(work, out)
