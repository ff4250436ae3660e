"""Vectorised word and byte work on columns of text inside Arrow tasks.

The functions see a column's UTF-8 bytes as one array, so a task handles a
batch of documents at once and never loops over words in Python. Separators
are ASCII, which makes byte positions and code-point positions agree on where
words lie. Words are compared through 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes worked on at once; a longer document is worked on alone.
BLOCK_BYTES = 1 << 19

#: A random code for each byte value.
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Lower case of the letters A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that are false for the bytes in ``ranges`` (ends included)."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Words end at spaces, tabs and line ends.
SPACED = separators((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int, inverse: bool = False) -> np.ndarray:
    key = "inverse" if inverse else "plain"
    if len(_powers.get(key, ())) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        _powers[key] = np.cumprod(np.full(n + n // 4, base, np.uint64))
    return _powers[key][:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``codes``, one longer than it, for :func:`between`."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(len(codes)), out=sums[1:])
    return sums


def between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the stretches ``start:end`` (``end`` excluded)."""
    return mix((sums[end] - sums[start]) * _power(len(sums), inverse=True)[start])


@dataclass
class Words:
    """The words of a block of documents; ``first[d]:first[d + 1]`` are those of document ``d``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def fingerprints(self, lower: bool = False) -> np.ndarray:
        codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
        return between(prefix_sums(codes[self.data]), self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as its bytes and the offsets of its rows (null: empty)."""
    column = pa.concat_arrays([column.fill_null("")]).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of each text: runs of bytes flagged in ``word_bytes``, never across documents."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def windows(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and fingerprints of all runs of ``size`` codes that lie in one document."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(codes))
    start = np.flatnonzero(left >= size)
    return start, between(prefix_sums(codes), start, start + size)


def cover(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the stretches ``start:end``."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of set flags, cut where a document ends."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[first] = True
    before = np.concatenate([[False], flags])
    after = np.concatenate([flags, [False]])
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return start, end


def text_bounds(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Where to cut a column of texts into stretches of about ``limit`` bytes."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // limit)) + 1), len(lengths)]
    return ((int(low), int(high)) for low, high in zip(cuts[:-1], cuts[1:]) if high > low)


def text_slices(batch: pa.RecordBatch, text: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text."""
    for low, high in text_bounds(batch.column(text), limit):
        yield batch.slice(low, high - low)


def computed(function: Callable[[pa.Array], list[pa.Array]], schema: str) -> Callable[[str | Column], Column]:
    """``function`` as a column expression: a struct with the fields of ``schema`` for each whole text.

    Only the texts go to Python; other columns stay where they are. For uses
    that keep or drop rows, or add a few columns, this moves least.
    """
    names = T.StructType.fromDDL(schema).names

    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.StructArray.from_arrays(function(texts.slice(low, high - low)), names) for low, high in text_bounds(texts)]
        return pa.concat_arrays(parts) if parts else pa.StructArray.from_arrays(function(texts), names)
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, schema)


def annotate(documents: DataFrame, function: Callable[[pa.Array], list[pa.Array]], schema: str,
             carry: list[str], text: str = "text") -> DataFrame:
    """Compute columns from each row's whole text, in Arrow batches and without a shuffle.

    The result holds ``row``, a struct of the columns named in ``carry``, and
    the columns of ``schema``; the struct keeps carried columns apart from
    computed ones of the same name. ``function`` gets a column of texts and
    returns one array for each column of ``schema``.
    """
    frame = documents.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                             F.col(f"`{text}`").cast("string").alias("text"))
    fields = T.StructType.fromDDL(schema)
    names = ["row", *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *function(part.column(1))], names=names)

    return frame.mapInArrow(run, T.StructType([frame.schema["row"], *fields]))
