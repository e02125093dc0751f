"""Vectorised reading of text columns inside Arrow batches.

Spark hands a task its rows as Arrow record batches.  The helpers here view a
text column as one array of UTF-8 bytes and find and hash its words with numpy,
so no Python object is made per word.  Work runs in pieces of about a megabyte;
a text longer than a piece is cut between two words, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 1 << 20

SPACE, LETTER, DIGIT, MARK = 0, 1, 2, 3


def _byte_classes() -> np.ndarray:
    """Class of each byte: spaces and controls, letters and all non-ASCII bytes, digits, and each mark by itself."""
    classes = np.arange(256, dtype=np.int16) + MARK
    classes[:0x21] = SPACE
    classes[0x7F] = SPACE
    for first, last in (("A", "Z"), ("a", "z"), ("_", "_")):
        classes[ord(first) : ord(last) + 1] = LETTER
    classes[0x80:] = LETTER
    classes[ord("0") : ord("9") + 1] = DIGIT
    return classes


BYTE_CLASS = _byte_classes()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


@dataclass
class Piece:
    """Bytes of consecutive texts; ``docs`` and ``starts`` say which row each part belongs to and where it begins."""

    data: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    unfinished: bool  # the last text goes on in the next piece


def padded(text: Column) -> Column:
    """``text`` (null: empty) between spaces, so that neither words nor n-grams of up to four bytes run across rows."""
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit("  "))


def pieces(
    texts: pa.Array, size: int = PIECE_BYTES, cut: Callable[[np.ndarray, int, int, int], int] | None = None
) -> Iterator[Piece]:
    """The bytes of a text column without nulls, in order, in pieces of about ``size`` bytes at most.

    ``cut`` chooses where to cut a longer text (default: at a single space between two words).
    """
    cut = cut or _word_gap
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].tolist()
    data = np.frombuffer(data, np.uint8)
    begin, starts, docs = offsets[0], [], []
    for doc, (low, high) in enumerate(zip(offsets, offsets[1:])):
        while low < high:
            end = high if high - low <= size else cut(data, low, low + size, high)
            if starts and end - begin > size:
                yield Piece(data[begin:low], np.array(starts) - begin, np.array(docs), docs[-1] == doc)
                begin, starts, docs = low, [], []
            starts.append(low)
            docs.append(doc)
            low = end
    if starts:
        yield Piece(data[begin : offsets[-1]], np.array(starts) - begin, np.array(docs), False)


def _word_gap(data: np.ndarray, low: int, high: int, end: int) -> int:
    """Where to cut a text: at the last single space between two words before ``high``, else the first one after it.

    Gaps beside a colon or an equals sign do not count, so that a name stays with its value.
    """
    solid = lambda part: (part > 0x20) & (part != ord(":")) & (part != ord("="))
    for first, last, pick in ((low, high, -1), (high, end, 0)):
        part = data[first:last]
        gaps = np.flatnonzero((part[1:-1] <= 0x20) & solid(part[:-2]) & solid(part[2:]))
        if len(gaps):
            return first + 1 + int(gaps[pick])
    return end


@dataclass
class Words:
    """Runs of letters, of digits and of one repeated mark: byte ranges, rows and 64-bit hashes."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    _sums: np.ndarray
    _places: np.ndarray

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of each word (all of a shorter one)."""
        return _finish((self._sums[np.minimum(self.start + length, self.end)] - self._sums[self.start]) * self._places)


def cut_at(classes: np.ndarray) -> Callable[[np.ndarray, int, int, int], int]:
    """A rule for ``pieces``: cut a text at the last byte of class ``SPACE`` before the limit, else at the first one after it."""

    def cut(data: np.ndarray, low: int, high: int, end: int) -> int:
        for first, last, pick in ((low + 1, high, -1), (high, end, 0)):
            gaps = np.flatnonzero(classes[data[first:last]] == SPACE)
            if len(gaps):
                return first + int(gaps[pick])
        return end

    return cut


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where the three bytes of each Thai, Lao, Japanese or Chinese character begin."""
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    second = data[np.minimum(lead + 1, len(data) - 1)]
    return lead[(data[lead] >= 0xE3) | (data[lead] == 0xE0) & (second >= 0xB8) & (second <= 0xBB)]


def words(piece: Piece, lower: bool = False, classes: np.ndarray = BYTE_CLASS, split_unspaced: bool = False) -> Words:
    """Find and hash the words of a piece: runs of bytes of one class other than ``SPACE``.

    ``lower`` folds A-Z.  ``split_unspaced`` makes a word of every character of a script without spaces.
    """
    data = LOWER[piece.data] if lower else piece.data
    kind = classes[data]
    edges = np.flatnonzero(np.diff(kind, prepend=-1, append=-1))
    alone = _unspaced(data) if split_unspaced else edges[:0]
    if len(alone):
        edges = np.unique(np.concatenate([edges, alone, alone + 3]))
    start, end = edges[:-1], edges[1:]
    kept = kind[start] != SPACE
    start, end = start[kept], end[kept]
    # sum(byte * base^-position) over a word, times base^start: the same for a word wherever it stands
    powers = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[1][: len(data)], out=sums[1:])
    places = powers[0][start]
    doc = piece.docs[np.searchsorted(piece.starts, start, side="right") - 1]
    return Words(start, end, doc, _finish((sums[end] - sums[start]) * places), sums, places)


_POWERS: list[np.ndarray] = []


def _powers(count: int) -> list[np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < count:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        size = max(count, PIECE_BYTES + 1001)
        _POWERS[:] = [
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
            for base in (_BASE, inverse)
        ]
    return _POWERS


def _finish(raw: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    raw = (raw ^ (raw >> np.uint64(32))) * _MIX
    return raw ^ (raw >> np.uint64(29))


def texts_at(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges of UTF-8 ``data`` as strings."""
    size = end - start
    offsets = np.zeros(len(size) + 1, np.int32)
    np.cumsum(size, out=offsets[1:])
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(taken)))


def add_text_columns(
    docs: DataFrame, text: Column, added: str, compute: Callable[[pa.Array], list], keep: list[str] | None = None
) -> DataFrame:
    """Add columns that ``compute`` derives from a whole text column, batch by batch.

    ``added`` declares the new columns in order ("name type, ..."); columns that have
    such a name are replaced.  ``compute`` gets the values of ``text`` and returns one
    sequence for each new column.  ``keep`` lists the columns to return beside them
    (default: all), so that a text which is only read does not travel back to Spark.
    """
    fresh = T.StructType.fromDDL(added)
    names = [name for name in (docs.columns if keep is None else keep) if name not in fresh.names]
    ready = docs.select(*[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(names)], text.alias("t"))
    schema = T.StructType([*ready.schema.fields[:-1], *fresh.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[x if isinstance(x, pa.Array) else pa.array(x) for x in made]], names=schema.names)

    return ready.mapInArrow(run, schema).select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)], *fresh.names)
