"""Find passwords, keys and tokens in documents.

Plain patterns find values assigned to telling names, access-key ids and long
hexadecimal strings.  Secrets of no known form are found by what they are made of: a
Markov model of characters is trained on random strings and another on the ordinary
words and identifiers of the corpus.  A string is reported when the first explains it so
much better that it outweighs how rare secrets are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import add_text_columns, pieces
from shopflow.llm.spans import SPANS

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX_LENGTH = 24
RANDOM_LENGTH = 16

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
OUTSIDE = len(ALPHABET)  # code of every other byte
SIZE = OUTSIDE + 1
CODE = np.full(256, OUTSIDE)
CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(OUTSIDE)
IS_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))


def _runs(inside: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of ``length`` or more marked bytes."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    long = end - start >= length
    return start[long], end[long]


def _steps(data: np.ndarray) -> np.ndarray:
    """Number of the transition into each byte from the one before it."""
    code = CODE[data]
    return np.concatenate([[OUTSIDE], code[:-1]]) * SIZE + code


def find_spans(data: np.ndarray, model: np.ndarray, hurdle: float) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret among bytes of text, in order."""
    text = data.tobytes()
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    base += [(int(start), 2, int(end)) for start, end in zip(*_runs(IS_HEX[data], HEX_LENGTH))]
    start, end = _runs(CODE[data] != OUTSIDE, RANDOM_LENGTH)
    ratio = np.concatenate([[0.0], np.cumsum(model[_steps(data)])])
    likely = ratio[end] - ratio[start] > hurdle
    base.sort()
    return sorted(base + [(a, 3, b) for a, b in _apart(start[likely].tolist(), end[likely].tolist(), base)])


def _apart(starts: list[int], ends: list[int], base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The spans that touch no base span; all are in order of their start."""
    kept, at, reach = [], 0, 0
    for start, end in zip(starts, ends):
        while at < len(base) and base[at][0] < end:
            reach = max(reach, base[at][2])
            at += 1
        if reach <= start:
            kept.append((start, end))
    return kept


def random_strings(count: int = 20_000, seed: int = 5) -> list[str]:
    """Labelled examples of secrets: random base-64, alphanumeric and hexadecimal strings of 16 to 64 characters."""
    random = np.random.default_rng(seed)
    kinds = (ALPHABET[:64], ALPHABET[:62], ALPHABET[:62], ALPHABET[26:62], "0123456789abcdef")
    return ["".join(random.choice(list(kinds[i % len(kinds)]), random.integers(16, 65))) for i in range(count)]


def train(docs: DataFrame, secrets: list[str] | None = None, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of every character transition: secret against ordinary.

    Ordinary examples are all words and identifiers of all documents but long hexadecimal
    strings.  ``secrets`` are examples of secrets (default: random strings).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(SIZE * SIZE, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                step = _steps(piece.data)
                sums += np.bincount(step, minlength=len(sums))
                for start, end in zip(*_runs(IS_HEX[piece.data], HEX_LENGTH)):
                    sums -= np.bincount(step[start:end], minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "n"])

    counts = (
        docs.select(_between_lines(F.col(text)).alias("t")).mapInArrow(count, "cell long, n long")
        .groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    )
    ordinary = np.zeros(SIZE * SIZE)
    ordinary[counts["cell"].to_numpy(np.int64)] = counts["n"].to_numpy(np.float64)
    examples = np.frombuffer("\n".join(secrets or random_strings()).encode(), np.uint8)
    tables = []
    for table in (np.bincount(_steps(examples), minlength=SIZE * SIZE), ordinary):
        table = table.reshape(SIZE, SIZE)[:, :OUTSIDE] + 0.5
        tables.append(np.log(table / table.sum(axis=1, keepdims=True)))
    return np.column_stack([tables[0] - tables[1], np.zeros(SIZE)]).ravel()


def _between_lines(text: Column) -> Column:
    """``text`` (null: empty) between line ends, which no secret contains."""
    return F.concat(F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("\n"))


def find_secrets(docs: DataFrame, model: np.ndarray, text: str = "text", prior: float = 1e-6, keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: (kind, start, end) of every secret, ordered by start, then kind.

    Kinds are ``assign``, ``access``, ``hex`` and, for strings that only the Markov models
    find, ``random``; those never touch a span of another kind.  ``prior`` is the
    expected share of secrets among long strings.  Null and empty texts have no span.
    ``keep`` names the other columns to return (default: all).
    """
    hurdle = -np.log(prior)

    def compute(texts: pa.Array) -> list:
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        before = np.zeros(len(texts), np.int64)  # characters of a long text in earlier pieces
        before -= 1  # the line end in front
        for piece in pieces(texts):
            # characters before every byte of the piece
            ahead = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80, dtype=np.int32)])
            for start, kind, end in find_spans(piece.data, model, hurdle):
                part = int(np.searchsorted(piece.starts, start, side="right")) - 1
                doc, low = piece.docs[part], piece.starts[part]
                first = before[doc] + ahead[start] - ahead[low]
                result[doc].append({"kind": KINDS[kind], "start": first, "end": first + end - start})
            if piece.unfinished:
                before[piece.docs[-1]] += ahead[-1] - ahead[piece.starts[-1]]
        return [pa.array(result, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return add_text_columns(docs, _between_lines(F.col(text)), f"spans {SPANS}", compute, keep)
