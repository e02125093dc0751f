"""64-bit codes shared between numpy and Spark, and sets of them small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A filter takes 16 MB at most, however many codes it holds.
MOST_BITS = 27

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _add_long(value: np.ndarray, state: np.ndarray | np.uint64) -> np.ndarray:
    """XXH64 of one 64-bit value with ``state`` as the seed."""
    x = (state + _P5 + np.uint64(8)) ^ (_turn(value * _P2, 31) * _P1)
    x = _turn(x, 27) * _P1 + _P4
    x = (x ^ (x >> np.uint64(33))) * _P2
    x = (x ^ (x >> np.uint64(29))) * _P3
    return x ^ (x >> np.uint64(32))


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The code of two codes, as signed 64-bit integers: what ``xxhash64(a, b)`` gives in Spark."""
    with np.errstate(over="ignore"):
        first = _add_long(np.asarray(a).view(np.uint64), np.uint64(42))
        return _add_long(np.asarray(b).view(np.uint64), first).view(np.int64)


class CodeFilter:
    """A bit for each range of codes that holds a member: it never misses a member and lets few others through.

    Its size is bounded, so it can go to every task whatever the number of codes; with
    more than about a hundred million of them it lets more others through, which costs
    time but never loses a member.  Codes have to be evenly spread hashes.
    """

    def __init__(self, codes: DataFrame, code: str = "code"):
        count = codes.count()
        self.bits = min(MOST_BITS, max(6, (16 * count).bit_length()))
        place = F.shiftrightunsigned(code, 64 - self.bits)
        found = (
            codes.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({code}, {64 - self.bits}) & 63 as int))")).alias("bits"))
            .toPandas()
        )
        self.words = np.zeros(1 << (self.bits - 6), np.uint64)
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
        self.empty = not count

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = codes.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0
