"""Phrases whose words stand together more often than chance, mined by set-oriented joins.

The miner keeps relations of occurrences, sorted by place.  The relation of single words
is joined with itself on adjacent places of one piece of text, which gives the occurrences
of all pairs of words; grouping counts them, and a semi-join with the frequent ones leaves
the relation for the next length.  A phrase of k + 1 words is thus a pair of overlapping
phrases of k words, and both of those are frequent whenever it is.

Relations are written to the shared checkpoint folder, one row for each megabyte of text,
so every join stays within a row.  Neither texts nor occurrences are shuffled, only counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.arrow_text import LOWER, PIECE_BYTES, SPACE, Piece, Words, cut_at, pieces, texts_at, words
from shopflow.llm.hashed_sets import CodeFilter, pair_code
from shopflow.sinks.storage import LARGE_ROWS, store

UNDETERMINED = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"


def _classes() -> np.ndarray:
    """Class of each byte: ``SPACE`` for what ends a word, 1 for all others."""
    classes = np.ones(256, np.int16)
    classes[list(b" \t" + BREAKS)] = SPACE
    return classes


CLASSES = _classes()
IS_BREAK = np.isin(np.arange(256), list(BREAKS))

OCCURRENCES = "place array<int>, phrase array<long>"

PART_BITS = 12  # 4,096 parts can share the counting of codes
CODES_AT_ONCE = 1 << 21  # codes that a task counts before it hands them on


def _coded_words(piece: Piece, languages: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of a piece, and the code of each in the language of its text."""
    found = words(piece, lower=True, classes=CLASSES)
    return found, pair_code(languages[found.doc], found.hash.view(np.int64))


def count_words(docs: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(lang, word, code, n): occurrences of each word; the row without a word counts all words of its language.

    ``docs`` has ``lang``, its hash ``lang_code`` and a ``text`` that ends in a line break.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, languages = batch.column("lang"), batch.column("lang_code").to_numpy()
            for piece in pieces(batch.column("text"), piece_bytes, cut_at(CLASSES)):
                found, code = _coded_words(piece, languages)
                code, first, n = np.unique(code, return_index=True, return_counts=True)
                text = texts_at(LOWER[piece.data], found.start[first], found.end[first])
                yield pa.RecordBatch.from_arrays([names.take(pa.array(found.doc[first])), text, pa.array(code), pa.array(n)],
                                                 names=["lang", "word", "code", "n"])
                docs, n = np.unique(found.doc, return_counts=True)
                none = pa.nulls(len(docs), pa.string())
                yield pa.RecordBatch.from_arrays([names.take(pa.array(docs)), none, pa.array(np.zeros(len(docs), np.int64)), pa.array(n)],
                                                 names=["lang", "word", "code", "n"])

    counted = docs.select("lang", "lang_code", "text").mapInArrow(count, "lang string, word string, code long, n long")
    return counted.groupBy("lang", "word").agg(F.min("code").alias("code"), F.sum("n").alias("n"))


def word_occurrences(docs: DataFrame, frequent: CodeFilter, longest: int, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Relation of the frequent words of all texts, in rows of ``OCCURRENCES`` sorted by place.

    Places count words, and one more for each mark that ends a piece of text, so neighbours
    in one piece have adjacent places.  Where a long text goes on in another row, that row
    begins with the last words of the one before, at negative places.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang_code").to_numpy()
            place, phrase = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for piece in pieces(batch.column("text"), piece_bytes, cut_at(CLASSES)):
                found, code = _coded_words(piece, languages)
                marks = np.concatenate([[0], np.cumsum(IS_BREAK[piece.data])])
                kept = frequent.has(code)
                place = np.concatenate([place, (np.arange(len(code)) + marks[found.start])[kept]])
                phrase = np.concatenate([phrase, code[kept]])
                yield _row(place, phrase)
                end = len(code) + marks[-1]
                last = (place > end - longest) & piece.unfinished
                place, phrase = place[last] - end, phrase[last]

    return docs.select("lang_code", "text").mapInArrow(find, OCCURRENCES)


def _row(place: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
    ends = pa.array([0, len(place)], pa.int32())
    columns = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (place.astype(np.int32), phrase)]
    return pa.RecordBatch.from_arrays(columns, names=["place", "phrase"])


def _neighbours(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per row, the place of every occurrence with another one at the next place, and the phrases of both."""
    for places, phrases in zip(batch.column("place"), batch.column("phrase")):
        place, phrase = places.values.to_numpy(), phrases.values.to_numpy()
        at = np.flatnonzero(np.diff(place) == 1)
        yield place[at], phrase[at], phrase[at + 1]


def _own_neighbours(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per row, both phrases of every longer one and its code; what ends before place 0 was counted in the row before."""
    for place, a, b in _neighbours(batch):
        own = place + length >= 0
        a, b = a[own], b[own]
        yield a, b, pair_code(a, b)


def packed_codes(occurrences: DataFrame, length: int) -> DataFrame:
    """(part, code, n): how often each code of phrases a word longer than ``length`` occurs in a task, as arrays for each part.

    Codes keep their first 32 bits, all that ``CodeFilter`` looks at; the first ``PART_BITS`` of them give the part.
    """

    def pack(codes: list[np.ndarray]) -> pa.RecordBatch:
        code, n = np.unique(np.concatenate(codes), return_counts=True)
        part, first = np.unique(code >> (32 - PART_BITS), return_index=True)
        ends = pa.array(np.append(first, len(code)).astype(np.int32))
        columns = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (code, n.astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(part), *columns], names=["part", "code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, size = [], 0
        for batch in batches:
            for _, _, code in _own_neighbours(batch, length):
                codes.append((code >> 32).astype(np.int32))
                size += len(code)
                if size >= CODES_AT_ONCE:
                    yield pack(codes)
                    codes, size = [], 0
        if size:
            yield pack(codes)

    return occurrences.mapInArrow(count, "part int, code array<int>, n array<int>")


def likely_longer(occurrences: DataFrame, length: int, least: int) -> DataFrame:
    """Codes that phrases a word longer than ``length`` have ``least`` times: those of all frequent ones, seldom of others.

    Most phrases are rare, so counting short codes first moves far less than counting pairs of phrases.
    """
    packed = packed_codes(occurrences, length).repartition("part")
    counted = packed.select("part", F.inline(F.arrays_zip("code", "n"))).groupBy("part", "code").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select(F.shiftleft(F.col("code").cast("long"), 32).alias("code"))


def count_longer(occurrences: DataFrame, length: int, likely: CodeFilter) -> DataFrame:
    """(a, b, n): how often phrases of ``length`` words overlap to one that is a word longer, if its code is likely."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, code in _own_neighbours(batch, length):
                kept = np.flatnonzero(likely.has(code))
                _, first, n = np.unique(code[kept], return_index=True, return_counts=True)
                first = kept[first]
                yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(n)], names=["a", "b", "n"])

    return occurrences.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def longer_occurrences(occurrences: DataFrame, frequent: CodeFilter) -> DataFrame:
    """The relation of frequent phrases that are a word longer than those of ``occurrences``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, a, b in _neighbours(batch):
                code = pair_code(a, b)
                kept = frequent.has(code)
                yield _row(place[kept], code[kept])

    return occurrences.mapInArrow(join, OCCURRENCES)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text: str = "text", lang: str = "lang",
                     piece_bytes: int = PIECE_BYTES) -> tuple[DataFrame, DataFrame]:
    """All phrases of 2 to ``longest`` words that occur ``least`` times in their language, and each language's word count.

    A phrase has its words' text (``phrase``), occurrences (``n``), ``heads`` and ``tails``
    (occurrences of its first and last 1, 2, ... words), its ``code``, and the codes of the
    phrases without its last word (``a``) and without its first (``b``).
    """
    ready = docs.select(F.coalesce(lang, F.lit(UNDETERMINED)).alias("lang"), F.concat(F.coalesce(text, F.lit("")), F.lit("\n")).alias("text"))
    ready = ready.withColumn("lang_code", F.xxhash64("lang"))
    counted = store(count_words(ready, piece_bytes).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    none = F.array().cast("array<long>")
    level = counted.where("word IS NOT NULL").select(
        "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", none.alias("heads"), none.alias("tails"),
        "code", F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"))
    frequent = CodeFilter(level)
    occurrences = store(word_occurrences(ready, frequent, longest, piece_bytes), "occurrences", LARGE_ROWS)
    levels = []
    for length in range(1, longest):
        likely = CodeFilter(store(likely_longer(occurrences, length, least), "likely"))
        pairs = count_longer(occurrences, length, likely).where(F.col("n") >= least)
        first = level.select("lang", "phrase", F.col("n").alias("head"), "heads", F.col("code").alias("a"))
        second = level.select("last", F.col("n").alias("tail"), "tails", F.col("code").alias("b"))
        level = store(pairs.join(first, "a").join(second, "b").select(
            "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
            F.array_append("heads", F.col("head")).alias("heads"), F.array_append("tails", F.col("tail")).alias("tails"),
            F.xxhash64("a", "b").alias("code"), "a", "b"), f"phrases{length + 1}")
        levels.append(level)
        frequent = CodeFilter(level)
        if frequent.empty:
            break
        if length + 1 < longest:
            occurrences = store(longer_occurrences(occurrences, frequent), "occurrences", LARGE_ROWS)
    return reduce(DataFrame.union, levels), counted.where("word IS NULL").select("lang", F.col("n").alias("words"))


def _per_mille(top: Column, bottom: Column) -> Column:
    """``floor(1000 * top / bottom)`` of two decimals, exact though 1000 times ``top`` may not fit one."""
    whole, rest = F.call_function("div", top, bottom), top % bottom
    return whole * 1000 + F.call_function("div", rest * 1000, bottom)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text", lang: str = "lang",
                 piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The ``top`` phrases of every language by how much more often their parts stand together than chance.

    Words are what stands between spaces and tabs, with A-Z lower-cased, in pieces of text
    between punctuation marks and line breaks.  A phrase with ``a`` occurrences, cut into
    parts with ``l`` and ``r``, scores ``floor(1000 * a * n / (l * r))``, where ``n`` counts
    all words of its language; its weakest cut counts, at equal scores the first.  A phrase
    that only ever occurs inside one longer phrase gives way to it.  Returns (lang, rank,
    phrase, a, l, r, n, score).

    Null texts are empty, and texts without a language have ``und``.  Repeated rows count
    each time.  Other columns are not read; a table without words gives no phrases.
    Phrases are grouped by 64-bit codes: two of a million frequent ones share one with a
    probability of about 3 in 10^8.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, text, lang, piece_bytes)
    # a part occurs at least as often as the whole; if equally often, so does every phrase in between
    longer = phrases.where(F.size("heads") > 1).select("n", F.explode(F.array("a", "b")).alias("code")).distinct()
    kept = phrases.join(longer, ["code", "n"], "left_anti").join(sizes, "lang")
    wide = lambda x: x.cast("decimal(19,0)")

    def cut(k):
        l, r = F.element_at("heads", k), F.element_at("tails", F.size("tails") - k + 1)
        return F.struct(_per_mille(wide(F.col("n")) * wide(F.col("words")), wide(l) * wide(r)).alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    best = F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads")), cut))
    scored = kept.withColumn("best", best).select(
        "lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", F.col("words").alias("n"), "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
