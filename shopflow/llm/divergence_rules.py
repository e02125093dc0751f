"""Quality rules that compare a text with how its language is usually written.

Every language has two references, counted over all of its documents: the shares of
character classes, and those of its most common words.  A text whose own shares are far
from the nearest reference (by Jensen-Shannon distance) is no running text: lists,
markup, shouting, keyword stuffing or noise.  Distances of short texts mean little, so
each test has a least length.  Plain counts of words, symbols, repeated lines and repeated
phrases come with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.arrow_text import LETTER, PIECE_BYTES, SPACE, Piece, add_text_columns, cut_at, pieces, words
from shopflow.llm.hashed_sets import pair_code

COMMON_WORDS = 100
SYMBOLS = b"#*$%&|<>"

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SOLID = np.where(np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r")), SPACE, 1).astype(np.int16)
IN_LINE = np.where(np.arange(256) == ord("\n"), SPACE, 1).astype(np.int16)
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _character_classes() -> np.ndarray:
    """Class of each byte: 0 other marks and controls, 1 blanks, 2 line ends, 3 small and non-ASCII letters, 4 capitals, 5 digits, 6 sentence marks, 7 symbols."""
    classes = np.zeros(256, np.int64)
    for number, members in enumerate((b" \t", b"\n\r", bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-", SYMBOLS), 1):
        classes[list(members)] = number
    return classes


CHARACTER = _character_classes()
CHARACTER_CLASSES = 8
IN_WORD = np.where(np.isin(CHARACTER, (3, 4)), LETTER, SPACE).astype(np.int16)


@dataclass(frozen=True)
class References:
    """For each language, shares of character classes, and its common words (sorted by hash) with their shares; the last share is that of all other words."""

    characters: np.ndarray  # languages x classes
    common: list[np.ndarray]
    shares: list[np.ndarray]


def _character_counts(texts: pa.Array) -> np.ndarray:
    """Characters of each class (in bytes) in every text."""
    counts = np.zeros((len(texts), CHARACTER_CLASSES), np.int64)
    for piece in pieces(texts):
        kind = CHARACTER[piece.data]
        for number in range(CHARACTER_CLASSES):
            np.add.at(counts[:, number], piece.docs, np.add.reduceat(kind == number, piece.starts, dtype=np.int64))
    return counts


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", common: int = COMMON_WORDS) -> References:
    """References of every language, from all documents that have a text and a language.

    The reference share of a character class is the median over the documents, which odd
    texts do not move; common words are counted over all texts.  One row for each language
    and common word reaches the driver.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            for piece in pieces(batch.column("text")):
                doc, word = _letter_words(piece)
                _, first, n = np.unique(pair_code(code[doc], word), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(code[doc[first]])), pa.array(word[first]), pa.array(n)],
                                                 names=["lang", "word", "n"])

    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.concat(F.col(text), F.lit(" ")).alias("text"), F.col(lang).alias("lang"))
    shares = add_text_columns(known, F.col("text"), "share array<double>", lambda texts: [list(_shares(_character_counts(texts)))], ["lang"])
    middle = shares.groupBy("lang").agg(*[F.percentile_approx(F.col("share")[i], 0.5, 1000).alias(f"c{i}") for i in range(CHARACTER_CLASSES)])
    characters = _shares(middle.toPandas().sort_values("lang").iloc[:, 1:].to_numpy(np.float64))

    counted = known.mapInArrow(count_words, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    first = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= common)
    table = first.join(counted.groupBy("lang").agg(F.sum("n").alias("total")), "lang").toPandas().sort_values(["lang", "word"])
    words_, word_shares = [], []
    for _, own in table.groupby("lang"):
        share = (own["n"] / own["total"]).to_numpy()
        words_.append(own["word"].to_numpy())
        word_shares.append(np.append(share, max(0.0, 1 - share.sum())))
    return References(characters, words_, word_shares)


def _letter_words(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of letters, with A-Z lower-cased."""
    found = words(piece, lower=True, classes=IN_WORD)
    return found.doc, found.hash.view(np.int64)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of shares ``p`` to the shares ``q``."""
    middle = (p + q) / 2

    def gain(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0).sum(axis=1)

    return np.sqrt(np.clip((gain(p) + gain(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _repeated_words(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which words lie in a run of three that occurs again in their text."""
    covered = np.zeros(len(word), bool)
    at = np.flatnonzero(doc[:-2] == doc[2:])
    run = pair_code(pair_code(doc[at], word[at]), pair_code(word[at + 1], word[at + 2]))
    _, which, count = np.unique(run, return_inverse=True, return_counts=True)
    again = at[count[which] > 1]
    for step in range(3):
        covered[again + step] = True
    return covered


def _word_distances(references: References, doc: np.ndarray, word: np.ndarray, count: int) -> np.ndarray:
    """Distance of the common-word shares of ``count`` texts to the nearest reference."""
    nearest = np.ones(count)
    total = np.maximum(np.bincount(doc, minlength=count), 1)[:, None]
    for common, share in zip(references.common, references.shares):
        place = np.minimum(np.searchsorted(common, word), len(common) - 1)
        place = np.where(common[place] == word, place, len(common))
        own = np.bincount(doc * len(share) + place, minlength=count * len(share)).reshape(count, len(share))
        nearest = np.minimum(nearest, jensen_shannon(own / total, share))
    return nearest


def _measure(texts: pa.Array, references: References) -> list[np.ndarray]:
    """The columns ``MEASURES`` of texts that end in a line feed."""
    rows = len(texts)
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_letter_words = np.zeros((6, rows), np.int64)
    characters = _character_counts(texts)
    word_distance = np.ones(rows)
    held: list[tuple[np.ndarray, ...]] = []
    for piece in pieces(texts, PIECE_BYTES, cut_at(IN_LINE)):
        solid = SOLID[piece.data] == 1
        np.add.at(word_chars, piece.docs, np.add.reduceat(solid & FIRST_BYTE[piece.data], piece.starts, dtype=np.int64))
        lines = words(piece, classes=IN_LINE)
        before = np.concatenate([[0], np.cumsum(solid)])
        written = before[lines.end] > before[lines.start]
        found = words(piece, classes=SOLID)
        held.append((found.doc, found.hash.view(np.int64), lines.doc[written], lines.hash.view(np.int64)[written], *_letter_words(piece)))
        if piece.unfinished:
            continue
        doc, word, line_doc, line, letter_doc, letters = (np.concatenate(part) for part in zip(*held))
        held = []
        n_words += np.bincount(doc, minlength=rows)
        n_repeat_words += np.bincount(doc[_repeated_words(doc, word)], minlength=rows)
        first = np.unique(pair_code(line_doc, line), return_index=True)[1]
        n_dup_lines += np.bincount(line_doc, minlength=rows) - np.bincount(line_doc[first], minlength=rows)
        n_letter_words += np.bincount(letter_doc, minlength=rows)
        if len(letter_doc):
            low, high = letter_doc[0], letter_doc[-1] + 1
            word_distance[low:high] = _word_distances(references, letter_doc - low, letters, high - low)
    n_symbols = characters[:, -1]
    character_distance = np.min([np.ones(rows), *(jensen_shannon(_shares(characters), own) for own in references.characters)], axis=0)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_letter_words, character_distance, word_distance]


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_letter_words long, "
            "character_distance double, word_distance double")


def measure(docs: DataFrame, references: References, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts and distances of every text; see ``judge``."""
    ready = F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n"))
    return add_text_columns(docs, ready, MEASURES, lambda texts: _measure(texts, references), keep)


def judge(docs: DataFrame, references: References, text: str = "text", least_words: int = 50, most_repeated: float = 0.5,
          character_limit: float = 0.18, least_characters: int = 200, word_limit: float = 0.43, least_letter_words: int = 100,
          keep: list[str] | None = None) -> DataFrame:
    """Add the measures of every text, ``base_failed`` and ``kept``.

    - ``n_words``, ``word_chars``: words between white space, and the characters in them;
    - ``n_symbols``: characters among ``#*$%&|<>``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in runs of three that occur twice or more in the text;
    - ``n_letter_words``, ``character_distance``, ``word_distance``: runs of letters, and the
      distances from the nearest reference (1 without a reference).

    A text fails the base rules with fewer than ``least_words`` words or more than a share
    ``most_repeated`` of repeated ones.  It is ``kept`` if it passes them and neither
    distance is above its limit; the character test needs ``least_characters`` characters
    in words, the word test ``least_letter_words`` runs of letters.  Without references
    (no document has a text and a language) the base rules decide alone.

    A null text is an empty one and fails.  Equal texts get equal results.  Columns with
    the new names are replaced; ``keep`` names the others to return (default: all).  Memory
    grows with the longest line and by some 50 bytes for each word of the longest text.
    """
    measured = measure(docs, references, text, keep)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    odd = ((F.col("word_chars") >= least_characters) & (F.col("character_distance") > character_limit)) | (
        (F.col("n_letter_words") >= least_letter_words) & (F.col("word_distance") > word_limit))
    kept = ~failed if not references.common else ~failed & ~odd
    return measured.withColumns({"base_failed": failed, "kept": kept})
