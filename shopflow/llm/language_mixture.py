"""Language identification that allows for texts in several languages.

A model of byte 4-grams per language gives each word of a text a likelihood under
every language.  Expectation-maximisation then estimates in which proportions the
languages make up the text.  A language joins the set only if it raises the
log-likelihood by more than a penalty that grows with the text's length, so texts
in one language keep one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import BYTE_CLASS, LETTER, LOWER, Piece, add_text_columns, padded, pieces

BUCKETS = 1 << 16
NGRAM = 4
UNDETERMINED = "und"
# A word's likelihood under one language is at least this share of its best one, so no single name decides a text.
FLOOR = 1e-4
EM_STEPS = 25


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every n-gram bucket in each language."""

    languages: list[str]
    log_probability: np.ndarray  # buckets x languages


def _grams(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes and the bucket of the 4-gram that starts at each of them but the last three."""
    data = LOWER[piece.data]
    wide = data.astype(np.uint32)
    gram = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return data, (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of every text with a language, and smooth them into probabilities.

    Counting runs over all rows; what reaches the driver is at most one count for
    each language and bucket.  Rows with a null text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column("text")):
                data, bucket = _grams(piece)
                owner = np.repeat(code[piece.docs], np.diff(piece.starts, append=len(data)))[: len(bucket)]
                # n-grams that begin with two spaces may reach into the next row
                used = (data[:-3] != 0x20) | (data[1:-2] != 0x20)
                both = owner[used].astype(np.int64) * BUCKETS + bucket[used]
                found = np.bincount(both, minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
                for name, row in zip(names, found):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(row[at])],
                                             names=["lang", "bucket", "n"])

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = (
        known.select(padded(F.col(text)).alias("text"), F.col(lang).alias("lang"))
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), smoothing)
    for column, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        table[own["bucket"].to_numpy(), column] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def word_likelihoods(piece: Piece, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Relative likelihood of each word of a piece in every language, and each word's row.

    Every byte lies in four n-grams, so their log-likelihoods count a quarter each.
    """
    data, bucket = _grams(piece)
    letters = np.diff((BYTE_CLASS[data] == LETTER).astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(letters == 1), np.flatnonzero(letters == -1)
    first = np.clip(start - 1, 0, len(bucket))
    last = np.clip(np.maximum(start, end - 2), 0, len(bucket))
    score = np.empty((len(start), len(model.languages)))
    for column in range(len(model.languages)):
        sums = np.zeros(len(bucket) + 1)
        np.cumsum(model.log_probability[:, column][bucket], out=sums[1:])
        score[:, column] = (sums[last] - sums[first]) / NGRAM
    score -= score.max(axis=1, keepdims=True, initial=-np.inf)
    doc = piece.docs[np.searchsorted(piece.starts, start, side="right") - 1]
    return np.maximum(np.exp(score), FLOOR), doc


def fit_mixtures(like: np.ndarray, doc: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each text from the likelihoods of its words.

    ``doc`` names each word's text, in ascending order.  Returns the distinct texts
    and a row of proportions for each.  Starting from the best single language, the
    most promising one is added while it gains more than ``penalty * log(words)``.
    The log-likelihood is concave in the proportions, so a language's slope at the
    current fit bounds what it can gain, and most texts stop without a second fit.
    """
    docs, first, count = np.unique(doc, return_index=True, return_counts=True)
    single = np.add.reduceat(np.log(like), first, axis=0)
    share = np.zeros(single.shape)
    share[np.arange(len(docs)), single.argmax(axis=1)] = 1.0
    value = single.max(axis=1)
    hurdle = penalty * np.log(count + 1.0)
    at = np.arange(len(docs))  # texts that may still gain a language
    while len(at):
        first = np.concatenate([[0], np.cumsum(count[at])[:-1]])
        owner = np.repeat(np.arange(len(at)), count[at])
        now = share[at]
        mixed = np.einsum("ul,ul->u", like, now[owner])
        slope = np.add.reduceat(like / mixed[:, None], first, axis=0) - count[at][:, None]
        slope[now > 0] = -np.inf
        more = slope.max(axis=1) > hurdle[at]
        like, owner = like[more[owner]], owner[more[owner]]
        at, now, slope = at[more], now[more], slope[more]
        if not len(at):
            break
        first = np.concatenate([[0], np.cumsum(count[at])[:-1]])
        owner = np.repeat(np.arange(len(at)), count[at])
        now = now * 0.8
        now[np.arange(len(at)), slope.argmax(axis=1)] = 0.2
        for _ in range(EM_STEPS):
            part = like * now[owner]
            part /= part.sum(axis=1, keepdims=True)
            now = np.add.reduceat(part, first, axis=0) / count[at][:, None]
        reached = np.add.reduceat(np.log(np.einsum("ul,ul->u", like, now[owner])), first)
        better = reached - value[at] > hurdle[at]
        share[at[better]], value[at[better]] = now[better], reached[better]
        like = like[better[owner]]
        at = at[better]
    return docs, share


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 1.0,
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to the documents.

    ``lang_pred`` is the language with the largest share and ``score`` that share;
    ``lang_shares`` lists every language of the text as ``code:share``, largest first.
    A text that is null or has no letter is ``und`` with score 0, as is every text if
    the model knows no language.  Columns of those names are replaced; equal texts get
    equal results.  ``keep`` names the other columns to return (default: all).
    """

    def predict(texts: pa.Array) -> list:
        names, scores, shares = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [""] * len(texts)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for piece in pieces(texts) if model.languages else ():
            held.append(word_likelihoods(piece, model))
            if piece.unfinished:
                continue
            like, doc = (np.concatenate(part) for part in zip(*held))
            held = []
            if not len(doc):
                continue
            for row, mix in zip(*fit_mixtures(like, doc, penalty)):
                order = [i for i in np.argsort(-mix, kind="stable") if mix[i] >= 0.005]
                names[row], scores[row] = model.languages[order[0]], min(1.0, mix[order[0]])
                shares[row] = ",".join(f"{model.languages[i]}:{mix[i]:.2f}" for i in order)
        return [names, scores, shares]

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    ready = F.when(letters, padded(F.col(text))).otherwise(F.lit("   "))
    return add_text_columns(docs, ready, "lang_pred string, score double, lang_shares string", predict, keep)
