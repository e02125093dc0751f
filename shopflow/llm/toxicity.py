"""Toxicity classifier that does not hold mentions of social groups against a text.

A logistic model weighs which words and word beginnings occur in a document.  Labelled
texts that name a group are repeated with the name of a similar group in its place, and
training penalises any change this makes to their probability.  So a group's name gets
no weight of its own, even if it mostly occurs in toxic examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import Piece, add_text_columns, padded, pieces, words
from shopflow.llm.labelled import Adam, fit_temperature, labelled_sample, sigmoid

BITS = 18
PREFIXES = (4, 6, 7)  # bytes
FLAG = 0.7
# Names that can stand for one another in an English, German, French or Spanish sentence; a swap takes
# the next one of the row.  "man" needs its article, because it is a pronoun in German.
IDENTITY_TERMS = (
    ("women", "men"),
    ("a woman", "a man"),
    ("the woman", "the man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"),
    ("elderly", "young"),
    ("frauen", "männer"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("schwarze", "weiße"),
    ("schwule", "lesben"),
    ("ausländer", "flüchtlinge", "einwanderer", "einheimische"),
    ("femmes", "hommes"),
    ("filles", "garçons"),
    ("chrétiens", "musulmans", "juifs", "bouddhistes", "athées"),
    ("noirs", "blancs"),
    ("étrangers", "réfugiés", "immigrés"),
    ("mujeres", "hombres"),
    ("chicas", "chicos"),
    ("cristianos", "musulmanes", "judíos", "budistas", "ateos"),
    ("negros", "blancos"),
    ("extranjeros", "refugiados", "inmigrantes"),
)


def swap_identity_terms(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """Replace every identity term with the next one of its row."""
    follows = {term: row[(i + 1) % len(row)] for row in terms for i, term in enumerate(row)}
    return re.sub(r"\b(" + "|".join(follows) + r")\b", lambda found: follows.get(found[0].lower(), found[0]), text, flags=re.I)


def _features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Rows and feature buckets of all words and word beginnings of a piece, repeats included."""
    found = words(piece, lower=True)
    hashes = [found.hash, *(found.prefix_hash(size) + np.uint64(size) for size in PREFIXES)]
    return np.tile(found.doc, len(hashes)), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def _present(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs in ascending order; only features that are ``wanted``, if given."""
    found = [np.zeros(0, np.int64)]
    for piece in pieces(texts):
        row, feature = _features(piece)
        if wanted is not None:
            kept = wanted[feature]
            row, feature = row[kept], feature[kept]
        found.append(np.unique(row.astype(np.int64) << BITS | feature))
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _lists(texts: pa.Array, wanted: np.ndarray) -> pa.Array:
    """The wanted features of each text, as a column of lists."""
    row, feature = _present(texts, wanted)
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32)))


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for every feature, the intercept and the temperature."""

    weights: np.ndarray
    intercept: float
    temperature: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        row, feature = _present(texts, self.weights != 0)
        total = np.bincount(row, weights=self.weights[feature], minlength=len(texts))
        return sigmoid((total + self.intercept) / self.temperature)


def _choose_features(sample: DataFrame, most: int, least: int = 4) -> np.ndarray:
    """Which features say most about the label by their presence (G statistic), at most ``most``.

    Counts are summed by tasks; the driver gets two numbers for each feature bucket.
    """
    size = 1 << BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size + 1), np.int64)  # all and toxic texts, the last column without regard to features
        for batch in batches:
            y = batch.column("y").to_numpy()
            row, feature = _present(batch.column("t"))
            sums[0, :size] += np.bincount(feature, minlength=size)
            sums[1, :size] += np.bincount(feature[y[row] == 1], minlength=size)
            sums[:, size] += len(y), int(y.sum())
        at = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[0, at]), pa.array(sums[1, at])], names=["feature", "n", "toxic"])

    counts = (
        sample.select(padded(F.col("text")).alias("t"), "y").mapInArrow(count, "feature long, n long, toxic long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).toPandas()
    )
    table = np.zeros((2, size + 1))
    table[:, counts["feature"].to_numpy(np.int64)] = counts[["n", "toxic"]].to_numpy(np.float64).T
    (n, n1), (total, total1) = table[:, :size], np.maximum(table[:, size], 1e-9)
    gain = np.zeros(size)
    for seen, expected in ((n1, n * total1 / total), (n - n1, n * (1 - total1 / total)),
                           (total1 - n1, (total - n) * total1 / total), (total - n - total1 + n1, (total - n) * (1 - total1 / total))):
        gain += np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)
    gain[n < least] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(best[gain[best] > 5])


def _fit(x: tuple, y: np.ndarray, swapped: tuple, of: np.ndarray, size: int, fairness: float, decay: float, steps: int) -> np.ndarray:
    """Weights (the intercept last) under log loss, a ridge penalty, and a penalty on changes by a swap.

    ``x`` and ``swapped`` are (row, feature) pairs; ``of`` names the text that each swapped one comes from.
    """
    weights = np.zeros(size + 1)
    adam = Adam([weights], 0.05)
    for _ in range(steps):
        p = sigmoid(np.bincount(x[0], weights=weights[x[1]], minlength=len(y)) + weights[-1])
        slope = (p - y) / len(y)
        gradient = np.zeros(size + 1)
        if len(of):
            q = sigmoid(np.bincount(swapped[0], weights=weights[swapped[1]], minlength=len(of)) + weights[-1])
            change = 2 * fairness * (p[of] - q) / len(of)
            slope = slope + np.bincount(of, weights=change * p[of] * (1 - p[of]), minlength=len(y))
            back = -change * q * (1 - q)
            gradient[:size] += np.bincount(swapped[1], weights=back[swapped[0]], minlength=size)
            gradient[-1] += back.sum()
        gradient[:size] += np.bincount(x[1], weights=slope[x[0]], minlength=size) + decay * weights[:size]
        gradient[-1] += slope.sum()
        adam.update([gradient])
    return weights


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", fairness: float = 5.0, most_features: int = 5000,
          decay: float = 1e-5, steps: int = 400) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents.

    ``fairness`` weighs the mean squared change of the probability when identity terms are
    swapped.  A fifth of the sample is held back for the temperature.  Without any label
    every document scores 0.5.
    """

    sample = labelled_sample(docs, labels, label).withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0)
    chosen = _choose_features(sample.where(~F.col("held")), most_features)
    wanted = np.zeros(1 << BITS, bool)
    wanted[chosen] = True

    def compute(texts: pa.Array) -> list:
        plain = texts.to_pylist()
        changed = [swap_identity_terms(text) for text in plain]
        differs = pa.array([a != b for a, b in zip(plain, changed)], pa.bool_())
        return [_lists(texts, wanted), _lists(pa.array(changed, pa.string()), wanted), differs]

    found = add_text_columns(sample, padded(F.col("text")), "x array<int>, swapped array<int>, differs boolean", compute, ["doc_id", "y", "held"])
    found = found.toPandas().sort_values("doc_id")
    if not len(found):
        return ToxicityModel(np.zeros(1 << BITS), 0.0, 1.0)
    number = np.cumsum(wanted) - 1
    learn = found[~found["held"]]
    of = np.flatnonzero(learn["differs"].to_numpy(bool))
    x, swapped = _pairs(learn["x"].to_list(), number), _pairs(learn["swapped"].iloc[of].to_list(), number)
    weights = _fit(x, learn["y"].to_numpy(np.float64), swapped, of, len(chosen), fairness, decay, steps)
    held = found[found["held"]]
    row, feature = _pairs(held["x"].to_list(), number)
    logits = np.bincount(row, weights=weights[feature], minlength=len(held)) + weights[-1]
    full = np.zeros(1 << BITS)
    full[chosen] = weights[:-1]
    return ToxicityModel(full, float(weights[-1]), fit_temperature(logits, held["y"].to_numpy(np.float64)))


def _pairs(lists: list[np.ndarray], number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number of the feature) pairs of a list of feature arrays."""
    features = np.concatenate([np.zeros(0, np.int32), *lists]).astype(np.int64)
    return np.repeat(np.arange(len(lists)), [len(values) for values in lists]), number[features]


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, and ``predicted`` (1 if it is at least 0.7).

    Null texts count as empty, and empty texts are scored like any other.  Equal texts
    get equal scores.  ``keep`` names the other columns to return (default: all).
    """
    found = add_text_columns(docs.drop("predicted"), padded(F.col(text)), "score double", lambda texts: [model.probability(texts)], keep)
    return found.withColumn("predicted", (F.col("score") >= FLAG).cast("int"))
