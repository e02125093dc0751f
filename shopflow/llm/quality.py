"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector and adds up those of its
neighbours over the whole corpus, so words in similar company get similar vectors
without a co-occurrence matrix.  A document is the mean of its words' vectors, and the
mean product of neighbouring ones, which shows repetition.  A two-layer network turns
that into a probability, calibrated by a temperature on held-back labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import Piece, add_text_columns, padded, pieces, words
from shopflow.llm.labelled import Adam, fit_temperature, labelled_sample, sigmoid

BUCKETS = 1 << 12
WIDTH = 32
FEATURES = 2 * WIDTH + 1
ACCEPT = 0.7


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs in the random vector of each word bucket."""
    random = np.random.default_rng(11)
    place = np.stack([random.permutation(WIDTH)[:2] for _ in range(BUCKETS)])
    return place, random.choice([-1, 1], size=(BUCKETS, 2))


PLACE, SIGN = _index_vectors()


def _buckets(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    found = words(piece)
    return (found.hash >> np.uint64(52)).astype(np.int64), found.doc


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word buckets, from the neighbours of every word of every document.

    Tasks return whole-number sums, so the result does not depend on how rows are
    partitioned; the driver receives one number for each bucket and dimension.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS * WIDTH)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                bucket, doc = _buckets(piece)
                beside = doc[1:] == doc[:-1]
                left, right = bucket[:-1][beside], bucket[1:][beside]
                for word, other in ((left, right), (right, left)):
                    for k in range(2):
                        sums += np.bincount(word * WIDTH + PLACE[other, k], weights=SIGN[other, k], minlength=len(sums))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at].astype(np.int64))], names=["cell", "n"])

    counts = (
        docs.select(padded(F.col(text)).alias("t")).mapInArrow(count, "cell long, n long")
        .groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    )
    vectors = np.zeros(BUCKETS * WIDTH)
    vectors[counts["cell"].to_numpy(np.int64)] = counts["n"].to_numpy(np.float64)
    vectors = vectors.reshape(BUCKETS, WIDTH)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for k in range(2):  # a word's own vector keeps words in the same company apart
        vectors[np.arange(BUCKETS), PLACE[:, k]] += 0.5 * SIGN[:, k]
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Features of each text: mean word vector, mean product of neighbouring vectors, log of the word count."""
    sums, count = np.zeros((len(texts), 2 * WIDTH)), np.zeros(len(texts))
    for piece in pieces(texts):
        bucket, doc = _buckets(piece)
        if not len(doc):
            continue
        rows, first, number = np.unique(doc, return_index=True, return_counts=True)
        own = vectors[bucket]
        sums[rows, :WIDTH] += np.add.reduceat(own, first, axis=0)
        both = own[:-1] * own[1:] * (doc[1:] == doc[:-1])[:, None]
        sums[rows, WIDTH:] += np.add.reduceat(np.concatenate([both, np.zeros((1, WIDTH), np.float32)]), first, axis=0)
        count[rows] += number
    return np.column_stack([sums / np.maximum(count, 1)[:, None], np.log1p(count) / 10]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, network weights and temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(_forward(self.layers, (features - self.mean) / self.scale)[1] / self.temperature)


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3][0]


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, decay: float = 1e-4) -> list[np.ndarray]:
    """Train the two layers by mini-batch Adam; repeatable."""
    random = np.random.default_rng(3)
    layers = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    adam = Adam(layers, 0.005)
    for _ in range(epochs):
        order = random.permutation(len(x))
        for low in range(0, len(x), 256):
            part = order[low : low + 256]
            h, z = _forward(layers, x[part])
            error = (sigmoid(z) - y[part]) / len(part)
            back = np.outer(error, layers[2]) * (1 - h * h)
            adam.update([x[part].T @ back + decay * layers[0], back.sum(axis=0), h.T @ error + decay * layers[2], error.sum(keepdims=True)])
    return layers


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from ``labels`` (doc_id and a 0/1 ``label``) of documents in ``docs``.

    Word vectors come from all documents, the network from a bounded sample of labelled
    ones.  A fifth of the sample is held back for the temperature.  Without any label
    every document scores 0.5.
    """
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels, label)
    found = add_text_columns(sample, padded(F.col("text")), "x array<float>", lambda texts: [_rows(pool(texts, vectors))], ["doc_id", "y"])
    found = found.toPandas().sort_values("doc_id")
    if not len(found):
        zero = np.zeros(FEATURES)
        return QualityModel(vectors, zero, zero + 1, [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    x, y = np.stack(found["x"].to_numpy()).astype(np.float64), found["y"].to_numpy(np.float64)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    held = np.arange(len(x)) % 5 == 4
    layers = fit_network(x[~held], y[~held])
    return QualityModel(vectors, mean, scale, layers, fit_temperature(_forward(layers, x[held])[1], y[held]))


def _rows(table: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], pa.array(table.ravel()))


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is good, and ``predicted`` (1 if it is at least 0.7).

    Null texts count as empty, and empty texts are scored like any other.  Equal texts
    get equal scores.  ``keep`` names the other columns to return (default: all).
    """
    found = add_text_columns(docs.drop("predicted"), padded(F.col(text)), "score double",
                             lambda texts: [model.probability(pool(texts, model.vectors)).astype(np.float64)], keep)
    return found.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
