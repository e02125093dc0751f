"""Labelled samples and probability calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier learns from at most; chosen by a hash of the id, whatever the table's order.
SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` documents with their 0/1 ``label`` (as ``y``), whole texts."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("y")).dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(values, -40, 40)))


def log_loss(probability: np.ndarray, y: np.ndarray) -> float:
    probability = np.clip(probability, 1e-7, 1 - 1e-7)
    return float(-(y * np.log(probability) + (1 - y) * np.log(1 - probability)).mean())


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature that makes ``sigmoid(logits / temperature)`` fit held-back labels best."""
    if not len(y):
        return 1.0
    choices = np.geomspace(0.25, 8, 41)
    return float(choices[np.argmin([log_loss(sigmoid(logits / t), y) for t in choices])])


class Adam:
    """Adam steps over a list of parameter arrays, in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float = 0.01):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for p, g, m, v in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)
