"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links within one task by at most one per node, to the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label, new)  # a joined group moves as a whole
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, any order, repeats allowed).

    ``component`` is the smallest node reachable.  Each pass points every neighbour at
    the smallest node around (first among larger neighbours, then among smaller ones),
    which shortens paths by half or more, so long chains take a logarithmic number of
    passes.  Every pass is written to the session's checkpoint folder; a lost executor
    costs a re-read.  Nodes without a link to another node are left out.
    """
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    before = _summary(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", "m"))
            .where("u <> v").distinct().checkpoint()
        )
        # a settled graph is a set of stars around their smallest nodes, and a pass leaves it as it is
        now = _summary(edges)
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now


def _summary(edges: DataFrame) -> tuple:
    """Number and hash sum of a set of links: equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
