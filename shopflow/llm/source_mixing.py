"""Mix the sources of a corpus in given proportions and deal the result into output shards.

Each source's documents are laid end to end in a random but repeatable order and cut
into blocks of equally many words.  A source gives as many of those blocks as its
target asks for, starting over when it runs out.  A splitting tree deals the blocks to
the output shards: each step halves the shards and draws, from the multivariate
hypergeometric distribution, how many blocks of every source go left.  So each shard is
a random sample of the whole mix, the blocks of all shards are disjoint, and quotas add
up exactly.  Inside a shard the documents are shuffled locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
CELL_ROWS = 500
MOST_CELLS = 1 << 16
# The block and shard tables are broadcast; blocks and shards grow beyond these numbers of them.
MOST_BLOCKS = 500_000
MOST_SHARDS = 2_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Share ``total`` by weight, no source above ``repeats`` times its size; what is cut off is shared out again."""
    result = np.zeros(len(sizes))
    open_ = sizes > 0
    left = min(total, repeats * sizes.sum())
    while open_.any():
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= repeats * sizes)
        if not full.any():
            result[open_] = share[open_]
            break
        result[full] = repeats * sizes[full]
        left -= result[full].sum()
        open_ &= ~full
    return result


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal block quotas (one per source) to shards: a shards x sources table of counts that adds up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)])


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 100_000,
    shard_words: int = 20_000_000,
    seed: int = 7,
) -> DataFrame:
    """Plan the mix: the documents with ``size``, ``source_size``, ``target``, ``copies`` and ``shards``.

    Sources in ascending order (null last) get ``weights`` in turn.  The mix has
    ``share`` times all words, and no source gives more than ``repeats`` times its own.
    ``copies`` says how often the mix takes a document and ``shards`` into which output
    shards, one for each copy.  A source's taken words differ from its target by at most
    half a document.  The random order depends on ``seed``, the id and the text only, so a
    rerun gives the same mix.  Documents without words are never taken.  Columns with one
    of the new names are replaced.  One row per source reaches the driver.
    """
    fresh = ["size", "source_size", "target", "copies", "shards"]
    docs = docs.drop(*fresh)
    cells = min(MOST_CELLS, docs.count() // CELL_ROWS + 1)
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.xxhash64(text))
    sized = docs.select("*", word_count(F.col(text)).alias("size"), place.alias("_place"),
                        F.pmod(place, F.lit(cells)).cast("int").alias("_cell"))
    sums = sized.groupBy(F.col(source).alias("_source"), "_cell").agg(F.sum("size").alias("_words")).checkpoint()
    found = sums.groupBy("_source").agg(F.sum("_words").alias("n")).collect()
    found.sort(key=lambda row: (row["_source"] is None, row["_source"]))
    sizes = np.array([row["n"] for row in found], np.float64)
    wanted = targets(sizes, np.resize(np.array(weights), len(found)), share * sizes.sum(), repeats)

    block_words = max(block_words, int(wanted.sum() / MOST_BLOCKS))
    quotas = np.ceil(wanted / block_words).astype(np.int64)
    count = min(MOST_SHARDS, max(1, round(wanted.sum() / shard_words)))
    dealt = split_quotas(quotas, count, np.random.default_rng(seed))
    ends = np.cumsum(dealt, axis=0)
    sources = docs.sparkSession.createDataFrame(
        [(row["_source"], int(row["n"]), float(goal)) for row, goal in zip(found, wanted)],
        T.StructType([T.StructField("_source", docs.schema[source].dataType), *T.StructType.fromDDL("source_size long, target double")]))
    runs = docs.sparkSession.createDataFrame(
        [(found[s]["_source"], shard, int(ends[shard, s] - dealt[shard, s]), int(ends[shard, s]) - 1)
         for shard in range(count) for s in range(len(found)) if dealt[shard, s]],
        T.StructType([T.StructField("_source", docs.schema[source].dataType), *T.StructType.fromDDL("_shard int, _first long, _last long")]))

    # where each cell, and in it each document, begins in its source's line of words
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    begins = sums.select("_source", "_cell", F.coalesce(before, F.lit(0)).alias("_begin"))
    inside = F.sum("size").over(
        Window.partitionBy(source, "_cell").orderBy("_place", doc_id).rowsBetween(Window.unboundedPreceding, -1))
    line = (
        sized.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(begins.withColumnRenamed("_cell", "_own"), F.col(source).eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_own")))
        .withColumn("_at", F.col("_begin") + F.col("_inside")).drop("_source", "_own", "_cell", "_begin", "_inside")
        .join(F.broadcast(sources), F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    )
    copies = F.when(F.col("size") > 0, F.ceil((F.col("target") - F.col("_at") - F.col("size") / 2) / F.col("source_size")))
    line = line.withColumn("copies", F.greatest(F.lit(0), F.coalesce(copies, F.lit(0))).cast("int"))
    blocks = runs.select("_source", "_shard", F.explode(F.sequence("_first", "_last")).alias("_block"))
    for copy in range(repeats):
        block = F.when(F.col("copies") > copy, F.floor((F.col("_at") + copy * F.col("source_size")) / block_words))
        line = line.join(
            F.broadcast(blocks), F.col(source).eqNullSafe(F.col("_source")) & (block == F.col("_block")), "left"
        ).withColumnRenamed("_shard", f"_shard{copy}").drop("_source", "_block")
    shards = F.slice(F.array(*[F.col(f"_shard{copy}") for copy in range(repeats)]), F.lit(1), F.col("copies"))
    return line.withColumn("shards", shards).select(*docs.columns, *fresh)


def deal(mixed: DataFrame, doc_id: str = "doc_id", seed: int = 7) -> DataFrame:
    """One row per copy of the planned mix, with ``shard``, each shard together and in random order.

    Write it with ``partitionBy("shard")`` to get one folder for each shard.
    """
    copies = mixed.select("*", F.posexplode("shards").alias("copy", "shard")).drop("shards", "copies")
    return (
        copies.withColumn("_order", F.xxhash64(F.lit(seed), F.col(doc_id), "copy"))
        .repartition("shard", F.pmod("_order", F.lit(16))).sortWithinPartitions("shard", "_order").drop("_order")
    )
