"""Ranking: numbered rows within groups, global ranks and top-k.

Grouped top-k filters ``row_number`` by a literal bound, which Spark turns
into a partial top-k on every map task before the shuffle, so a hot group
never ships more than k rows per task.  A global rank over a table of unknown
size is computed with range partitioning instead of a window over one
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None = None, rank_col: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` in ``order``; keep the first ``n``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(n))
    return ranked


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans a distributed take-ordered: each task keeps its
    own top ``n`` and only those reach the final merge, so the closing window
    numbers at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row 1..N in ``order``, which must be a strict total order.

    Rows are range-partitioned on ``order`` and sorted within each partition;
    a row's rank is its position in its partition plus the row count of all
    earlier partitions.  Only one count per partition goes through the small
    offsets table, so no task ever holds more than its own range.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    ).checkpoint()  # ranks and counts must see the same range boundaries, which are sampled anew by every run
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: bounded by the partition count.
    offsets = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset")
    )
    position = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (position + F.col("_offset") + 1).cast("int").alias(rank_col)
    )
