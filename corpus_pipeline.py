"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate, redact and mix.

Every stage takes (spark, docs, root) and returns what it keeps of ``docs``.  All stages
but the last return the columns of ``docs``; the last returns the mix, a row for each copy
of a document, with its output shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import fresh_dir
from shopflow.llm import decontamination, personal_data, quality, simhash_trie, source_mixing
from shopflow.llm.queries import table
from shopflow.llm.spans import redact


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Without labels all stay."""
    labels = table(spark, root, "labels").where(F.col("quality").isin(0, 1))
    if labels.isEmpty():
        return docs
    return quality.score(docs, quality.train(docs, labels)).where("predicted = 1").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest hash of id and text.

    Ids may be missing or stand for several texts: every text is judged by itself.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash_trie.near_duplicates(keyed, doc_id="_row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    # dropping repeated rows needs no further shuffle after the join on their hash
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = decontamination.find_leaks(docs, table(spark, root, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``<email>``, and count the characters anew."""
    found = personal_data.find_personal_data(docs).withColumn("text", redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources by weight and deal the copies into shuffled shards."""
    return source_mixing.deal(source_mixing.mix(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a warehouse root.

    Every stage's result is written to the shared checkpoint folder and read again, so a
    lost executor never costs an earlier stage.
    """
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
