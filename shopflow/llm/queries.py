"""Each corpus operator applied to whole tables of a warehouse root.

A query reads ``<root>/documents.parquet`` or ``<root>/pages.parquet``, learns from
``labels`` where it needs labels, and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import configure
from shopflow.llm import (
    collocations, decontamination, divergence_rules, language_mixture, personal_data, quality, secret_scan, simhash_trie,
    source_divergence, source_mixing, spot_signatures, toxicity, url_filter,
)
from shopflow.llm.spans import count_kind, only_kinds, spans_text


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 2 of 4."""
    docs = table(spark, root, "documents").withColumn("held_out", F.coalesce(fold(4) == 2, F.lit(False)))
    model = language_mixture.train(docs.where(fold(4) != 2))
    return language_mixture.identify(docs, model, keep=["doc_id", "held_out"])


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest document linked to it by near fingerprints."""
    found = simhash_trie.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    mixed = source_mixing.mix(table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items that it shares a passage with (mostly none)."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 2 of 4."""
    docs = table(spark, root, "documents").withColumn("held_out", F.coalesce(fold(4) == 2, F.lit(False)))
    model = quality.train(docs, table(spark, root, "labels").where(fold(4) != 2))
    return quality.score(docs, model, keep=["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside fold 1 of 3."""
    docs = table(spark, root, "documents").withColumn("held_out", F.coalesce(fold(3) == 1, F.lit(False)))
    model = toxicity.train(docs, table(spark, root, "labels").where(fold(3) != 1))
    return toxicity.score(docs, model, keep=["doc_id", "held_out"])


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the plain kinds, a hash of their spans, and all spans as text."""
    counts = [count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds]
    base = F.sha2(spans_text(only_kinds(F.col("spans"), kinds)).cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind and their places."""
    docs = table(spark, root, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs), keep=["doc_id"])
    return _span_digest(found, secret_scan.BASE_KINDS)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and their places."""
    found = personal_data.find_personal_data(table(spark, root, "documents"), keep=["doc_id"])
    return _span_digest(found, personal_data.BASE_KINDS)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return spot_signatures.compare_with_edits(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return url_filter.judge(table(spark, root, "pages").select("page_id", "url")).drop("url")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(table(configure(spark), root, "documents"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of all sources lie apart, and which terms set each one off."""
    return source_divergence.divergence(table(spark, root, "documents"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are running text, with the counts behind the verdict."""
    docs = table(spark, root, "documents")
    found = divergence_rules.judge(docs, divergence_rules.train(docs), keep=["doc_id"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[name for name in found.columns if name not in first])
