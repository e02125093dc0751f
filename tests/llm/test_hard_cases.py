"""Inputs that break simpler versions of the corpus operators.  All texts and identifiers are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import decontamination, personal_data, spot_signatures
from shopflow.llm.spans import SPANS, redact

DOCS = "doc_id long, text string"


def redact_one_by_one(text, spans):
    done, at = "", 0
    for kind, start, end in spans:
        if start >= at:
            done += text[at:start] + f"<{kind}>"
        at = max(at, end)
    return done + text[at:]


def test_redaction_equals_brute_force(spark):
    source = random.Random(3)
    rows = []
    for count in (0, 1, 3, 255, 256, 257, 700, 2000):
        text = "".join(source.choice("aé😀 \n") for _ in range(3 * count + source.randrange(3000)))
        starts = sorted(source.randrange(len(text) + 1) for _ in range(count))
        # some spans overlap, contain others or are very long
        spans = [(source.choice(["ip", "card"]), a, min(len(text), a + source.choice([0, 1, 2, 5, 5, 40 if count > 3 else 2000]))) for a in starts]
        rows.append((len(rows), text, spans))
    docs = spark.createDataFrame(rows, f"i int, text string, spans {SPANS}")
    found = dict(docs.select("i", redact(F.col("text"), F.col("spans"))).collect())
    assert found == {i: redact_one_by_one(text, spans) for i, text, spans in rows}


def test_contexts_are_whole_words(spark):
    long = ["x" * 70 + "first", "y" * 70 + "first"]
    docs = spark.createDataFrame([(i, f"before {word} number 12{i}") for i, word in enumerate(long)], DOCS)
    found = {row["context"] for row in personal_data.occurrences(docs).collect()}
    assert found == {f"{word} number" for word in long}


def leaks(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return [row["benchmark_items"] for row in decontamination.find_leaks(docs, bench, **options).orderBy("doc_id").collect()]


def test_short_benchmark_items(spark):
    items = ["What is the capital of France?", "yes", "what is the capital of France", "法国的首都是哪里", "", "?!"]
    texts = ["so: what is the capital of france ... paris", "what is the big capital of france", "oh yes it is", "Yes!", None, "",
             "请问法国的首都是哪里吗", "法国的城市在哪里"]
    assert leaks(spark, texts, items) == [["0", "2"], [], [], ["1"], [], [], ["3"], []]
    assert leaks(spark, texts, []) == [[]] * 8


def test_blocks_of_a_benchmark_find_the_same(spark):
    items = [" ".join(f"{letter}{other}" for other in "abcdefghijklmno") for letter in "abcdefghij"]
    texts = [f"one {items[2]} and {items[7]} two", items[2], items[2], "clean text", None]
    assert leaks(spark, texts, items, block_bytes=100) == leaks(spark, texts, items) == [["2", "7"], ["2"], ["2"], [], []]


def test_ranges_of_ids_stay_even(spark):
    ends = [-(2**63), 2**63 - 1, 10**15, None]
    docs = spark.range(4000).select(F.col("id").alias("doc_id")).union(spark.createDataFrame([(i,) for i in ends], "doc_id long"))
    ranges = spot_signatures.in_ranges(docs, "doc_id").cache()
    sizes = [row["count"] for row in ranges.where("not _guest").groupBy("_group").count().collect()]
    assert sum(sizes) == 4004 and len(sizes) == 16 and max(sizes) < 400
    beside = spot_signatures.with_next_document(ranges, "doc_id", ["doc_id"]).where("doc_id is not null")
    known = sorted(i for i in [*range(4000), *ends] if i is not None)
    assert dict(beside.select("doc_id", "next_doc_id").collect()) == dict(zip(known, known[1:] + known[:1]))


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue", "grey")}
    rows = [(1, texts["red"]), (1, texts["green"]), (1, texts["red"]), (2, texts["red"]), (None, texts["blue"]), (None, texts["blue"]),
            (None, texts["grey"]), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("bits", F.lit("own"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["text"] or "" for row in kept.collect()) == ["", *sorted(texts.values())]
