"""Rules by distribution, against brute-force counts and made-up texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shopflow.llm import divergence_rules
from shopflow.llm.arrow_text import PIECE_BYTES

DOCS = "doc_id long, text string, lang string"
SPACES = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(SPACES, text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + step for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(SPACES, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def prose(source, count):
    """Made-up running text: common words between rarer ones, in sentences."""
    small = ["the", "of", "and", "to", "in", "is", "that", "for"]
    words = [source.choice(small) if source.random() < 0.4 else "".join(source.choice("abcdefghilmnoprstu") for _ in range(7)) for _ in range(count)]
    return " ".join(word + ("." if i % 12 == 11 else "") for i, word in enumerate(words))


def odd_rows():
    source = random.Random(2)
    parts = ["a", "b", "É", "日本", "x\x01y", "#", "$5", "|", "  ", "\n", "\n", "\r\n", "\t", "\x0b", "A b", "a b c\n", " "]
    rows = [(i, "".join(source.choice(parts) + source.choice(["", " "]) for _ in range(source.randrange(120))), "en") for i in range(200)]
    long = "\n".join(prose(source, 9) for _ in range(25_000))
    assert len(long) > PIECE_BYTES
    return rows + [(1, None, None), (2, "", "en"), (3, "\n \n \n", ""), (4, "same\nsame\nsame", "en"), (4, "same\nsame\nsame", "en"),
                   (None, long + "\n" + long[:400_000], "en"), (5, long.replace("\n", " "), None)]


def test_counts_equal_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, row[1], row[2]) for i, row in enumerate(rows)], DOCS).withColumns({"n_words": F.lit("mine"), "kept": F.lit(3)})
    found = divergence_rules.judge(docs, divergence_rules.train(docs)).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    for row, (_, text, _) in zip(found, rows):
        n_words, chars, symbols, lines, repeated = brute_force(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (n_words, chars, symbols, lines, repeated)
        assert row["base_failed"] == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (row["kept"] and row["base_failed"])


def test_running_text_is_kept(spark):
    source = random.Random(4)
    good = [prose(source, source.randrange(60, 600)) for _ in range(80)]
    bad = [text.upper().replace(" ", "!! ") for text in good[:10]] + [text.replace(" ", "%%% ") for text in good[10:20]] + [
        " | ".join("".join(source.choice("xyzwvq") for _ in range(8)) for _ in range(200)) for _ in range(10)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(good + bad)], DOCS)
    kept = {row["doc_id"] for row in divergence_rules.judge(docs, divergence_rules.train(docs)).where("kept").collect()}
    assert kept == set(range(len(good)))


def test_without_references(spark):
    none = spark.createDataFrame([], DOCS)
    references = divergence_rules.train(none)
    assert divergence_rules.judge(none, references).count() == 0
    docs = spark.createDataFrame([(1, prose(random.Random(1), 100), None), (2, "short", None)], DOCS)
    assert [row["kept"] for row in divergence_rules.judge(docs, references).orderBy("doc_id").collect()] == [True, False]
