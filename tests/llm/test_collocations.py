"""Collocations against a brute-force count.  All texts are made up for the tests."""

import glob
import random
import re
from collections import Counter

import numpy as np
import pyarrow.dataset
from pyspark.sql import functions as F

from shopflow.config import shared_dir
from shopflow.llm.collocations import collocations, likely_longer, packed_codes
from shopflow.llm.hashed_sets import CodeFilter, pair_code

DOCS = "doc_id long, text string, lang string"


def brute_force(rows, least, longest, top):
    count = {}
    for _, text, lang in rows:
        own = count.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in count.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        found = {k: v for k, v in f.items() if len(k) > 1 and v >= least}
        inside = {k[i:j] for k in found for i in range(len(k)) for j in range(i + 2, len(k) + 1)
                  if j - i < len(k) and found[k] >= f[k[i:j]]}
        scored = []
        for k, a in found.items():
            if k not in inside:
                score, _, l, r = min((1000 * a * n // (f[k[:c]] * f[k[c:]]), c, f[k[:c]], f[k[c:]]) for c in range(1, len(k)))
                scored.append((-score, -a, " ".join(k).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def made_up_rows(seed=3):
    source = random.Random(seed)
    words = ["The", "the", "red", "fox", "ÉTÉ", "été", "a\x01b", "sees", "x" * 300, "日本", "new york"]
    rows = []
    for i in range(300):
        parts = [source.choice(words) + source.choice([" ", " ", " ", "\t", ", ", ".\n", "  ", " ... ", "\x0b", "\r\n"]) for _ in range(source.randrange(60))]
        rows.append((i, "".join(parts), source.choice(["en", "en", "fr", None])))
    long = " ".join(source.choice(["one", "two", "three", "the red fox"]) for _ in range(5000))
    return rows + [(1, None, "en"), (2, "", None), (2, " , ; ", "de"), (3, "over over over over over over", "en")] * 2 + [(None, long, "en"), (None, "Z" * 5000, "und")]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).withColumns({"n": F.lit("mine"), "phrase": F.lit(1), "code": F.lit(None)})
    for least, longest, top, piece in ((4, 5, 2000, 1 << 20), (4, 5, 30, 97), (1, 3, 10**6, 400)):
        expected = brute_force(rows, least, longest, top)
        found = collocations(docs.repartition(3), least, longest, top, piece_bytes=piece)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == expected and len(expected) > 30


def test_without_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None), (2, "one", "en")], DOCS), least=1).count() == 0


def test_tasks_read_few_relations_of_a_file_at_once(spark):
    folder = shared_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{folder}/shopflow-occurrences-*"))
    docs = spark.createDataFrame([(1, "the red fox sees the red fox " * 200, "en")], DOCS)
    assert collocations(docs, least=4, piece_bytes=100).count()
    found = set(glob.glob(f"{folder}/shopflow-occurrences-*")) - before
    groups = [group.num_rows for path in found for part in pyarrow.dataset.dataset(path).get_fragments() for group in part.row_groups]
    assert sum(groups) > 50 and max(groups) <= 4


def test_codes_are_counted_in_packed_rows(spark):
    source = np.random.default_rng(2)
    phrases = [source.integers(-(2**63), 2**63 - 1, 20000).tolist() + [7, 8] * 5 for _ in range(4)]
    occurrences = spark.createDataFrame([(list(range(len(x))), x) for x in phrases], "place array<int>, phrase array<long>").coalesce(1)
    packed = packed_codes(occurrences, 1)
    assert packed.schema["code"].dataType.simpleString() == "array<int>"
    assert packed.count() <= 4096 and packed.select(F.sum(F.size("code"))).first()[0] > 80000
    expected = int(pair_code(np.array([7]), np.array([8]))[0])
    assert [row.code >> 32 for row in likely_longer(occurrences, 1, 20).collect()] == [expected >> 32]
    assert likely_longer(occurrences, 1, 21).count() == 0


def test_codes_equal_those_of_spark(spark):
    a, b = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (2, 500))
    rows = spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b)], "a long, b long").select("a", F.xxhash64("a", "b").alias("code"))
    found = dict(map(tuple, rows.collect()))
    assert [found[int(x)] for x in a] == pair_code(a, b).tolist()
    members = CodeFilter(rows)
    assert members.has(pair_code(a, b)).all() and members.has(pair_code(b, a)).mean() < 0.2
