"""Divergence of sources against a brute-force version.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.llm.source_divergence import divergence

DOCS = "text string, lang string, source string"


def brute_force(rows, least, top):
    count, docs, result = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        count[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {s: c for (l, s), c in count.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


@pytest.mark.parametrize("piece", [1 << 20, 60])
def test_equals_brute_force(spark, piece):
    source = random.Random(5)
    terms = ["the", "The", "été", "ÉTÉ", "日本", "fox", "a_b", "x1y", "don't", "mat", "sat", "on", "ran", "hat", "und"]
    rows = []
    for i in range(500):
        name = source.choice(["a", "a", "a", "b", "c", "d", "", None, "É"])
        text = "".join(source.choice(terms[: 5 + len(name or "")] if i % 3 else terms) + source.choice(" .\n") for _ in range(source.randrange(40)))
        rows.append((text, source.choice(["en", "en", "de", None]), name))
    rows += [(None, "en", "only null"), ("", "xx", "a"), ("one two", "xx", "b"), ("same text the fox", "en", "twice")] * 2
    docs = spark.createDataFrame(rows, DOCS).withColumns({"p": F.lit("mine"), "group": F.lit(1), "value": F.lit(None)})
    expected = brute_force(rows, 12, 6)
    found = divergence(docs.repartition(3), 12, 6, piece_bytes=piece)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_empty(spark):
    assert divergence(spark.createDataFrame([], DOCS)).count() == 0
    assert divergence(spark.createDataFrame([(None, None, None)], DOCS)).count() == 0
