"""Find personal data in documents, also in forms that no fixed pattern describes.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  These are
the seeds of a bootstrap: the words in front of them are lexical patterns ("call me on"),
and a pattern that mostly precedes known entities makes the other identifiers behind it
suspects, which in turn raise the score of further patterns.  After a few rounds the
identifiers behind high-scoring patterns are reported as well.

Everything is DataFrame expressions.  Only the matches leave a document, with their
lengths and a few words of context, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.spans import SPANS

BASE_KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep matching linear in the length of a text; none of these patterns can gain from backtracking.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Anything with a digit may be an identifier, or a group of one that is written with spaces.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Stands for earlier identifiers in a context; no other word there has a digit.
EARLIER = "0"
# In a reversed text, the last two words before a place, with all identifiers beside and between them.
LAST_WORDS = r"^\s*+(?:(?:[^\s0-9@]*+[0-9@]\S*+\s*+)*+\S*+\s*+){2}"
GROUP_GAPS = (f"{EARLIER} ", f"{EARLIER} - ")
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
ROUNDS = 3
LEAST_SEEDS = 3
CONFIDENCE = 0.8


def _found(text: Column, kind: str, pattern: str, possible: Column) -> Column:
    """All matches of a pattern: kind, ordinal, length of the text since the last match, the last words of that text, and the match."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    before = lambda pair, i: F.reverse(F.regexp_extract(F.reverse(F.concat(F.when(i > 0, EARLIER).otherwise(""), pair["gap"])), LAST_WORDS, 0))
    rows = F.transform(pairs, lambda pair, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(pair["gap"]).alias("gap"),
        before(pair, i).alias("before"), pair["value"].alias("value")))
    return F.when(possible, F.filter(rows, lambda row: row["value"].isNotNull()))


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is what its kind promises: octets up to 255, a card's check digit, a phone number's length."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _join_groups(found: DataFrame, key: list[str]) -> DataFrame:
    """Make one identifier of groups of digits that follow each other, such as ``(030) 123 45-67``.

    The first group may have letters; a group that ends in a comma or the like is the last.
    """
    order = Window.partitionBy(*key).orderBy("start", "end")
    follows = (
        (F.col("kind") == "other") & (F.lag("kind").over(order) == "other")
        & (F.lag("end").over(order) + F.col("gap") == F.col("start")) & F.col("before").isin(*GROUP_GAPS)
        & F.lag("value").over(order).rlike(r"[0-9)-]$") & F.col("value").rlike(r"^[(-]*+[0-9][^\p{L}]*+$")
    )
    number = F.sum(F.when(follows, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    groups = F.array_sort(F.collect_list(F.struct("start", "value")))
    return found.withColumn("number", number).groupBy(*key, "number").agg(
        F.first("kind").alias("kind"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.array_join(F.transform(groups, lambda group: group["value"]), " ").alias("value"),
        F.min_by("context", "start").alias("context"))


def occurrences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every valid base entity and every other identifier, with its place and the words before it.

    Columns: ``id`` and ``hash`` of the document, ``kind`` (null for identifiers that touch
    no base entity), ``start``, ``end``, ``value`` and ``context``: the last
    two words before it, or one at the beginning of a text.  Identifiers in a row count as one
    word there, ``0``, whatever they are.  The context is null if no other word comes before.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    digit = value.rlike("[0-9]")
    found = [
        _found(F.col("t"), "email", PATTERNS["email"], F.col("t").contains("@")),
        _found(F.col("t"), "ip", PATTERNS["ip"], F.col("t").rlike(r"[0-9]\.[0-9]")),
        _found(F.col("t"), "card", PATTERNS["card"], F.col("t").rlike(r"[0-9][\x20-]?[0-9]")),
        _found(F.col("t"), "phone", PATTERNS["phone"], F.col("t").rlike(r"\+[0-9]")),
        _found(F.col("t"), "other", IDENTIFIER, F.lit(True)),
    ]
    empty = F.array().cast("array<struct<kind: string, i: int, gap: int, before: string, value: string>>")
    key = ["id", "hash"]
    rows = (
        docs.select(F.col(doc_id).alias("id"), F.xxhash64(value).alias("hash"), value.alias("t"))
        .where(digit | value.contains("@"))
        .select(*key, F.inline(F.concat(*[F.coalesce(part, empty) for part in found])))
        .distinct()  # equal rows of a table have the same matches
    )
    in_order = Window.partitionBy(*key, "kind").orderBy("i")
    so_far, earlier = (in_order.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    marked = F.regexp_replace("before", r"(?:[^\s0-9@]*+[0-9@]\S*+\s*+)++", f"{EARLIER} ")
    words = F.lower(F.regexp_replace(F.regexp_extract(marked, r"((?:\S++\s++)?\S++)\s*+$", 1), r"\s+", " "))
    word = F.regexp_extract("words", rf"([^\s{EARLIER}]\S*)(?: {EARLIER})?$", 1)
    # behind an identifier, the word before the whole row of identifiers counts
    row_word = F.last(F.when(word != "", word), ignorenulls=True).over(earlier)
    context = F.when(F.col("words") == EARLIER, F.concat(row_word, F.lit(f" {EARLIER}"))).when(F.col("words") != "", F.col("words"))
    placed = (
        rows.withColumn("words", words).withColumn("context", context)
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
        .withColumn("start", F.col("end") - F.length("value"))
        .where(_valid(F.col("kind"), F.col("value")))
    )
    base = F.col("kind") != "other"
    # both windows grow from one end, so a document with many identifiers takes linear time
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*key).orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    touches = (
        F.coalesce(F.max(F.when(base, F.col("end"))).over(before) > F.col("start"), F.lit(False))
        | F.coalesce(F.min(F.when(base, F.col("start"))).over(after) < F.col("end"), F.lit(False))
    )
    kept = placed.withColumn("touches", touches).where(base | ~F.col("touches"))
    return _join_groups(kept, key).select(*key, F.when(base, F.col("kind")).alias("kind"), "start", "end", "value", "context")


def score_patterns(found: DataFrame, rounds: int = ROUNDS, least: int = LEAST_SEEDS) -> DataFrame:
    """(context, kind, score): how surely the words ``context`` announce an entity of ``kind``.

    Contexts and identifiers form a graph.  A context's score is the mean score of the
    distinct identifiers behind it, where base entities count 1 and others the probability
    that one of their contexts is right.  Contexts with fewer than ``least`` distinct base
    entities behind them announce nothing.
    """
    graph = found.where(F.col("context").isNotNull()).select("context", "value", "kind").distinct()
    seeds = graph.where(F.col("kind").isNotNull())
    counts = seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= least)
    members = graph.groupBy("context").agg(F.countDistinct("value").alias("members"))
    patterns = counts.join(members, "context").withColumn("score", F.col("seeds") / F.col("members")).checkpoint()
    others = graph.where(F.col("kind").isNull()).select("context", "value").join(patterns.select("context").distinct(), "context").checkpoint()
    for _ in range(rounds - 1):
        # 1 - (1 - s1)(1 - s2)... over the contexts of an identifier
        doubt = F.sum(F.log1p(-F.least(F.col("score"), F.lit(0.999))))
        suspects = others.join(patterns, "context").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("suspicion"))
        gained = others.join(suspects, "value").groupBy("context", "kind").agg(F.sum("suspicion").alias("gained"))
        patterns = (
            patterns.join(gained, ["context", "kind"], "left")
            .withColumn("score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("members")).drop("gained")
            .checkpoint()
        )
    return patterns.select("context", "kind", "score")


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", confidence: float = CONFIDENCE,
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: (kind, start, end) of all personal data, ordered by start, then kind.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, and the same with ``_like`` for
    identifiers that only their context gives away; those never touch another span.  Null
    and empty texts have no span.  Rows may repeat an id or lack one: spans belong to the
    row's own text.  ``keep`` names the other columns to return (default: all).
    """
    found = occurrences(docs, text, doc_id).checkpoint()
    sure = score_patterns(found).where(F.col("score") >= confidence)
    best = sure.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("like"))
    suspects = found.where(F.col("kind").isNull()).join(best, "context").withColumn("kind", F.concat("like", F.lit("_like")))
    columns = ["id", "hash", "kind", "start", "end"]
    every = found.where(F.col("kind").isNotNull()).select(*columns).union(suspects.select(*columns))
    order = F.array_position(F.array(*[F.lit(kind) for kind in BASE_KINDS]), F.regexp_replace("kind", "_like$", ""))
    listed = every.groupBy("id", "hash").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("_spans"))
    listed = listed.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), F.transform(
        "_spans", lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    ).cast(SPANS).alias("_spans"))
    names = [name for name in (docs.columns if keep is None else keep) if name != "spans"]
    own = docs.select(*names, F.col(doc_id).alias("_own"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_text"))
    return own.join(listed, (F.col("_text") == F.col("_hash")) & F.col("_own").eqNullSafe(F.col("_id")), "left").select(
        *names, F.coalesce("_spans", F.array().cast(SPANS)).alias("spans"))
