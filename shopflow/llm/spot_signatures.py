"""Document fingerprints from spot signatures.

Common words ("the", "und", "les") are anchors spread over any prose but rare in menus
and lists.  The few content words that follow an anchor form a chain, and the set of a
text's chains is its fingerprint.  Near copies share most chains wherever they moved.

Sets whose sizes differ too much cannot be similar, so fingerprints are partitioned by
set size and only meet their own and the next partition.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were will with "
    "als auf das dem den der des die ein eine einer für im ist mit nicht sich und von zu "
    "au avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
).split()
CHAIN = 3
ROW_GROUP = 256
RANGES_PER_PARTITION = 4


def spot_signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The text's fingerprint: ascending distinct 32-bit hashes of its chains (null or no word: empty).

    A chain is up to ``chain`` content words after an anchor, other anchors skipped.  If a
    text has no anchor before a content word, every word counts as content behind an anchor.
    """
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    marked = F.regexp_replace(plain, rf"(?<= )(?:{'|'.join(sorted(set(anchors), key=lambda word: (-len(word), word)))}) ", "^")
    follow = rf"\^(?=\^*+([^ ^]++(?: \^*+[^ ^]++){{0,{chain - 1}}}))"
    spots = F.regexp_extract_all(marked, F.lit(follow), F.lit(1))
    every = F.regexp_extract_all(F.replace(F.rtrim(plain), F.lit(" "), F.lit(" ^")), F.lit(follow), F.lit(1))
    chains = F.when(marked.rlike(r"\^\^*+[^ ^]"), spots).otherwise(every)
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, "^", "")))))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are alike.  Equal ones need no comparison."""
    shared = F.size(F.array_intersect(left, right))
    return F.when(left == right, 1.0).otherwise(shared / (F.size(left) + F.size(right) - shared)).cast("double")


def fingerprint_text(signatures: Column) -> Column:
    return F.array_join(signatures.cast("array<string>"), ",")


def similar_fingerprints(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """(a, b, likeness) for all pairs of different fingerprints with a similarity of ``least`` or more, ``a < b``.

    ``prints`` has a column ``signatures``; documents with equal ones are one class and
    enter the comparison once, under the 64-bit hash of their fingerprint.  Only the rarest
    chains of a set are looked up: similar sets share at least one of them.
    """
    sets = prints.select("signatures").where(F.size("signatures") > 0).distinct().select(F.xxhash64("signatures").alias("id"), "signatures")
    frequency = sets.select(F.explode("signatures").alias("s")).groupBy("s").agg(F.count("*").alias("n"))
    ranked = (
        sets.select("id", F.explode("signatures").alias("s"), F.size("signatures").alias("size")).join(frequency, "s")
        .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("n", "s")))
        .where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1)
        .withColumn("part", F.floor(F.log("size") / -math.log(least)))
    )
    left = ranked.select(F.col("id").alias("x"), "s", F.col("size").alias("x_size"), F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    right = ranked.select(F.col("id").alias("y"), "s", F.col("size").alias("y_size"), "part")
    near = F.col("x_size").between(F.col("y_size") * least, F.col("y_size") / least + 1e-9)
    pairs = left.join(right, ["part", "s"]).where(near & (F.col("x") != F.col("y"))).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("signatures").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("signatures").alias("right")), "b")
        .withColumn("likeness", likeness(F.col("left"), F.col("right"))).where(F.col("likeness") >= least)
        .select("a", "b", "likeness")
    )


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value`` (null: 0), by binary search."""
    if not bounds:
        return F.lit(0)
    array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(array, at + step - 1) <= value, at + step).otherwise(at))


def in_ranges(docs: DataFrame, doc_id: str) -> DataFrame:
    """Cut the documents into ranges of about equally many ids, each with the first document of the range after it as a guest.

    Adds ``_group`` and ``_guest``.  After the last range comes the first one.  Rows
    without an id belong to the first range.  There are a few ranges for every shuffle
    partition of the session, or one for a few hundred documents if that is less; their
    bounds are quantiles, so they stay even however the ids are spread.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = min(RANGES_PER_PARTITION * partitions, docs.count() // ROW_GROUP + 1)
    shares = [i / groups for i in range(1, groups)]
    bounds = docs.agg(F.percentile_approx(doc_id, shares, 20 * groups)).first()[0] if shares else None
    group = _range_of(F.col(doc_id), sorted(set(bounds or [])))
    own = docs.withColumn("_group", group).withColumn("_guest", F.lit(False))
    # one row for each group
    firsts = own.groupBy("_group").agg(F.min(doc_id).alias("_first"))
    ring = Window.orderBy("_group")
    before = firsts.select("_first", F.coalesce(F.lag("_group").over(ring), F.max("_group").over(
        ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    guests = (
        docs.join(F.broadcast(before), F.col(doc_id) == F.col("_first")).drop("_first")
        .withColumnRenamed("_before", "_group").withColumn("_guest", F.lit(True))
    )
    return own.unionByName(guests)


def with_next_document(ranges: DataFrame, doc_id: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next document in ascending order of id; after the last comes the first.

    Rows without an id come before all others, and rows with the same id in the order of ``columns``.
    ``ranges`` comes from ``in_ranges``, so one shuffle puts every document beside its next one.
    """
    line = Window.partitionBy("_group").orderBy("_guest", doc_id, *columns)
    beside = ranges.select("*", *[F.lead(name).over(line).alias(f"next_{name}") for name in columns])
    return beside.where(~F.col("_guest")).drop("_group", "_guest")


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """How well fingerprints tell an edited copy from another document, for every document.

    The edited copy has its last quarter replaced by the beginning of the next document.
    Columns: the id, ``n_chars``, ``edited_sha256``, both fingerprints as text, and the
    likeness of the document's own fingerprint to the edited copy's (``near_edited``) and
    to the next document's (``near_next``).  Null texts count as empty.  The next document is the
    one that follows by id; rows without an id come first, but the last document is followed by
    the first with an id.  Rows that share an id are in the order of their texts.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    # fingerprints come after the choice of guests, so that only those few are made twice
    own = in_ranges(own, "doc_id").withColumn("signatures", spot_signatures(F.col("text")))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    beside = with_next_document(own, "doc_id", ["text", "signatures"]).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), F.coalesce(F.substring("next_text", F.lit(1), quarter), F.lit("")))
    return (
        beside.withColumn("edited", edited).withColumn("edited_signatures", spot_signatures(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            fingerprint_text(F.col("signatures")).alias("fingerprint"),
            fingerprint_text(F.col("edited_signatures")).alias("edited_fingerprint"),
            likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
            likeness(F.col("signatures"), F.coalesce("next_signatures", F.array().cast("array<int>"))).alias("near_next"),
        )
    )
