"""How the vocabulary of each source differs from that of other sources and of its language.

Comparing all pairs of sources term by term repeats most of the work, because many terms
are spread over the sources alike.  So the terms' rows (which source uses a term with which
share) go into a prefix tree, with sources in a fixed order.  Terms with the same beginning
share a path, and what a pair of sources adds is worked out once for each node and ancestor
and counts for all terms below.  Rows are dealt to tasks in sorted order, so a task holds a
stretch of the tree; paths are only repeated where one stretch ends and the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.llm.arrow_text import BYTE_CLASS, LETTER, LOWER, PIECE_BYTES, SPACE, cut_at, pieces, texts_at, words
from shopflow.llm.hashed_sets import CodeFilter, pair_code
from shopflow.sinks.storage import store

SCALE = 1_000_000_000
PRIOR = 5
# Terms are runs of ASCII letters and of characters beyond ASCII.
CLASSES = np.where((BYTE_CLASS == LETTER) & (np.arange(256) != ord("_")), LETTER, SPACE).astype(np.int16)
# Entries of term rows that a task looks at together.
ENTRIES_AT_ONCE = 1 << 19


def count_documents(docs: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(lang, term, code, docs): in how many texts of its language each term occurs.

    ``docs`` has ``lang``, its hash ``lang_code`` and a ``text`` that ends in a space.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang_code").to_numpy()
            before = np.zeros(0, np.int64)  # terms of the text that goes on in the next piece
            for piece in pieces(batch.column("text"), piece_bytes, cut_at(CLASSES)):
                found = words(piece, lower=True, classes=CLASSES)
                code = pair_code(languages[found.doc], found.hash.view(np.int64))
                first = np.unique(pair_code(found.doc, code), return_index=True)[1]
                first = first[(found.doc[first] != piece.docs[0]) | ~np.isin(code[first], before)]
                carried = before if piece.docs[0] == piece.docs[-1] else before[:0]
                before = np.concatenate([carried, code[first][found.doc[first] == piece.docs[-1]]]) if piece.unfinished else before[:0]
                code, at, n = np.unique(code[first], return_index=True, return_counts=True)
                at = first[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(found.doc[at])), texts_at(LOWER[piece.data], found.start[at], found.end[at]),
                     pa.array(code), pa.array(n)], names=["lang", "term", "code", "docs"])

    counted = docs.select("lang", "lang_code", "text").mapInArrow(count, "lang string, term string, code long, docs long")
    return counted.groupBy("lang", "term").agg(F.min("code").alias("code"), F.sum("docs").alias("docs"))


def count_by_source(docs: DataFrame, kept: CodeFilter, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(group, code, n): occurrences of the kept terms in the texts of each group of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, groups = (batch.column(name).to_numpy() for name in ("lang_code", "group"))
            for piece in pieces(batch.column("text"), piece_bytes, cut_at(CLASSES)):
                found = words(piece, lower=True, classes=CLASSES)
                code = pair_code(languages[found.doc], found.hash.view(np.int64))
                used = kept.has(code)
                code, group = code[used], groups[found.doc[used]]
                _, first, n = np.unique(pair_code(group, code), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(group[first]), pa.array(code[first]), pa.array(n)], names=["group", "code", "n"])

    counted = docs.select("lang_code", "group", "text").mapInArrow(count, "group long, code long, n long")
    return counted.groupBy("group", "code").agg(F.sum("n").alias("n"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of a thousand million, rounded down, plus one."""
    wide = lambda x: x.cast("decimal(28,0)")
    return F.call_function("div", wide(count + PRIOR) * SCALE, wide(total + PRIOR * terms)) + 1


def shared_corrections(rows: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What pairs of sources add beyond what either adds alone, summed over sorted term rows.

    Every row lists the (size, group, p, p0) of the sources that use its terms, and ``terms``
    how many terms have it.  A node of the tree is the first row of a run that agrees up to
    some depth.  Yields (group, group, sum).
    """
    ends = rows.offsets.to_numpy()
    group, p, p0 = (rows.values.field(i).to_numpy() for i in (1, 2, 3))
    begin, size = ends[:-1], np.diff(ends)
    depth = np.arange(ends[0], ends[-1]) - np.repeat(begin, size)
    above = np.repeat(np.concatenate([begin[:1], begin[:-1]]), size) + depth
    differ = depth >= np.repeat(np.concatenate([[0], size[:-1]]), size)
    here, above = np.arange(ends[0], ends[-1]), np.where(differ, ends[0], above)
    differ |= (group[here] != group[above]) | (p[here] != p[above])
    # how many first entries a row shares with the one before
    shared = size.copy()
    np.minimum.at(shared, np.repeat(np.arange(len(size)), size)[differ], depth[differ])
    counted = np.concatenate([[0], np.cumsum(terms)])
    names, code = np.unique(group[ends[0] : ends[-1]], return_inverse=True)
    for level in range(1, int(size.max(initial=0))):
        starts = np.flatnonzero(shared <= level)
        weight = counted[np.append(starts[1:], len(size))] - counted[starts]
        real = size[starts] > level
        node, weight = begin[starts[real]] + level, weight[real]
        ancestor = (node - level)[:, None] + np.arange(level)
        node = node[:, None]
        value = np.abs(p[node] - p[ancestor]) - np.abs(p[node] - p0[ancestor]) - np.abs(p0[node] - p[ancestor]) + np.abs(p0[node] - p0[ancestor])
        pair = (code[node - ends[0]] * len(names) + code[ancestor - ends[0]]).ravel()
        order = np.argsort(pair, kind="stable")
        pair, first = np.unique(pair[order], return_index=True)
        if len(pair):
            yield names[pair // len(names)], names[pair % len(names)], np.add.reduceat((value * weight[:, None]).ravel()[order], first)


def tree_corrections(rows: DataFrame) -> DataFrame:
    """(a, b, value) for pairs of sources that share terms; ``rows`` has ``uses``, the entries of a term."""
    # equal rows become one with a multiplicity, and neighbours in sorted order share the path of their common beginning
    ready = rows.groupBy("uses").agg(F.count("*").alias("terms")).repartitionByRange("uses").sortWithinPartitions("uses")

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("uses").offsets.to_numpy()
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(ends, ends[low] + ENTRIES_AT_ONCE, side="right")) - 1)
                part = batch.slice(low, high - low)
                for found in shared_corrections(part.column("uses"), part.column("terms").to_numpy()):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b", "value"])
                low = high

    return ready.mapInArrow(correct, "a long, b long, value long")


def divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text: str = "text", lang: str = "lang",
               source: str = "source", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Compare each source with the other sources of its language, and with the language as a whole.

    Terms are runs of letters, with A-Z lower-cased, that occur in ``least_docs`` documents
    of their language.  ``share`` gives each term's smoothed share in a source and in the
    language.  Returns (lang, source, part, item, value, rank):

    - part ``pair``: every other source, with the sum of differences over all terms;
    - part ``term``: the ``top_terms`` terms that the source uses most beyond its language.

    Null texts, languages and sources are empty ones.  Repeated rows count each time.  A
    source without terms is compared as one that uses none; in a language without kept
    terms all differences are 0.  Other columns are not read.
    """
    ready = docs.select(*[F.coalesce(column, F.lit("")).alias(name) for column, name in ((lang, "lang"), (source, "source"))],
                        F.concat(F.coalesce(text, F.lit("")), F.lit(" ")).alias("text"))
    ready = ready.withColumns({"lang_code": F.xxhash64("lang"), "group": F.xxhash64("lang", "source")})
    terms = store(count_documents(ready, piece_bytes).where(F.col("docs") >= least_docs), "terms")
    counts = store(count_by_source(ready, CodeFilter(terms), piece_bytes).join(terms, "code").select("group", "lang", "term", "n"), "term-counts")

    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    zero = F.lit(0).cast("long")
    groups = store(
        ready.select("lang", "source", "group").distinct()
        .join(counts.groupBy("group").agg(F.sum("n").alias("total")), "group", "left").join(vocabulary, "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumn("p0", F.when(F.col("terms") > 0, share(zero, F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)), "groups")
    used = counts.join(groups.drop("lang"), "group").withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    parts = _pairs(groups, used).unionByName(_terms(counts, vocabulary, used, top_terms))
    return parts.select("lang", "source", "part", "item", "value", "rank")


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def _terms(counts: DataFrame, vocabulary: DataFrame, used: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses most beyond its language."""
    sums = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("lang_total")).join(vocabulary.withColumnRenamed("terms", "lang_terms"), "lang")
    whole = sums.join(totals, "lang").select("lang", "term", share(F.col("all"), F.col("lang_total"), F.col("lang_terms")).alias("q"))
    more = used.join(whole, ["lang", "term"]).where("p > q")
    found = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return _ranked(found).where(F.col("rank") <= top)


def _pairs(groups: DataFrame, used: DataFrame) -> DataFrame:
    """The difference of every pair of sources of a language, summed over all its terms.

    It starts as if neither source used any term, adds what each source's own terms change,
    and corrects for the terms that both use.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("b"), F.col("p0").alias("q0"))
    gap = F.abs(F.col("p0") - F.col("q0"))
    pairs = groups.join(other, "lang").where("group <> b").select("lang", "source", "item", F.col("group").alias("a"), "b", (F.col("terms") * gap).alias("base"))
    shares = used.groupBy("lang", F.col("group").alias("a"), "p", "p0").agg(F.count("*").alias("n"))
    alone = shares.join(other.drop("item"), "lang").where("a <> b").select("a", "b", (F.col("n") * (F.abs(F.col("p") - F.col("q0")) - gap)).alias("value"))
    rows = used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("total", "group", "p", "p0"))).alias("uses"))
    changes = alone.union(tree_corrections(rows.select("uses"))).groupBy("a", "b").agg(F.sum("value").alias("value"))
    both = changes.union(changes.select(F.col("b"), F.col("a"), "value")).groupBy("a", "b").agg(F.sum("value").alias("value"))
    value = F.col("base") + F.coalesce("value", F.lit(0))
    found = pairs.join(both, ["a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    return _ranked(found)
