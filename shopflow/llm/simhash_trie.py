"""Near-duplicate documents by SimHash, found with a binary-trie self-join.

A fingerprint has a bit for each bit position of the word-shingle hashes: 1 where
most of them have a 1.  Fingerprints that differ in few bits belong to near copies.
Sorted fingerprints are a binary trie.  The join walks pairs of its nodes from the
root, adds up the differing bits of their prefixes, and drops a pair as soon as the
sum exceeds the error budget.

If two halves of a fingerprint differ in ``d`` bits together, the first differs in at
most ``d // 2`` or the second in fewer than ``d - d // 2``.  So the join walks the
trie once with the halves in order and once swapped, each time under the smaller
budget for the leading half, which prunes most node pairs near the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import add_text_columns
from shopflow.llm.components import connected_components, spanning_links

BITS = 64
PART_BYTES = 1 << 20
# Fingerprints that one task compares with as many others; larger trie nodes are split.
NODE_ROWS = 100_000
PAIRS_AT_ONCE = 1 << 19


def _shingle_hashes(text: bytes, width: int, seed: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``width`` words, a part of the text at a time; of all words if there are fewer."""
    carried: list[bytes] = []
    low, seen = 0, 0
    while low < len(text) or not low:
        high = min(len(text), low + PART_BYTES)
        while high < len(text) and not text[high : high + 1].isspace():
            high += 1
        words = carried + text[low:high].split()
        low = high or 1
        carried = words[-(width - 1) :] if width > 1 else []
        if len(words) < width:
            if low >= len(text) and words and not seen:
                yield np.array([xxhash.xxh64_intdigest(b" ".join(words), seed)], np.uint64)
            continue
        line = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda end, size: end + size + 1))
        starts = [0, *(end + 1 for end in ends)]
        digest = xxhash.xxh64_intdigest
        seen += len(words) - width + 1
        yield np.array([digest(line[a:b], seed) for a, b in zip(starts, ends[width - 1 :])], np.uint64)


def fingerprint(text: bytes, width: int = 4, seed: int = 42) -> int:
    """SimHash of a text: bit ``i`` is 1 if over half of the shingle hashes have it (no word: 0)."""
    votes, count = np.zeros(BITS, np.int64), 0
    for hashes in _shingle_hashes(text.lower(), width, seed):
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", width: int = 4, seed: int = 42,
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``bits``, the SimHash of each whole text as a signed 64-bit integer.

    Words are what stands between ASCII white space, with A-Z lower-cased.  Null texts
    count as empty; texts without a word get fingerprint 0.
    """

    def compute(texts: pa.Array) -> list:
        found = [fingerprint(text.as_py(), width, seed) for text in texts.cast(pa.large_binary())]
        return [np.array(found, np.uint64).view(np.int64)]

    return add_text_columns(docs, F.coalesce(F.col(text), F.lit("")), "bits long", compute, keep)


def node_pairs(left: np.ndarray, right: np.ndarray, near: int, lead: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of two sorted fingerprint arrays within ``near`` bits, and ``lead`` in the leading half.

    A trie node is a range of a sorted array.  Pairs of nodes descend bit by bit, at most
    ``PAIRS_AT_ONCE`` at a time; small pairs of nodes are compared member by member.
    """
    if not len(left) or not len(right):
        return
    ones: dict[tuple[int, int], np.ndarray] = {}

    def split(side: int, values: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        if (side, depth) not in ones:
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[side, depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int32))]).astype(np.int32)
        sums = ones[side, depth]
        return high - (sums[high] - sums[low])

    start = np.array([0], np.int32)
    stack = [(0, start, start + len(left), start, start + len(right), np.zeros(1, np.int8))]
    while stack:
        depth, a0, a1, b0, b1, differ = stack.pop()
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            stack += [(depth, *(x[:half] for x in (a0, a1, b0, b1, differ))), (depth, *(x[half:] for x in (a0, a1, b0, b1, differ)))]
            continue
        members = (a1 - a0).astype(np.int64) * (b1 - b0)
        small = (members <= 8) | (depth == BITS)
        if small.any():
            yield from _members(left, right, near, lead, *(x[small] for x in (a0, b0, b1, members)))
            a0, a1, b0, b1, differ = (x[~small] for x in (a0, a1, b0, b1, differ))
        if not len(a0):
            continue
        am, bm = split(0, left, a0, a1, depth), split(1, right, b0, b1, depth)
        budget = lead if depth < BITS // 2 else near
        children = []
        for x0, x1, y0, y1, more in ((a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)):
            alive = (x1 > x0) & (y1 > y0) & (differ + more <= budget)
            children.append((x0[alive], x1[alive], y0[alive], y1[alive], differ[alive] + np.int8(more)))
        stack.append((depth + 1, *(np.concatenate(parts) for parts in zip(*children))))


def _members(left, right, near, lead, a0, b0, b1, members) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare every member of small node pairs, a bounded number at a time."""
    ends = np.cumsum(members)
    total = int(ends[-1]) if len(ends) else 0
    for low in range(0, total, 4 * PAIRS_AT_ONCE):
        place = np.arange(low, min(total, low + 4 * PAIRS_AT_ONCE))
        pair = np.searchsorted(ends, place, side="right")
        inside, width = place - (ends[pair] - members[pair]), (b1 - b0)[pair]
        a, b = a0[pair] + inside // width, b0[pair] + inside % width
        differ = left[a] ^ right[b]
        close = (np.bitwise_count(differ) <= near) & (np.bitwise_count(differ >> np.uint64(32)) <= lead)
        if close.any():
            yield a[close], b[close]


def _near_prefixes(depth: int, lead: int) -> list[int]:
    """All masks of ``depth`` bits with at most ``lead`` ones, the empty one first."""
    masks = {0}
    for _ in range(lead):
        masks |= {mask | 1 << bit for mask in masks for bit in range(depth)}
    return sorted(masks)


def _links(prints: DataFrame, near: int, lead: int, turned: bool, depth: int, node_rows: int) -> DataFrame:
    """Links between near fingerprints of one trie: rows (a, b) of ids, at most one per id and task.

    The top ``depth`` levels are walked by a join: every fingerprint goes to its own node
    and, as a probe, to each node after it whose prefix is within the budget.  Nodes with
    more than ``node_rows`` members are cut into parts, each compared with each.
    """
    bits = F.col("bits")
    if turned:
        bits = F.shiftleft(bits, 32).bitwiseOR(F.shiftrightunsigned(bits, 32))
    nodes = prints.select("id", bits.alias("bits"), F.shiftrightunsigned(bits, BITS - depth).cast("int").alias("node"))
    masks = F.explode(F.array(*[F.lit(mask) for mask in _near_prefixes(depth, lead)])).alias("mask")
    # tables of at most 2^depth rows: the parts of each node, and the most parts of any node whose probes reach it
    size = nodes.groupBy("node").agg(F.ceil(F.count("*") / node_rows).cast("int").alias("parts"))
    reach = size.select("*", masks).groupBy(F.col("node").bitwiseXOR(F.col("mask")).alias("node")).agg(F.max("parts").alias("most"))
    size = size.join(reach, "node").checkpoint()
    sized = nodes.join(F.broadcast(size), "node").withColumn("part", F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int"))
    stored = sized.select("node", F.col("part").alias("own"), F.explode(F.sequence(F.lit(0), F.col("most") - 1)).alias("probe"),
                          F.lit(False).alias("probing"), "id", "bits")
    probes = (
        sized.select("id", "bits", "part", F.col("node").alias("home"), masks)
        .withColumn("node", F.col("home").bitwiseXOR(F.col("mask"))).where("node >= home")
        .join(F.broadcast(size), "node")
        .select("node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("own"), F.col("part").alias("probe"),
                F.lit(True).alias("probing"), "id", "bits")
    )

    def compare(group: pa.Table) -> pa.Table:
        bits = group.column("bits").to_numpy().view(np.uint64)
        ids, probing = group.column("id").to_numpy(), group.column("probing").to_numpy()
        order = np.argsort(bits, kind="stable")
        bits, ids, probing = bits[order], ids[order], probing[order]
        found, waiting = [], 0
        for a, b in node_pairs(bits[probing], bits[~probing], near, lead):
            found.append((ids[probing][a], ids[~probing][b]))
            waiting += len(a)
            if waiting > 4 * PAIRS_AT_ONCE:
                found = [spanning_links(*(np.concatenate(x) for x in zip(*found)))]
                waiting = 0
        a, b = spanning_links(*(np.concatenate(x) for x in zip(*found))) if found else (ids[:0], ids[:0])
        return pa.table({"a": a, "b": b})

    return stored.union(probes).groupBy("node", "own", "probe").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 4, near: int = 4,
                    node_rows: int = NODE_ROWS) -> DataFrame:
    """(doc_id, bits, component_id) for every document with an id.

    Documents whose fingerprints differ in at most ``near`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, a document's own if it has
    none.  Equal fingerprints are joined once, however many documents share them.  Rows
    without an id are left out; of rows with the same id, each is placed by its own text.
    """
    prints = add_fingerprints(docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), text),
                              text, width, keep=["doc_id"]).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    count = distinct.count()
    # about a thousand fingerprints in a node, while the masks of near prefixes stay few
    depth = min(16, max(4, int(np.log2(max(count, 1) / 1000 + 1))))
    lead = near // 2
    links = _links(distinct, near, lead, False, depth, node_rows)
    if near - lead - 1 >= 0:
        links = links.union(_links(distinct, near, near - lead - 1, True, depth, node_rows))
    groups = connected_components(links)
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")
