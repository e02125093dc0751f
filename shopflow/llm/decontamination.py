"""Find documents that contain passages of a benchmark, also when some words were replaced.

Spaced seeds are fixed masks over a run of tokens: a mask's hash covers the tokens at
its ones and ignores the others, so a replaced word spoils only the masks that look at
it.  Hashes of the benchmark are joined with those of every position of every document.
Around each hit the two texts are laid side by side and compared token by token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.arrow_text import DIGIT, LETTER, BYTE_CLASS, Piece, Words, add_text_columns, padded, pieces, words

# Wherever two of thirteen tokens, or a fifth of a shorter item's, are replaced, one of these masks still fits between them.
MASKS = ("11111", "111011", "11010011")
SPAN = max(map(len, MASKS))
# Items of fewer tokens than the longest mask must be found exactly and whole; those of one or
# two tokens, such as "yes", stand in any text, so only a document that has nothing else contains them.
SHORT = SPAN
TINY = 3
# Benchmark tokens that one pass over the documents holds in memory; longer benchmarks take several passes.
BLOCK_BYTES = 64 << 20


@dataclass(frozen=True)
class SeedIndex:
    """Tokens of a benchmark, where its items begin, and its seed hashes in ascending order with their positions."""

    tokens: np.ndarray
    item: np.ndarray
    item_ids: np.ndarray
    hashes: np.ndarray
    at: np.ndarray
    seen: np.ndarray  # one flag per 20-bit hash prefix, to pass over most positions cheaply
    short: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)  # by length: ascending hashes of whole items, and the items


def _tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the words of a piece, A-Z lower-cased, marks left out.

    In scripts without spaces, every character is a word.
    """
    found: Words = words(piece, lower=True, split_unspaced=True)
    kind = BYTE_CLASS[piece.data[found.start]]
    kept = (kind == LETTER) | (kind == DIGIT)
    return found.hash[kept], found.doc[kept]


def _overlapping(texts: pa.Array, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of all pieces; where a text is cut, the next piece begins with the last ``shared`` tokens before the cut."""
    tokens, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for piece in pieces(texts):
        fresh = _tokens(piece)
        tokens, owner = np.concatenate([tokens, fresh[0]]), np.concatenate([owner, fresh[1]])
        yield tokens, owner
        tokens, owner = tokens[-shared:], owner[-shared:]
        kept = (owner == piece.docs[-1]) & piece.unfinished
        tokens, owner = tokens[kept], owner[kept]


def _seeds(tokens: np.ndarray, mask: str, number: int) -> np.ndarray:
    """Hash under one mask at every position where the mask fits."""
    count = len(tokens) - len(mask) + 1
    total = np.full(max(count, 0), number, np.uint64)
    for place, used in enumerate(mask):
        if used == "1" and count > 0:
            total = (total ^ tokens[place : place + count]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(31)
    return total


def _fits(owner: np.ndarray, mask: str) -> np.ndarray:
    """Positions where a mask lies within one text."""
    count = max(0, len(owner) - len(mask) + 1)
    return owner[:count] == owner[len(mask) - 1 :][:count]


def build_index(item_ids: list, texts: list[str]) -> SeedIndex:
    """Index the items of a benchmark, or of one block of it."""
    column = pa.array([f" {text or ''}  " for text in texts], pa.string())
    parts = [_tokens(piece) for piece in pieces(column)]
    tokens = np.concatenate([part[0] for part in parts]) if parts else np.zeros(0, np.uint64)
    item = np.concatenate([part[1] for part in parts]) if parts else np.zeros(0, np.int64)
    count = np.bincount(item, minlength=len(item_ids))
    hashes, at = [], []
    for number, mask in enumerate(MASKS):
        fits = np.flatnonzero(_fits(item, mask))
        fits = fits[count[item[fits]] >= SHORT]
        hashes.append(_seeds(tokens, mask, number)[fits])
        at.append(fits)
    hashes, at = np.concatenate(hashes), np.concatenate(at)
    order = np.argsort(hashes, kind="stable")
    seen = np.zeros(1 << 20, bool)
    seen[hashes >> np.uint64(44)] = True
    short = {}
    for length in range(1, SHORT):
        items = np.flatnonzero(count == length)
        if len(items):
            whole = _seeds(tokens, "1" * length, 0)[np.searchsorted(item, items)]
            by_hash = np.argsort(whole, kind="stable")
            short[length] = whole[by_hash], items[by_hash]
    return SeedIndex(tokens, item, np.array(item_ids, dtype=object), hashes[order], at[order], seen, short)


def _short_items(tokens: np.ndarray, owner: np.ndarray, index: SeedIndex) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, item) pairs where a short item stands in the text exactly and whole."""
    for length, (hashes, items) in index.short.items():
        mask = "1" * length
        here = np.flatnonzero(_fits(owner, mask))
        if length < TINY:
            here = here[np.bincount(owner)[owner[here]] == length]
        seeds = _seeds(tokens, mask, 0)[here]
        low = np.searchsorted(hashes, seeds, side="left")
        found = hashes[np.minimum(low, len(hashes) - 1)] == seeds
        # a text may repeat an item, and items may be equal
        text, first = np.unique(np.stack([owner[here[found]], low[found]]), axis=1)
        same = np.searchsorted(hashes, hashes[first], side="right") - first
        step = np.arange(same.sum()) - np.repeat(np.cumsum(same) - same, same)
        yield np.repeat(text, same), items[np.repeat(first, same) + step]


def overlaps(tokens: np.ndarray, owner: np.ndarray, index: SeedIndex, length: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(text, item) pairs with a passage in common.

    Along the diagonal of a seed hit, a window of ``length`` tokens (or the whole item, if
    shorter) around the hit must agree in at least ``similarity`` of its tokens.  Items
    shorter than a seed must be there exactly.
    """
    texts, items = [], []
    for text, item in _short_items(tokens, owner, index):
        texts.append(text)
        items.append(item)
    for number, mask in enumerate(MASKS):
        seeds = _seeds(tokens, mask, number)
        here = np.flatnonzero(index.seen[seeds >> np.uint64(44)] & _fits(owner, mask))
        low = np.searchsorted(index.hashes, seeds[here], side="left")
        high = np.searchsorted(index.hashes, seeds[here], side="right")
        here, low, high = here[high > low], low[high > low], high[high > low]
        while len(here):  # a seed may stand at several places of the benchmark: take one of each at a time
            there = index.at[low]
            good = _verify(tokens, owner, here, there, index, length, similarity)
            texts.append(owner[here[good]])
            items.append(index.item[there[good]])
            low = low + 1
            more = low < high
            here, low, high = here[more], low[more], high[more]
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1)
    return pairs[0], pairs[1]


def _verify(tokens, owner, here, there, index: SeedIndex, length: int, similarity: float) -> np.ndarray:
    """Whether some window around each hit agrees well enough."""
    first = np.searchsorted(index.item, index.item[there], side="left")
    size = np.searchsorted(index.item, index.item[there], side="right") - first
    good = np.zeros(len(here), bool)
    for low in range(0, len(here), 1 << 16):
        part = slice(low, low + (1 << 16))
        steps = np.arange(-length + 1, length + SPAN)
        a, b = here[part, None] + steps, there[part, None] + steps
        inside = (a >= 0) & (a < len(tokens)) & (b >= first[part, None]) & (b < (first + size)[part, None])
        a, b = np.clip(a, 0, len(tokens) - 1), np.clip(b, 0, len(index.tokens) - 1)
        same = inside & (owner[a] == owner[here[part]][:, None]) & (tokens[a] == index.tokens[b])
        sums = np.concatenate([np.zeros((len(same), 1), np.int32), np.cumsum(same, axis=1, dtype=np.int32)], axis=1)
        need = np.minimum(size[part], length)
        for window in np.unique(need):
            rows = need == window
            best = (sums[rows, window:] - sums[rows, :-window]).max(axis=1)
            good[low + np.flatnonzero(rows)] = best >= np.ceil(similarity * window - 1e-9)
    return good


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", length: int = 13,
               similarity: float = 0.8, keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``benchmark_items``, the sorted distinct ids of the benchmark items that each document shares a passage with.

    A passage is ``length`` tokens in a row of which ``similarity`` agree, or the whole item
    if it is shorter.  Items of fewer than eight tokens must be there exactly, and items of one
    or two tokens must be all that a document has.  Items without id, text or any token are
    left out.  The array is empty for clean documents and for null or empty texts.  ``keep``
    names the other columns to return.

    The benchmark is held in memory one block of about ``block_bytes`` at a time.  Every block
    takes a pass over the documents, whose hits are stored before the next block is read.
    """
    items = benchmark.where(F.col(item_id).isNotNull() & F.col("text").isNotNull()).select(
        F.col(item_id).cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    names = [name for name in (docs.columns if keep is None else keep) if name != "benchmark_items"]
    if blocks == 1:
        return _search_block(docs, text, items, length, similarity, names)
    own = F.xxhash64(F.col(text))
    texts = docs.select(own.alias("own"), F.col(text).alias("text"))
    hits = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        found = _search_block(texts, "text", part, length, similarity, ["own"])
        found = found.select("own", F.explode("benchmark_items").alias("item")).distinct().checkpoint()
        hits = found if hits is None else hits.union(found)
    listed = hits.groupBy("own").agg(F.array_sort(F.collect_set("item")).alias("_items")).withColumnRenamed("own", "_hit")
    return docs.select(*names, own.alias("_own")).join(listed, F.col("_own") == F.col("_hit"), "left").select(
        *names, F.coalesce("_items", F.array().cast("array<string>")).alias("benchmark_items"))


def _search_block(docs: DataFrame, text: str, items: DataFrame, length: int, similarity: float, keep: list[str]) -> DataFrame:
    """Search all documents for the items of one block."""
    rows = items.orderBy("id", "text").collect()
    shared = docs.sparkSession.sparkContext.broadcast(build_index([row["id"] for row in rows], [row["text"] for row in rows]))

    def compute(texts: pa.Array) -> list:
        hits: list[set[str]] = [set() for _ in range(len(texts))]
        for tokens, owner in _overlapping(texts, length + SPAN):
            for row, item in zip(*overlaps(tokens, owner, shared.value, length, similarity)):
                hits[row].add(shared.value.item_ids[item])
        return [pa.array([sorted(hit) for hit in hits], pa.list_(pa.string()))]

    return add_text_columns(docs, padded(F.col(text)), "benchmark_items array<string>", compute, keep)
