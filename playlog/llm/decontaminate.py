"""Find documents that contain benchmark items, by greedy string tiling.

Five-word seeds that a document shares with an item are looked up first. For
each such pair the longest common run of words not yet used is marked, again
and again, until only runs under five words remain. The marked runs are tiles;
the share of the item they cover tells a leak even if its parts were reordered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_WORDS = 500_000
"""Most words of benchmark text that a pass over the documents holds in memory."""

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_CLEAN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
_OVERLAPS = "array<struct<item_id:long,coverage:double,tiles:int,words:int>>"


def words_of(text: bytes) -> list[bytes]:
    """Words without ASCII case and punctuation."""
    return text.translate(_CLEAN).split()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Rolling:
    """Karp-Rabin hashes, modulo 2**64, of windows of any length."""

    def __init__(self, ids: np.ndarray):
        spread = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        spread ^= spread >> np.uint64(31)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread * _powers(_BASE, len(ids)), dtype=np.uint64)])
        self.back = _powers(_INVERSE, len(ids) + 1)

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.back[starts]


def _free(used: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows that hold no used word."""
    sums = np.concatenate([[0], np.cumsum(used)])
    return np.flatnonzero(sums[length:] == sums[: len(sums) - length]) if length <= len(used) else np.zeros(0, int)


def tile(doc: np.ndarray, item: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles ``(start in doc, start in item, length)``, longest first. Words are ids; -1 matches nothing."""
    rolled = (_Rolling(doc), _Rolling(item))
    used = (doc < 0, item < 0)
    found: list[tuple[int, int, int]] = []

    def common(length: int):
        starts = [_free(u, length) for u in used]
        hashes = [r.windows(s, length) for r, s in zip(rolled, starts, strict=True)]
        hit = np.isin(hashes[1], hashes[0])
        return (starts, hashes, hit) if hit.any() else None

    longest = min(len(doc), len(item))
    while longest >= shortest and common(shortest):
        low, high = shortest, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        longest = low
        starts, hashes, hit = common(longest)
        places: dict[int, list[int]] = {}
        there = np.isin(hashes[0], hashes[1][hit])
        for h, at in zip(hashes[0][there].tolist(), starts[0][there].tolist(), strict=True):
            places.setdefault(h, []).append(at)
        marked = False
        for h, at in zip(hashes[1][hit].tolist(), starts[1][hit].tolist(), strict=True):
            if used[1][at : at + longest].any():
                continue
            while places[h]:
                there = places[h].pop(0)
                if not used[0][there : there + longest].any() and np.array_equal(
                    doc[there : there + longest], item[at : at + longest]
                ):
                    for side, start in ((0, there), (1, at)):
                        used[side][start : start + longest] = True
                    found.append((there, at, longest))
                    marked = True
                    break
        if not marked:  # only hashes agreed
            longest -= 1
    return found


class Index:
    """Words and seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.words: dict[bytes, int] = {}
        self.items = [
            np.array([self.words.setdefault(w, len(self.words)) for w in words_of(t)], dtype=np.int64) for _, t in items
        ]
        seeds = [_Rolling(x).windows(np.arange(max(0, len(x) - SEED_WORDS + 1)), SEED_WORDS) for x in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        flat = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(flat, kind="stable")
        self.seeds, self.owner = flat[order], owner[order]

    def overlaps(self, text: bytes, least: float) -> list[tuple[int, float, int, int]]:
        """``(item_id, coverage, tiles, words)`` of the items covered by at least ``least``."""
        get = self.words.get
        doc = np.array([get(w, -1) for w in words_of(text)], dtype=np.int64)
        starts = _free(doc < 0, SEED_WORDS)
        if not len(starts) or not len(self.seeds):
            return []
        hashes = _Rolling(doc).windows(starts, SEED_WORDS)
        first, last = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, side="right")
        shared = starts[last > first]
        if not len(shared):
            return []
        # Only words under a shared seed can be in a tile; the word after each run of them is a break.
        under = np.zeros(len(doc) + SEED_WORDS + 1, dtype=bool)
        for i in range(SEED_WORDS):
            under[shared + i] = True
        keep = np.flatnonzero(under | np.concatenate([[False], under[:-1]]))
        part = np.where(under[keep], np.append(doc, np.full(SEED_WORDS + 1, -1))[keep], -1)
        pairs = np.unique(np.stack([first[last > first], last[last > first]]), axis=1).T
        items = np.unique(np.concatenate([self.owner[a:b] for a, b in pairs]))
        out = []
        for i in items.tolist():
            tiles = tile(part, self.items[i])
            covered = sum(n for *_, n in tiles)
            if covered >= least * len(self.items[i]):
                out.append((self.ids[i], covered / len(self.items[i]), len(tiles), covered))
        return out


def _blocks(benchmark: DataFrame, most: int) -> Iterator[Index]:
    """The items in turn, in blocks of at most ``most`` words or one item."""
    block, size = [], 0
    texts = benchmark.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    for row in texts.toLocalIterator():
        n = len(words_of(row["text"]))
        if block and size + n > most:
            yield Index(block)
            block, size = [], 0
        block.append((row["item_id"], bytes(row["text"])))
        size += n
    if block:
        yield Index(block)


def _overlaps(text: Column, index: Index, least: float) -> Column:
    @F.pandas_udf(_OVERLAPS)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([index.overlaps(t, least) for t in texts], dtype=object)

    return found(F.coalesce(text, F.lit("")).cast("binary"))


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles, words)`` for each item that a document covers.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    The benchmark is compared in blocks of bounded size, each with every
    document, without a shuffle. Null texts count as empty; items of fewer than
    five words have no seed and are never found.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double, tiles int, words int")
    for index in _blocks(benchmark, block_words):
        out = out.unionByName(docs.select("doc_id", F.inline(_overlaps(F.col("text"), index, least))))
    return out


def clean(docs: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents, with all their columns, that cover no benchmark item."""
    for index in _blocks(benchmark, block_words):
        docs = docs.where(F.size(_overlaps(F.col("text"), index, least)) == 0)
    return docs
