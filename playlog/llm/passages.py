"""Remove repeated word passages, found by relative Lempel-Ziv parsing.

Texts are factored greedily against indexed blocks of reference text: a factor
is the longest run from its first word that the block also holds elsewhere.
Factors of at least the window length are duplicates. A window that no factor
holds whole lies across a factor's end, and is looked up in the index by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm import repeats

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def word_numbers(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


class Index:
    """The suffixes of the texts of a block, in order by their first words, at least ``window`` of them."""

    def __init__(self, block: np.ndarray, ends: np.ndarray, window: int):
        self.stops = np.repeat(ends, np.diff(ends, prepend=0))
        at = np.arange(len(block))
        self.ranks = {1: self._numbered(block)}
        while (size := max(self.ranks)) < window:
            rank = self.ranks[size]
            following = np.where(at + size < self.stops, rank[np.minimum(at + size, len(block) - 1)], 0)
            self.ranks[2 * size] = self._numbered(rank.astype(np.int64) * (len(block) + 1) + following)
        self.order = np.argsort(self.ranks[size], kind="stable")
        self.place = np.empty(len(block), dtype=np.int64)
        self.place[self.order] = at

    @staticmethod
    def _numbered(keys: np.ndarray) -> np.ndarray:
        """Numbers from 1, in the order of the keys; small ones, as there is an array for every size."""
        return np.unique(keys, return_inverse=True)[1].astype(np.int32) + np.int32(1)

    def _shared(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(one), dtype=np.int64)
        most = np.minimum(self.stops[one] - one, self.stops[two] - two)
        for size, rank in sorted(self.ranks.items(), reverse=True):
            fits = np.flatnonzero(shared + size <= most)
            same = rank[one[fits] + shared[fits]] == rank[two[fits] + shared[fits]]
            shared[fits[same]] += size
        return shared

    def longest(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Source and length of the longest match elsewhere, counted up to twice the window or so."""
        place = self.place[at]
        found = []
        for step in (-1, 1):
            other = self.order[np.clip(place + step, 0, len(self.order) - 1)]
            found.append((other, np.where(other == at, 0, self._shared(at, other))))
        (a, n), (b, m) = found
        return np.where(n >= m, a, b), np.maximum(n, m)


def factors(index: Index, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, source, length)`` of the greedy factors of the texts that begin at ``heads``.

    A word that occurs nowhere else is a factor of length 0.
    """
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    stops = index.stops[heads]
    while len(heads):
        source, length = index.longest(heads)
        found.append((heads, source, length))
        heads = heads + np.maximum(length, 1)
        heads, stops = heads[heads < stops], stops[heads < stops]
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _repeated(block: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    index = Index(block, ends, window)
    sizes = np.diff(ends, prepend=0)
    starts, _, lengths = factors(index, (ends - sizes)[sizes > 0])
    whole = np.maximum(lengths - window + 1, 0)
    change = np.zeros(len(block) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + whole, -1)
    out = np.cumsum(change[:-1]) > 0
    across = np.flatnonzero(~out & (np.arange(len(block)) + window <= index.stops))
    across = np.setdiff1d(across, starts, assume_unique=True)  # a short factor's own start has no longer match
    out[across] = index.longest(across)[1] >= window
    return out


def _without(text: bytes, spans, window: int) -> tuple[int, int, bytes]:
    """Number of words, of words in ``spans``, and the other words joined by spaces; no object is made for each word."""
    letters = np.frombuffer(text + b" ", dtype=np.uint8).copy()
    white = (letters == 32) | ((letters >= 9) & (letters <= 13))
    edges = np.flatnonzero(np.diff(white, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    gone = repeats.covered(spans, len(starts), window)
    letters[ends] = 32
    change = np.zeros(len(letters) + 1, dtype=np.int8)
    change[starts[~gone]] += 1
    change[ends[~gone] + 1] -= 1
    kept = letters[np.cumsum(change[:-1], dtype=np.int8) > 0]
    return len(starts), int(gone.sum()), kept[:-1].tobytes()


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept`` for every document.

    Removes each word in a passage of ``window`` words that also starts
    elsewhere, in the same document or another. ``kept`` is the rest, joined by
    single spaces. A null text has no words.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    marked = repeats.spans(texts, word_numbers, _repeated, window, gram)

    @F.pandas_udf("n_words long, n_removed long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, listed in zip(texts, spans, strict=True):
            out.append(_without(text, listed, window))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return marked.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
