"""Remove repeated byte strings, found with suffix arrays.

Texts are cut into phrases where the bytes themselves say so, and the phrase
sequences are suffix-sorted in linear time by grouping: suffixes are grouped by
their Lyndon prefix, the groups are refined from the largest down by pointers to
the previous smaller suffix, and the order is then read off group by group.
Phrases are numbered by their bytes, so this is also the order of the bytes.
Suffixes that share enough bytes stand next to each other in it; strings that
begin shortly before them repeat if the bytes up to there agree as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm import repeats

WINDOW_BYTES = 200
ANCHOR_BYTES = 32
CUT_BYTES = 8
"""Bytes that decide whether a phrase begins with them. Phrases overlap by as many, so none is the beginning of another."""
PHRASE_BYTES = 32
"""Expected length of a phrase; a power of 2."""


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in ascending order.

    The last symbol must be smaller than all others. ``group`` holds the first
    place of a suffix's group and ``before`` the previous suffix of a smaller
    group, which is final once the suffix's own group has been processed.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    sizes = np.diff(np.append(first, n))
    groups = np.empty(n, dtype=np.int64)
    groups[order] = np.repeat(first, sizes)
    places = np.empty(n, dtype=np.int64)
    places[order] = np.arange(n)
    size = np.zeros(n, dtype=np.int64)
    size[first] = sizes
    order, group, place, size = order.tolist(), groups.tolist(), places.tolist(), size.tolist()
    before = [-1] * n

    def split(members: list[int], old: int) -> None:
        """Take suffixes out of their group and make them the next larger one."""
        left = size[old] - len(members)
        at = old + size[old]
        for j in members:
            at -= 1
            other, there = order[at], place[j]
            order[there], place[other] = other, there
            order[at], place[j] = j, at
        size[old] = left
        size[old + left] = len(members)
        for j in members:
            group[j] = old + left

    end = n
    while end:
        here = group[order[end - 1]]
        counts: dict[int, int] = {}
        for i in sorted(order[here:end]) if end - here > 1 else order[here:end]:
            j = i - 1
            while j >= 0 and group[j] >= here:
                j = before[j]
            before[i] = j
            if j >= 0:
                counts[j] = counts.get(j, 0) + 1
        end = here
        if len(counts) == 1:
            ((j, _),) = counts.items()
            if size[group[j]] > 1:
                split([j], group[j])
            continue
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in counts.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for (_, old), members in sorted(moves.items()):
            split(members, old)

    out, free, done = [0] * n, list(range(n)), [False] * n
    if n:
        out[0], done[n - 1] = n - 1, True
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not done[j]:
            done[j] = True
            here = group[j]
            out[free[here]] = j
            free[here] += 1
            j = before[j]
    return np.array(out, dtype=np.int64)


def _phrase_numbers(block: np.ndarray, stops: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers from 2 for the phrases that begin at ``starts``, in the order of their bytes."""
    following = np.append(starts[1:] + CUT_BYTES, len(block))
    raw = block.tobytes()
    phrases = [raw[a:b] for a, b in zip(starts.tolist(), np.minimum(following, stops[starts]).tolist(), strict=True)]
    numbers = {phrase: i for i, phrase in enumerate(sorted(set(phrases)), 2)}
    return np.fromiter(map(numbers.__getitem__, phrases), dtype=np.int64, count=len(phrases))


def _in_order(stretches: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The places of ``numbers`` in the order of the suffixes from there to the ends of their stretches."""
    last = np.flatnonzero(np.diff(stretches, append=-1)) + 1
    sequence = np.append(np.insert(numbers, last, 1), 0)
    places = np.insert(np.arange(len(numbers)), last, -1)
    order = places[suffix_array(sequence)[1:]]
    return order[order >= 0]


def _shared_bytes(levels: dict[int, np.ndarray], stops: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes from ``one`` and ``two`` share, counted up to twice the largest level."""
    shared = np.zeros(len(one), dtype=np.int64)
    most = np.minimum(stops[one] - one, stops[two] - two)
    for size, hashes in sorted(levels.items(), reverse=True):
        fits = np.flatnonzero(shared + size <= most)
        same = hashes[one[fits] + shared[fits]] == hashes[two[fits] + shared[fits]]
        shared[fits[same]] += size
    return shared


def _repeated(block: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Whether the window from each byte also starts elsewhere in the block."""
    out = np.zeros(len(block), dtype=bool)
    stops = np.repeat(ends, np.diff(ends, prepend=0))
    levels = {1: repeats.wide(block)}
    while 2 * max(levels) <= min(window, len(block)):
        size = max(levels)
        levels[2 * size] = repeats.blend(levels[size][:-size], levels[size][size:])

    def read(starts: np.ndarray, before: np.ndarray, numbers: np.ndarray, stretches: np.ndarray) -> None:
        """Mark the repeated ones of the windows that begin at ``starts`` or up to ``before`` bytes earlier."""
        order = _in_order(stretches, numbers)
        at, before = starts[order], before[order]
        shared = np.append(0, _shared_bytes(levels, stops, at[:-1], at[1:]))
        earlier = np.zeros(len(at), dtype=np.uint64)  # hash of the bytes between window and suffix
        for ahead in range(window):
            group = np.cumsum(shared < window - ahead)
            inside = np.flatnonzero((at - ahead + window <= stops[at]) & (np.bincount(group)[group] > 1))
            _, kind, times = np.unique(
                repeats.blend(group[inside].astype(np.uint64), earlier[inside]), return_inverse=True, return_counts=True
            )
            out[at[inside[times[kind] > 1]] - ahead] = True
            kept = np.flatnonzero(before > ahead)
            if not len(kept):
                break
            shared = np.minimum.reduceat(shared[: kept[-1] + 1], np.append(0, kept[:-1] + 1))
            at, before = at[kept], before[kept]
            earlier = repeats.blend(earlier[kept], levels[1][at - ahead - 1])

    windows = np.flatnonzero(np.arange(len(block)) + window <= stops)
    if CUT_BYTES in levels and window >= CUT_BYTES:
        starts = np.flatnonzero(levels[CUT_BYTES] & np.uint64(PHRASE_BYTES - 1) == 0)
        starts = starts[starts + CUT_BYTES <= stops[starts]]
        if len(starts):
            begins = stops[starts] - np.diff(ends, prepend=0)[np.searchsorted(ends, starts, side="right")]
            before = starts - np.maximum(np.append(-1, starts[:-1]) + 1, begins)
            read(starts, np.minimum(before, window - CUT_BYTES), _phrase_numbers(block, stops, starts), stops[starts])
            following = np.append(starts, len(block) + window)[np.searchsorted(starts, windows)]
            windows = windows[following + CUT_BYTES > windows + window]
    if len(windows):  # no phrase begins in these: sort their bytes
        change = np.zeros(len(block) + 1, dtype=np.int64)
        np.add.at(change, windows, 1)
        np.add.at(change, windows + window, -1)
        starts = np.flatnonzero(np.cumsum(change[:-1]))
        apart = (np.diff(starts, prepend=-2) != 1) | (np.diff(stops[starts], prepend=-1) != 0)
        read(starts, np.zeros(len(starts), dtype=np.int64), block[starts].astype(np.int64) + 2, np.cumsum(apart))
    return out


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = ANCHOR_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` for every document.

    Removes each byte in a string of ``window`` bytes that also starts
    elsewhere, in the same document or another, overlaps included. ``n_spans``
    counts the removed runs and ``kept`` is the rest. A null text counts as
    empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    marked = repeats.spans(texts, lambda t: np.frombuffer(t, dtype=np.uint8), _repeated, window, gram)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, listed in zip(texts, spans, strict=True):
            gone = repeats.covered(listed, len(text), window)
            runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((len(text), int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return marked.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
