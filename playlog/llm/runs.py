"""Find stretches of words that repeat themselves, such as looping generated text.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that no neighbouring word extends. A text is read once, word by
word. Earlier occurrences of what was just read start lags; every active lag
grows by one match a word, and a lag whose matches end after enough words emits
its run at once.

Frequent words have too many earlier occurrences to start a lag for each. So a
lag between m and 2m starts only where the last m words occurred that far back,
for m = 1, 2, 4 and so on, and only at the three nearest places. That loses no
run: m words without a period of m/2 or less can't recur more often within 2m
words, and a run whose smallest period is m or more has such words in it. What
a lag had matched before it started is counted back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
"""Shortest run, in words."""
MIN_REPEATS = 3
"""Shortest run, in periods."""
GRAM = 8
"""Every run holds some so many words twice; a text that doesn't is done with."""

Run = tuple[int, int, int]


def _may_repeat(words: list[bytes]) -> bool:
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = len(words) - GRAM + 1
    grams = codes[:size].copy()
    for i in range(1, GRAM):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += codes[i : size + i]
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def _starts(codes: np.ndarray) -> list[Run]:
    """``(word, lag, matches)`` wherever earlier occurrences start a lag, by word."""
    found = []
    grams, m = codes, 1  # grams[i] numbers the m words from i on
    while MIN_REPEATS * m <= len(codes):
        order = np.argsort(grams, kind="stable")
        ranked = grams[order]
        if not (ranked[1:] == ranked[:-1]).any():
            break
        for back in (1, 2, 3):
            lag = order[back:] - order[:-back]
            fits = (ranked[back:] == ranked[:-back]) & (lag >= m) & (lag < 2 * m)
            last, lag = order[back:][fits] + m - 1, lag[fits]
            by_lag = np.lexsort((last, lag))
            last, lag = last[by_lag], lag[by_lag]
            new = np.ones(len(last), bool)  # a lag started one word earlier is active still
            new[1:] = (np.diff(last) != 1) | (np.diff(lag) != 0)
            found += [(i, p, m) for i, p in zip(last[new].tolist(), lag[new].tolist())]
        pairs = grams[:-m].astype(np.int64) * len(codes) + grams[m:]
        grams, m = np.unique(pairs, return_inverse=True)[1], 2 * m
    return sorted(found)


def find_runs(words: list[bytes]) -> list[Run]:
    """``(start, length, period)`` of every run, by start and then period."""
    n = len(words)
    if n < MIN_WORDS or not _may_repeat(words):
        return []
    codes = pd.factorize(np.array(words, dtype=object))[0]
    starts = [*_starts(codes), (n, 0, 0)]
    codes = codes.tolist()
    periods: dict[tuple[int, int], int] = {}
    active: dict[int, int] = {}
    upcoming, i = 0, starts[0][0]
    while i < n or active:
        for lag in [lag for lag in active if i == n or codes[i] != codes[i - lag]]:
            length = active.pop(lag) + lag
            if length >= max(MIN_WORDS, MIN_REPEATS * lag):
                # Multiples of the period span the same stretch.
                stretch = (i - length, length)
                periods[stretch] = min(lag, periods.get(stretch, lag))
        for lag in active:
            active[lag] += 1
        while starts[upcoming][0] == i < n:
            _, lag, matches = starts[upcoming]
            if lag not in active:
                while i - matches >= lag and codes[i - matches] == codes[i - matches - lag]:
                    matches += 1
                active[lag] = matches
            upcoming += 1
        i = i + 1 if active else starts[upcoming][0]
    return sorted((start, length, lag) for (start, length), lag in periods.items())


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, repeats in zip(words, np.cumsum(change).tolist()) if not repeats]


def periodic_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``runs`` and the text without them, ``kept``.

    Words are what spaces, tabs and line breaks separate, numbered from 0. Runs
    come by start and then period. ``kept`` has the first period of each run and
    all words outside, joined by one space. A null or empty text has no words
    and no runs. Repeated rows each get their result.
    """

    @F.pandas_udf("struct<runs:array<struct<start:long,length:long,period:long>>,kept:string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.encode().split()
            runs = find_runs(words)
            rows.append((runs, b" ".join(collapse(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["runs", "kept"])

    result = docs.select(
        *(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)), found(F.coalesce(F.col(text), F.lit(""))).alias("found")
    )
    return result.select(*(F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)), "found.*")


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then that of the shortest period."""

    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)
