"""Find credentials in texts: fixed patterns plus character Markov models.

Patterns catch assignments (``token = "..."``), access-key ids and long hex
runs. Two first-order Markov chains over characters, one of random strings and
one of ordinary identifiers, then judge every other long token by the
logarithm of their likelihood ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_ASSIGNED = re.compile(r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]""")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
MIN_VALUE = 6
"""Shortest assigned value that counts as a secret."""
MIN_LENGTH = 20
"""Shortest token that the Markov models judge."""
MIN_RATIO = 15.0
"""Log-likelihood ratio from which a token counts as random."""

SPANS = "array<struct<kind:string,start:int,end:int>>"
_CODES = np.full(128, len(ALPHABET), dtype=np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, rank of the kind, end, value)`` of every pattern match, sorted by start and kind."""
    found = []
    if _ASSIGNED.search(text):
        found += [
            (m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE
        ]
    # Both other kinds lie within one unbroken word, and long words are rare.
    words = " ".join([w for w in text.split() if len(w) >= 20])
    if words:
        for rank, pattern in ((1, ACCESS), (2, HEX)):
            if pattern.search(words):
                found += [(m.start(), rank, m.end(), m[0]) for m in pattern.finditer(text)]
    return sorted(found)


def _other_tokens(text: str, taken: list[tuple[int, int, str, str]], shortest: int) -> Iterator[re.Match]:
    for match in TOKEN.finditer(text):
        if match.end() - match.start() >= shortest and not any(
            s < match.end() and match.start() < e for s, _, e, _ in taken
        ):
            yield match


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Training rows ``(value, random)`` from a corpus.

    Values that the patterns find are random; every other long token of the
    same alphabet is an ordinary identifier.
    """

    @F.pandas_udf("array<struct<value:string,random:boolean>>")
    def samples(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            taken = pattern_spans(t)
            words = " ".join([w for w in t.split() if len(w) >= 12])
            ordinary = TOKEN.findall(words) if not taken else [m[0] for m in _other_tokens(t, taken, 12)]
            out.append([(v, True) for *_, v in taken] + [(v, False) for v in ordinary])
        return pd.Series(out)

    return docs.select(F.inline(samples(F.coalesce(F.col(text), F.lit("")))))


def train(samples: DataFrame) -> np.ndarray:
    """Log ratio of the two chains' transition probabilities, by character pair.

    ``samples`` has ``value`` and ``random``. Transitions are counted in Spark;
    the driver gets at most one row per class and pair of alphabet characters.
    A class without samples counts as uniform.
    """
    step = F.explode(F.expr("transform(sequence(1, length(value) - 1), i -> substr(value, i, 2))"))
    known = samples.where(F.col("value").rlike(r"^[A-Za-z0-9+/_=.-]{2,}\z"))
    size = len(ALPHABET) + 1
    counts = np.ones((2, size, size))
    for row in known.select("random", step.alias("pair")).groupBy("random", "pair").count().collect():
        counts[int(row["random"]), _CODES[ord(row["pair"][0])], _CODES[ord(row["pair"][1])]] += row["count"]
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chance[1] - chance[0]


def log_ratio(ratios: np.ndarray, token: str) -> float:
    codes = _CODES[np.frombuffer(token.encode("ascii"), dtype=np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].sum())


def secret_spans(text: Column, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> Column:
    """All secrets of a text as an array of ``(kind, start, end)``.

    Positions are code points, the end exclusive, ordered by start and then
    kind: assign, access, hex, random. A null or empty text has none.
    """
    kinds = ("assign", "access", "hex", "random")

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            found = pattern_spans(t)
            words = " ".join([w for w in t.split() if len(w) >= MIN_LENGTH])
            if any(
                len(w) >= MIN_LENGTH and log_ratio(ratios, w) >= min_ratio for w in TOKEN.findall(words)
            ):
                found += [
                    (m.start(), 3, m.end(), m[0])
                    for m in _other_tokens(t, found, MIN_LENGTH)
                    if log_ratio(ratios, m[0]) >= min_ratio
                ]
            out.append([(kinds[k], s, e) for s, k, e, _ in sorted(found)])
        return pd.Series(out)

    return spans(F.coalesce(text, F.lit("")))
