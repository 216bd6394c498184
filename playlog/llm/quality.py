"""Quality scores from positive-unlabelled learning.

Trusted good documents are the positives; all other text is unlabelled, a blend
of good and bad in which the share of good ones, the class prior, is estimated.
The classifier minimises the non-negative unbiased risk: the loss on positives
weighted by the prior, plus the loss that unlabelled text has as negatives less
what its good part would cause, never taken below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
"""Most positives, and most unlabelled documents, that a fit reads."""

_CLASSES = 8
_BYTE_CLASS = np.full(256, 6, dtype=np.uint8)  # punctuation and symbols
_BYTE_CLASS[128:] = 7
_BYTE_CLASS[ord("a") : ord("z") + 1] = 0
_BYTE_CLASS[ord("A") : ord("Z") + 1] = 1
_BYTE_CLASS[ord("0") : ord("9") + 1] = 2
_BYTE_CLASS[[ord(" "), ord("\t"), ord("\r")]] = 3
_BYTE_CLASS[ord("\n")] = 4
_BYTE_CLASS[[ord(c) for c in ".,;:'\"?-"]] = 5
N_FEATURES = _CLASSES**2 + 5


def features(text: bytes) -> np.ndarray:
    """Shares of byte-class pairs, then length and how much of the text repeats."""
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if not text:
        return out
    kinds = _BYTE_CLASS[np.frombuffer(text, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * _CLASSES + kinds[1:], minlength=_CLASSES**2)
    out[: _CLASSES**2] = np.sqrt(pairs / max(1, len(kinds) - 1))
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    out[-5:] = (
        1.0,
        np.log1p(len(words)) / 10,
        len(set(words)) / max(1, len(words)) ** 0.8,
        len(set(lines)) / max(1, len(lines)),
        min(1.0, len(text) / max(1, len(words)) / 20),
    )
    return out


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that a document is good."""
        return 1 / (1 + np.exp(-(((rows - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1])))


def fit_rows(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05) -> Model:
    """Fit a logistic model to feature rows by the non-negative risk (Adam, fixed start)."""
    both = np.concatenate([positive, unlabelled]).astype(np.float64)
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    good, rest = ((np.c_[(x - mean) / scale, np.ones(len(x))]) for x in (positive, unlabelled))
    w = np.zeros(good.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p_good, p_rest = 1 / (1 + np.exp(-good @ w)), 1 / (1 + np.exp(-rest @ w))
        as_positive = -prior * good.T @ (1 - p_good) / len(good)
        as_negative = rest.T @ p_rest / len(rest) - prior * good.T @ p_good / len(good)
        risk = -np.log1p(-np.minimum(p_rest, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        # Below zero the model has begun to memorise: step back up instead.
        slope = as_positive + as_negative if risk >= 0 else -as_negative
        slope[:-1] += 1e-3 * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, w)


def fit(docs: DataFrame, positives: DataFrame, prior: float, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``rows`` documents of each kind, those with the smallest id hashes.

    ``docs`` has ``doc_id`` and ``text``, ``positives`` the ``doc_id`` of trusted
    documents; all others are unlabelled. Only ids are joined and sorted: the
    chosen ones, ``rows`` at most, are sent to the texts. Only features reach the driver.
    Without any positive or unlabelled document every score equals the prior.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    def sample(how: str) -> np.ndarray:
        ids = docs.select("doc_id").join(positives.select("doc_id"), "doc_id", how)
        chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        texts = docs.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select(
            "doc_id", encoded(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("row")
        )
        got = sorted((r["doc_id"] is None, r["doc_id"], bytes(r["row"])) for r in texts.collect())
        return np.frombuffer(b"".join(r[2] for r in got), dtype=np.float32).reshape(-1, N_FEATURES)

    good, rest = sample("left_semi"), sample("left_anti")
    if not len(good) or not len(rest):
        share = min(max(prior, 1e-6), 1 - 1e-6)
        flat = np.zeros(N_FEATURES)
        return Model(flat, flat + 1, np.r_[flat, np.log(share / (1 - share))])
    return fit_rows(good, rest, prior)


def score(text: Column, model: Model) -> Column:
    """Probability that a text is good; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([features(t) for t in texts])))

    return scored(F.coalesce(text, F.lit("")).cast("binary"))
