"""Passages of a fixed length that occur more than once in a corpus.

A text is a sequence of symbols, bytes or words. Every window of it is filed
under its anchor, the run of symbols in the window with the smallest hash, so
equal windows meet wherever they are. Neighbouring windows with one anchor form
a region. Where an anchor occurs again, the symbols of its regions are gathered,
those of equal regions once, and compared by the method of the caller.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.common import stored

SLICE = 1 << 17
"""Symbols that are hashed together, unless one text is longer."""
BLOCK_REGIONS = 4_000
"""Expected regions in a block that is compared in one piece."""
CHUNK_REGIONS = 20_000
"""Regions of one anchor from which its group is cut, each two parts compared together."""

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def blend(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the pair ``(a, b)``."""
    out = a * _A
    out += b
    out ^= out >> np.uint64(29)
    out *= _B
    out ^= out >> _HALF
    return out


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` symbols, built by doubling."""
    out, width = symbols, 1
    while 2 * width <= size:
        out, width = blend(out[:-width], out[width:]), 2 * width
    rest = size - width
    return blend(out[: len(out) - rest], out[rest:]) if rest else out


_BYTES = blend(np.arange(256, dtype=np.uint64) + np.uint64(1), np.full(256, 7, dtype=np.uint64))


def wide(symbols: np.ndarray) -> np.ndarray:
    """Symbols as 64-bit numbers; bytes are spread over that range."""
    return _BYTES[symbols] if symbols.dtype == np.uint8 else symbols


def regions(symbols: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """``(start, windows, anchor, region)`` of all regions of several texts laid end to end."""
    if len(symbols) < window:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    symbols = wide(symbols)
    grams, whole = window_hashes(symbols, gram), window_hashes(symbols, window)
    # The place in the lower half makes the first of equal grams the smallest.
    least = (grams >> _HALF << _HALF) | np.arange(len(grams), dtype=np.uint64)
    width, reach = 1, window - gram + 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if reach > width:
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(len(place)), side="right")
    inside = np.arange(len(place)) + window <= ends[text]
    fresh = np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]])
    starts = np.flatnonzero(fresh & inside)
    stops = np.flatnonzero(np.concatenate([fresh[1:] | ~inside[1:], [True]]) & inside)
    name = blend(blend(whole[starts], whole[stops]), (stops - starts).astype(np.uint64))
    return starts, stops - starts + 1, grams[place[starts]], name


def _slices(texts: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield first, i
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, len(texts)


def _joined(rows: DataFrame, few: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` joined to ``few``, whose ``n`` says how many of ``total`` rows have a key.

    Keys of more than a thousandth of the rows, which are under a thousand, are
    broadcast, so their rows aren't gathered in one task.
    """
    often = F.col("n") > total / 1000
    common = F.broadcast(few.where(often).drop("n"))
    rare = rows.join(F.broadcast(few.where(often).select(keys).distinct()), keys, "left_anti")
    return rows.join(common, keys).unionByName(rare.join(few.where(~often).drop("n"), keys))


def spans(
    docs: DataFrame,
    symbols: Callable[[bytes], np.ndarray],
    compare: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    window: int,
    gram: int,
) -> DataFrame:
    """``docs`` with ``spans``: starts and lengths, in windows, of all repeated ones.

    ``docs`` has ``doc_id`` and ``text`` as binary without nulls. ``symbols``
    turns a text into bytes or 64-bit numbers, equal for equal symbols. ``compare`` gets
    the symbols of many regions laid end to end, their ends and the window; it
    tells for every position whether the window from there also starts
    elsewhere in the block. Groups of equal regions are counted before the
    shuffle and represented by one of them, which stands in its block twice. Texts are told apart by a 64-bit
    hash of id and text.
    """

    kind = symbols(b"").dtype

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [symbols(t) for t in batch["text"]]
            keys = batch["_doc"].to_numpy()
            for a, b in _slices(texts):
                ends = np.cumsum([len(t) for t in texts[a:b]])
                start, n, anchor, region = regions(np.concatenate(texts[a:b]), ends, window, gram)
                text = np.searchsorted(ends, start, side="right")
                yield pd.DataFrame(
                    {
                        "_doc": keys[a:b][text],
                        "anchor": anchor.view(np.int64),
                        "region": region.view(np.int64),
                        "start": (start - np.concatenate([[0], ends])[text]).astype(np.int32),
                        "windows": n.astype(np.int32),
                    }
                )

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_doc"))
    found = stored(keyed.mapInPandas(find, "_doc long, anchor long, region long, start int, windows int"), "regions")
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors")
    shared = stored(_joined(found, anchors, ["anchor"], found.count()), "shared")
    kinds = stored(
        shared.groupBy("anchor", "region").agg(
            F.count("*").alias("n"), F.min(F.struct("_doc", "start", "windows")).alias("one")
        ),
        "kinds",
    )

    # Gather the symbols of one region of each kind, by way of the texts.
    count = kinds.count()
    parts = kinds.groupBy("anchor").agg(F.count("*").alias("n")).withColumn("parts", F.ceil(F.col("n") / CHUNK_REGIONS).cast("int"))
    wanted = (
        _joined(kinds, parts, ["anchor"], count)
        .groupBy(F.col("one._doc").alias("_doc"))
        .agg(F.collect_list(F.struct("anchor", "region", "parts", "n", "one.start", "one.windows")).alias("wanted"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "region", "parts", "n", "start", "windows"]
        for batch in batches:
            rows = []
            for doc, text, listed in zip(batch["_doc"], batch["text"], batch["wanted"], strict=True):
                whole = symbols(text)
                for w in listed:
                    piece = whole[w["start"] : w["start"] + w["windows"] + window - 1]
                    rows.append((doc, *(w[name] for name in names), piece.tobytes()))
            yield pd.DataFrame(rows, columns=["_doc", *names, "piece"])

    blocks = max(1, math.ceil(count / BLOCK_REGIONS))
    own = F.pmod("region", "parts")
    pieces = (
        keyed.join(wanted, "_doc")
        .mapInPandas(cut, "_doc long, anchor long, region long, parts int, n long, start int, windows int, piece binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.pmod(F.xxhash64("anchor", F.least(own, "other"), F.greatest(own, "other")), F.lit(blocks)))
        .select("block", "anchor", "region", "n", "piece")
    )

    def resolve(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["anchor", "region"])  # a part met in several pairs
        texts = [np.frombuffer(p, dtype=kind) for p in block["piece"]]
        own = sum(map(len, texts))
        texts += [t for t, n in zip(texts, block["n"], strict=True) if n > 1]
        ends = np.cumsum([len(t) for t in texts])
        at = np.flatnonzero(compare(np.concatenate(texts), ends, window)[:own])
        text = np.searchsorted(ends, at, side="right")
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
        of = text[first]
        return pd.DataFrame(
            {
                "anchor": block["anchor"].to_numpy()[of],
                "region": block["region"].to_numpy()[of],
                "n": block["n"].to_numpy()[of],
                "skipped": at[first] - np.concatenate([[0], ends])[of],
                "windows": np.diff(np.append(first, len(at))),
            }
        )

    repeated = stored(
        pieces.groupBy("block").applyInPandas(resolve, "anchor long, region long, n long, skipped int, windows int"), "repeated"
    )
    everything = _joined(shared.drop("windows"), repeated, ["anchor", "region"], shared.count()).withColumn(
        "start", F.col("start") + F.col("skipped")
    )
    by_doc = everything.groupBy("_doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return keyed.join(by_doc, "_doc", "left").drop("_doc")


def covered(listed, size: int, window: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a repeated window."""
    change = np.zeros(size + 1, dtype=np.int64)
    if listed is not None and len(listed):
        starts = np.array([s["start"] for s in listed])
        np.add.at(change, starts, 1)
        np.add.at(change, starts + np.array([s["windows"] for s in listed]) + window - 1, -1)
    return np.cumsum(change[:-1]) > 0
