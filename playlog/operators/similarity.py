"""Sources whose played tracks overlap most, exactly.

The similarity of two sources is the number of tracks both played divided by
the number that at least one played. Sources are dealt into parts of about
``PART``. A task compares two parts: it follows each track of the one to its
sources in the other and counts how often it meets each. It returns only the
best partners, so what is shuffled grows with the tracks of a source and the
number of parts, never with the pairs of sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = 10_000
"""Sources that a task compares with as many others, on average."""
AT_ONCE = 4_000_000
"""Meetings, or pairs of sources, that a task counts at a time."""


def played_tracks(detections: DataFrame, part: int = PART) -> DataFrame:
    """``source_id, track_id, part``: one row per source and track, with the source's part of ``parts``."""
    pairs = detections.where("source_id IS NOT NULL AND track_id IS NOT NULL").select("source_id", "track_id").distinct()
    parts = F.broadcast(detections.agg(F.ceil(F.greatest(F.count_distinct("source_id"), F.lit(1)) / part).cast("int").alias("parts")))
    return pairs.crossJoin(parts).withColumn("part", F.pmod(F.xxhash64("source_id"), "parts").cast("int"))


def _entries(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(tracks, row of each, number of tracks of each row)``."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), sizes


def best_partners(ours: pa.Table, others: pa.Table, n: int) -> pa.Table:
    """The ``n`` best among ``others`` for each of ``ours``, the lower id on a tie."""
    others = others.sort_by("other")
    ids, other_ids = ours["source_id"].to_numpy(), others["other"].to_numpy()
    tracks, _, sizes = _entries(ours["tracks"])
    other_tracks, other_row, other_sizes = _entries(others["other_tracks"])
    order = np.argsort(other_tracks, kind="stable")
    other_tracks, other_row = other_tracks[order], other_row[order]
    first = np.searchsorted(other_tracks, tracks)
    meetings = np.searchsorted(other_tracks, tracks, side="right") - first
    ends = np.cumsum(sizes)
    met = np.concatenate([[0], np.cumsum(meetings)])[ends]
    found, row = [], 0
    while row < len(ids):
        before = met[row - 1] if row else 0
        stop = min(np.searchsorted(met, before + AT_ONCE), row + AT_ONCE // len(other_ids))
        stop = max(stop, row + 1)
        own = slice(ends[row] - sizes[row], ends[stop - 1])
        times = meetings[own]
        at = np.arange(times.sum()) + np.repeat(first[own] - (np.cumsum(times) - times), times)
        pair = np.repeat(np.repeat(np.arange(stop - row), sizes[row:stop]), times) * len(other_ids) + other_row[at]
        shared = np.bincount(pair, minlength=(stop - row) * len(other_ids)).reshape(stop - row, -1)
        shared[ids[row:stop, None] == other_ids] = 0
        similarity = shared / (sizes[row:stop, None] + other_sizes - shared)
        least = np.partition(similarity, -n, axis=1)[:, -n, None] if n < len(other_ids) else 0.0
        who, other = np.nonzero((similarity >= least) & (shared > 0))
        best = np.lexsort((other, -similarity[who, other], who))
        who, other = who[best], other[best]
        kept = np.arange(len(who)) - np.searchsorted(who, who) < n
        who, other = who[kept], other[kept]
        found.append((ids[row + who], other_ids[other], shared[who, other], similarity[who, other]))
        row = stop
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(columns, names=["source_id", "similar_source_id", "shared_tracks", "similarity"])


def similar_sources(detections: DataFrame, n: int = 10, part: int = PART) -> DataFrame:
    """The ``n`` most similar other sources of each source, best first, the lower id on a tie.

    Sources without a track in common are never listed.
    """
    sets = played_tracks(detections, part).groupBy("source_id", "part", "parts").agg(F.collect_list("track_id").alias("tracks"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ours = sets.select("source_id", "tracks", F.col("part").alias("a"), every.alias("b"))
    others = sets.select(F.col("source_id").alias("other"), F.col("tracks").alias("other_tracks"), every.alias("a"), F.col("part").alias("b"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return best_partners(left, right, n)
        return schema.empty_table()

    schema = pa.schema([("source_id", pa.int64()), ("similar_source_id", pa.int64()), ("shared_tracks", pa.int64()), ("similarity", pa.float64())])
    rated = ours.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(
        compare, "source_id long, similar_source_id long, shared_tracks long, similarity double"
    )
    best = F.row_number().over(Window.partitionBy("source_id").orderBy(F.desc("similarity"), "similar_source_id"))
    return rated.withColumn("rank", best).where(F.col("rank") <= n).select(
        "source_id", "rank", "similar_source_id", "shared_tracks", "similarity"
    )
