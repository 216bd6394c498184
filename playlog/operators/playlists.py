"""Playlist features: each source's tracks in time order as a unit vector.

A source's playlist is its track ids ordered by ``(created_at, track_id)``,
repeats kept; rows equal in both give equal elements, so the order is fully
fixed and late-arriving rows take their place by play time. The feature
vector logs each track id (ids are used as magnitudes), pads with zeros at
the end to the longest playlist of the table and divides by the Euclidean
norm, keeping an all-zero vector at zero.

Queries that return whole playlists gather each source's plays in one row.
Everything else works on :func:`placed_plays`: the plays of busy sources are
counted per clock hour, and running sums of these counts place every play, so no
task has more of a busy source to sort than one hour. Other sources are sorted
whole. A cut to the first N plays drops later hours before anything is shuffled.
What is known of each source or hour is small and goes to the plays, which are
shuffled once.
"""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUSY = 100_000
"""Plays of a source up to which one task sorts them all."""


def _hour(at: Column) -> Column:
    """Number of the wall-clock hour since 1970."""
    return F.unix_date(at.cast("date")) * 24 + F.hour(at)


def _cut_into_hours(detections: DataFrame) -> DataFrame:
    """Plays with their ``hour``; sources with up to :data:`BUSY` plays have them all in one."""
    counts = detections.groupBy("source_id").agg(F.count(F.lit(1)).alias("plays"))
    busy = counts.where(F.col("plays") > BUSY).select("source_id", F.lit(True).alias("busy"))
    hour = F.coalesce(F.when(F.col("busy"), _hour(F.col("created_at"))), F.lit(-(2**31)))
    return detections.join(F.broadcast(busy), "source_id", "left").select("source_id", "created_at", "track_id", hour.alias("hour"))


def placed_plays(detections: DataFrame, max_length: int | None = None, aligned: bool = False) -> DataFrame:
    """``source_id, created_at, track_id, position``: where each play stands in its source's vector.

    Positions count from 0 in playlist order. With ``aligned``, each clock hour
    has as many positions as the most plays of any source in it, so that equal
    positions mean equal times. ``max_length`` keeps the first so many positions.
    """
    if aligned:  # a row for each hour of the log, whatever the number of plays
        plays = detections.select("source_id", "created_at", "track_id", _hour(F.col("created_at")).alias("hour"))
        counts = plays.groupBy("source_id", "hour").agg(F.count(F.lit(1)).alias("plays"))
        counts, keys, window = counts.groupBy("hour").agg(F.max("plays").alias("plays")), ["hour"], Window.partitionBy()
    else:
        plays = _cut_into_hours(detections)
        counts = plays.groupBy("source_id", "hour").agg(F.count(F.lit(1)).alias("plays"))
        keys, window = ["source_id", "hour"], Window.partitionBy("source_id")
    before = window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, F.coalesce(F.sum("plays").over(before), F.lit(0)).alias("start"))
    if max_length is not None:
        starts = starts.where(F.col("start") < max_length)
        plays = plays.join(F.broadcast(starts.select(*keys)), keys, "left_semi")
    nth = F.row_number().over(Window.partitionBy("source_id", "hour").orderBy("created_at", "track_id"))
    placed = plays.withColumn("nth", nth).join(F.broadcast(starts), keys).select(
        "source_id", "created_at", "track_id", (F.col("start") + F.col("nth") - 1).alias("position")
    )
    return placed if max_length is None else placed.where(F.col("position") < max_length)


def first_plays(detections: DataFrame, max_length: int) -> DataFrame:
    """Each source's first ``max_length`` plays by ``(created_at, track_id)``."""
    return placed_plays(detections, max_length).drop("position")


def _ordered_plays(detections: DataFrame) -> DataFrame:
    """Per source, its plays as ``(created_at, track_id)`` structs in time order."""
    return detections.groupBy("source_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "track_id"))).alias("_plays")
    )


def playlists(detections: DataFrame, max_length: int | None = None) -> DataFrame:
    """``source_id, tracks, length``: track ids in play order, repeats kept."""
    if max_length is not None:
        detections = first_plays(detections, max_length)
    ordered = _ordered_plays(detections.select("source_id", "created_at", "track_id"))
    return ordered.select(
        "source_id",
        F.transform("_plays", lambda p: p["track_id"]).alias("tracks"),
        F.size("_plays").alias("length"),
    )


def max_playlist_length(detections: DataFrame) -> DataFrame:
    """One row, ``width``: the most plays of any single source.

    Taken from per-source counts, which aggregate map-side, rather than from
    collected playlists. An empty table fails the job.
    """
    counts = detections.groupBy("source_id").agg(F.count(F.lit(1)).alias("plays"))
    return counts.agg(
        F.coalesce(
            F.max("plays").cast("int"),
            F.raise_error(F.lit("no detections: the playlist width is undefined")).cast("int"),
        ).alias("width")
    )


def playlist_width(detections: DataFrame, max_length: int | None = None) -> int:
    """The vector width as a Python int (one small aggregate job)."""
    width = max_playlist_length(detections).first()["width"]
    return width if max_length is None else min(width, max_length)


def _checked_tracks(detections: DataFrame) -> DataFrame:
    """Detections with a job-failing check that every track id has a logarithm."""
    guard = F.when(F.col("track_id") >= 1, F.lit(True)).otherwise(
        F.raise_error(F.concat(
            F.lit("track id "), F.col("track_id").cast("string"),
            F.lit(" of source "), F.col("source_id").cast("string"),
            F.lit(" has no logarithm; track ids must be at least 1"),
        ))
    )
    return detections.where(guard.cast("boolean"))


def log_playlists(detections: DataFrame, max_length: int | None = None) -> DataFrame:
    """``source_id, values``: ln(track_id) of each play in playlist order."""
    if max_length is not None:
        detections = first_plays(detections, max_length)
    checked = _checked_tracks(detections.select("source_id", "created_at", "track_id"))
    return _ordered_plays(checked).select(
        "source_id",
        F.transform("_plays", lambda p: F.ln(p["track_id"].cast("double"))).alias("values"),
    )


def pad(values, width: int):
    """Append zeros to an array column up to ``width`` elements."""
    missing = F.greatest(F.lit(width) - F.size(values), F.lit(0))
    return F.concat(values, F.array_repeat(F.lit(0.0), missing))


def padded_playlists(detections: DataFrame, width: int | None = None) -> DataFrame:
    """Logged playlists padded with zeros to the table's longest playlist."""
    if width is None:
        width = playlist_width(detections)
    logged = log_playlists(detections)
    return logged.select("source_id", pad(F.col("values"), width).alias("values"))


def l2_normalize(vectors: DataFrame, column: str = "values", output: str = "features") -> DataFrame:
    """Divide each array by its Euclidean norm; a zero array stays zero.

    Uses the JVM ``Normalizer``, which computes the norm once per row.
    """
    as_vector = vectors.withColumn("_vec", array_to_vector(column))
    normalizer = Normalizer(p=2.0, inputCol="_vec", outputCol="_unit")
    return (
        normalizer.transform(as_vector)
        .withColumn(output, vector_to_array("_unit"))
        .drop("_vec", "_unit")
    )


def unit_entries(detections: DataFrame, max_length: int | None = None, aligned: bool = False) -> DataFrame:
    """``source_id, position, value``: the normalised log-track vectors, entry by entry.

    The same vectors as :func:`playlist_vectors`, or with ``aligned`` those that
    have zeros where a source was silent instead of at the end.
    """
    checked, value = _checked_tracks(detections), F.ln("track_id").alias("value")
    entries = placed_plays(checked, max_length, aligned).select("source_id", "position", value)
    if max_length is not None:  # few enough for one task to have all of a source's
        squares = F.sum(F.col("value") * F.col("value")).over(Window.partitionBy("source_id"))
        return entries.withColumn("norm", F.sqrt(squares)).select("source_id", "position", _unit().alias("value"))
    # The norm of a whole playlist needs no places.
    return normalized(entries, checked.select("source_id", value))


def track_entries(detections: DataFrame) -> DataFrame:
    """``source_id, position, value``: one equal entry for every track a source has played, at length 1."""
    played = detections.select("source_id", F.col("track_id").alias("position")).distinct()
    entries = played.withColumn("value", F.lit(1.0))
    return normalized(entries, entries)


def _unit() -> Column:
    return F.when(F.col("norm") > 0, F.col("value") / F.col("norm")).otherwise(0.0)


def normalized(entries: DataFrame, values: DataFrame) -> DataFrame:
    """Divide every entry by the Euclidean norm of its source's ``values``; zeros stay zero."""
    norms = values.groupBy("source_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    return entries.join(F.broadcast(norms), "source_id").select("source_id", "position", _unit().alias("value"))


def playlist_vectors(
    detections: DataFrame, max_length: int | None = None, width: int | None = None
) -> DataFrame:
    """``source_id, features``: normalised, zero-padded log-track vectors.

    The norm is taken before padding (zeros do not change it), so padding is
    the last step and the arrays widen only after the shuffle.
    """
    if width is None:
        width = playlist_width(detections, max_length)
    logged = log_playlists(detections, max_length)
    unit = l2_normalize(logged, "values", "unit")
    return unit.select("source_id", pad(F.col("unit"), width).alias("features"))
