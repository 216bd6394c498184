"""Jobs that build per-source features: counts, profiles and playlist vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import playlists as pl
from playlog.operators import profiles as pf
from playlog.operators import reports
from playlog.plans import inputs
from playlog.sources import logs
from playlog.sources.tables import new_output

CAPPED_MAX_LENGTH = 2000
"""Default cut of a capped playlist: a source's first 2000 plays."""


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: plays, distinct tracks and weekend plays."""
    return pf.play_counts(inputs.detections(spark, data_dir))


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five behaviour features of every source in the detections."""
    return pf.source_profiles(inputs.detections(spark, data_dir))


def profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles as keyed five-number vectors; a bad feature fails the job."""
    return pf.profile_vectors(inputs.source_profiles(spark, data_dir))


def normalized_profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles scaled to unit Euclidean length."""
    return pf.normalized_profile_vectors(inputs.source_profiles(spark, data_dir))


def invalid_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profile rows that would break or distort k-means."""
    return reports.invalid_profiles(inputs.source_profiles(spark, data_dir))


def approx_source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with a sketched distinct-track count, for very large logs."""
    return pf.approx_source_profiles(inputs.detections(spark, data_dir))


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct tracks per source and (null source) for the whole table."""
    return pf.approx_distinct_counts(inputs.detections(spark, data_dir))


def playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's track ids in play order, with its length."""
    return pl.playlists(inputs.detections(spark, data_dir))


def max_playlist_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest play count of any source: the playlist vector width."""
    return pl.max_playlist_length(inputs.detections(spark, data_dir))


def log_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each playlist as natural logs of its track ids."""
    return pl.log_playlists(inputs.detections(spark, data_dir))


def padded_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged playlists zero-padded to the longest playlist."""
    return pl.padded_playlists(inputs.detections(spark, data_dir))


def playlist_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised, zero-padded log-track vectors of every source."""
    return pl.playlist_vectors(inputs.detections(spark, data_dir))


def playlist_vectors_capped(
    spark: SparkSession, data_dir: str, max_length: int = CAPPED_MAX_LENGTH
) -> DataFrame:
    """Playlist vectors of each source's first ``max_length`` plays."""
    return pl.playlist_vectors(inputs.detections(spark, data_dir), max_length=max_length)


def ingested_plays(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """Ingest the raw log into a fresh folder; return its good plays and the folder.

    Bad lines go to the folder's quarantine table in the same scan.
    """
    out = new_output(spark, name)
    logs.ingest(inputs.log_lines(spark, data_dir), out)
    det = logs.read_ingested(spark, out, "detections").select(
        "created_at", "source_id", "track_id"
    )
    return det, out


def loggable_plays(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """Good plays of the raw log whose track id has a logarithm.

    Plays with a track id below 1 are written to ``<out>/unloggable`` with
    their file and line, beside the quarantined bad lines.
    """
    out = new_output(spark, name)
    logs.ingest(inputs.log_lines(spark, data_dir), out)
    det = logs.read_ingested(spark, out, "detections")
    det.where(F.col("track_id") < 1).write.mode("errorifexists").parquet(f"{out}/unloggable")
    kept = det.where(F.col("track_id") >= 1).select("created_at", "source_id", "track_id")
    return kept, out


def source_profiles_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features of every source straight from the raw log's good plays."""
    return pf.source_profiles(logs.plays(inputs.log_lines(spark, data_dir)))


def playlist_vectors_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist vectors from the raw log; bad lines and unloggable plays set aside."""
    kept, _ = loggable_plays(spark, data_dir, "playlist-vectors-from-log")
    return pl.playlist_vectors(kept)


def combined_source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features over the raw log's good plays and the typed detections."""
    from_log, _ = ingested_plays(spark, data_dir, "combined-profiles")
    both = from_log.unionByName(inputs.detections(spark, data_dir))
    return pf.source_profiles(both)
