"""Reports that describe tracks, hours, clusters and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import reports, similarity
from playlog.operators.profiles import source_profiles
from playlog.plans import inputs


def cluster_profile_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean behaviour of each stored cluster, so a label reads as a kind of source."""
    profiles = source_profiles(inputs.detections(spark, data_dir))
    return reports.cluster_profile_means(inputs.assignments(spark, data_dir), profiles)


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and sources of every track."""
    return reports.track_popularity(inputs.detections(spark, data_dir))


def hourly_play_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source's plays by hour of day."""
    return reports.hourly_play_volume(inputs.detections(spark, data_dir))


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose label changed since the labels stored before."""
    old = inputs.table(spark, data_dir, "previous_assignments")
    return reports.cluster_drift(old, inputs.assignments(spark, data_dir))


def cluster_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading tracks of each stored cluster, so it reads as a genre."""
    return reports.cluster_top_tracks(inputs.assignments(spark, data_dir), inputs.detections(spark, data_dir))


def market_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each market's sources spread over the stored clusters."""
    return reports.market_cluster_report(
        inputs.assignments(spark, data_dir),
        inputs.table(spark, data_dir, "sources"),
        inputs.detections(spark, data_dir),
    )


def similar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sources whose tracks overlap most with each source's own."""
    return similarity.similar_sources(inputs.detections(spark, data_dir))
