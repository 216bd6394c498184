"""Checks and reports around profiles, labels and the raw log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog import FEATURES
from playlog.operators.kmeans import Centres, assign
from playlog.operators.profiles import pair_counts, play_counts, profile_vectors
from playlog.sources.logs import judge


def invalid_profiles(profiles: DataFrame) -> DataFrame:
    """Rows that would break or distort k-means, with the first problem found.

    Problems, in order: ``null_feature``, ``not_finite`` (NaN or infinite),
    ``negative``, ``repeated_id`` (another row has the same source id).
    """
    cols = [F.col(n) for n in FEATURES]
    any_null = F.lit(False)
    not_finite = F.lit(False)
    negative = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
        not_finite = not_finite | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        negative = negative | (c < 0)
    ids = profiles.groupBy("source_id").agg(F.count(F.lit(1)).alias("_copies"))
    problem = (
        F.when(any_null, F.lit("null_feature"))
        .when(not_finite, F.lit("not_finite"))
        .when(negative, F.lit("negative"))
        .when(F.col("_copies") > 1, F.lit("repeated_id"))
    )
    return (
        profiles.join(ids, "source_id", "left")
        .select("source_id", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """``cluster, sources``: how many labelled rows each occurring label has."""
    return assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("sources"))


def cluster_play_summary(assignments: DataFrame, detections: DataFrame) -> DataFrame:
    """Per cluster: sources, plays, mean plays, mean distinct tracks, weekend share.

    Detections are reduced to one row per source before the join, so the
    join is between two per-source tables whatever the skew of the plays.
    """
    counts = play_counts(detections)
    matched = counts.join(assignments.select("source_id", "cluster"), "source_id")
    return matched.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.avg("plays").alias("avg_plays"),
        F.avg("distinct_tracks").alias("avg_distinct_tracks"),
        (F.sum("weekend_plays") / F.sum("plays")).alias("weekend_share"),
    )


def unassigned_sources(assignments: DataFrame, detections: DataFrame) -> DataFrame:
    """Sources with plays but no label (``no_label``) and labels without plays (``no_plays``)."""
    counts = detections.groupBy("source_id").agg(F.count(F.lit(1)).alias("plays"))
    labelled = assignments.select("source_id", F.lit(True).alias("_labelled")).distinct()
    both = counts.join(labelled, "source_id", "full")
    return both.where(F.col("plays").isNull() | F.col("_labelled").isNull()).select(
        "source_id",
        F.when(F.col("plays").isNull(), F.lit("no_plays")).otherwise(F.lit("no_label"))
        .alias("side"),
        F.coalesce(F.col("plays"), F.lit(0)).cast("bigint").alias("plays"),
    )


def relabel_sources(profiles: DataFrame, centres: Centres, assignments: DataFrame) -> DataFrame:
    """New nearest-centre label of every profiled source beside its earlier label."""
    fresh = assign(profile_vectors(profiles), centres).select(
        "source_id", F.col("cluster").alias("new_cluster")
    )
    old = assignments.select("source_id", F.col("cluster").alias("old_cluster"))
    return fresh.join(old, "source_id", "left").select(
        "source_id", "new_cluster", "old_cluster",
        F.coalesce(F.col("old_cluster") != F.col("new_cluster"), F.lit(False)).alias("changed"),
    )


def merge_assignments(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """Labels keyed by source: the fresh label where there is one, else the old one."""
    return (
        old.select("source_id", F.col("cluster").alias("_old"))
        .join(fresh.select("source_id", F.col("cluster").alias("_new")), "source_id", "full")
        .select("source_id", F.coalesce("_new", "_old").cast("int").alias("cluster"))
    )


def log_line_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, good, bad, non-positive track ids and repeated good lines.

    A line's verdict depends only on its text, so lines are first counted per
    ``(file_name, value)`` (combined map-side, so repeated lines cost one row
    each) and every distinct line is judged once. One more aggregation per
    file sums the counts; a good line seen ``n`` times in a file adds
    ``n - 1`` repeats.
    """
    counted = lines.groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("n"))
    judged = judge(counted, keep=("file_name", "value", "n"))
    body = ~F.col("header")
    good = body & F.col("reason").isNull()
    n = F.col("n")

    def total(condition: Column, amount: Column = n) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("bigint")

    return judged.groupBy("file_name").agg(
        F.sum(n).cast("bigint").alias("lines"),
        total(F.col("header")).alias("header_lines"),
        total(good).alias("good_lines"),
        total(body & F.col("reason").isNotNull()).alias("bad_lines"),
        total(good & (F.col("track_id") <= 0)).alias("nonpositive_tracks"),
        total(good, n - 1).alias("repeated_lines"),
    )


def cluster_profile_means(assignments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per cluster: its sources with a profile and the mean of each feature over them."""
    labels = assignments.select("source_id", "cluster")
    means = [F.avg(name).alias(name) for name in FEATURES]
    return profiles.join(labels, "source_id").groupBy("cluster").agg(F.count("*").alias("sources"), *means)


def track_popularity(detections: DataFrame) -> DataFrame:
    """Plays and different sources of every track, counted per source and track first."""
    return pair_counts(detections).groupBy("track_id").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("sources")
    )


def hourly_play_volume(detections: DataFrame) -> DataFrame:
    """Plays of every source in each of the 24 hours of the day, 0 where it was silent."""
    hours = F.array(*[F.count_if(F.hour("created_at") == h) for h in range(24)])
    by_source = detections.groupBy("source_id").agg(hours.alias("_hours"))
    return by_source.select("source_id", F.posexplode("_hours").alias("hour", "plays"))


def cluster_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sources in both label tables whose cluster differs."""
    before = old.select("source_id", F.col("cluster").alias("old_cluster"))
    after = new.select("source_id", F.col("cluster").alias("new_cluster"))
    return before.join(after, "source_id").where("old_cluster <> new_cluster")


def cluster_top_tracks(assignments: DataFrame, detections: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tracks that most sources of each cluster play.

    ``all_sources`` counts every source that plays the track, so a hit that is
    played everywhere can be told from a track typical of the cluster.
    """
    pairs = pair_counts(detections)
    counts = (
        pairs.join(assignments.select("source_id", "cluster"), "source_id")
        .groupBy("cluster", "track_id")
        .agg(F.count("*").alias("sources"), F.sum("plays").alias("plays"))
    )
    order = Window.partitionBy("cluster").orderBy(F.desc("sources"), F.desc("plays"), "track_id")
    leading = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    everywhere = pairs.groupBy("track_id").agg(F.count("*").alias("all_sources"))
    return leading.join(everywhere, "track_id").select(
        "cluster", "rank", "track_id", "sources", "plays", "all_sources"
    )


def market_cluster_report(assignments: DataFrame, sources: DataFrame, detections: DataFrame) -> DataFrame:
    """Sources, stations and plays per market and cluster, with the cluster's share of the market.

    Sources that aren't listed share the market null with those whose market is unknown.
    """
    plays = detections.groupBy("source_id").agg(F.count("*").alias("_plays"))
    found = (
        assignments.select("source_id", "cluster")
        .join(sources.select("source_id", "station", "market"), "source_id", "left")
        .join(plays, "source_id", "left")
        .groupBy("market", "cluster")
        .agg(
            F.count("*").alias("sources"),
            F.count_distinct("station").alias("stations"),
            F.coalesce(F.sum("_plays"), F.lit(0)).alias("plays"),
        )
    )
    share = F.col("sources") / F.sum("sources").over(Window.partitionBy("market"))
    return found.withColumn("market_share", share)
