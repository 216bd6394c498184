"""Behaviour profiles: five play-volume features per audio source.

With ``n`` plays, ``u`` distinct tracks and ``w`` weekend plays of a source:
``log_plays = ln(n)``, ``log_unique = ln(u)``, ``plays_per_min = n / 11520``,
``unique_per_min = u / 11520`` and ``weekend_plays = w``. The weekend count is
deliberately left unscaled, so it dominates Euclidean distances between
profiles. Repeated rows are separate plays.

Counting is a two-level aggregation: first per ``(source_id, track_id)``,
then per source. The first level combines map-side and spreads one busy
source over as many tasks as it has tracks; the second sees one row per pair.
So a source holding a third of all plays never lands in one task, and the
distinct count needs no per-source set of tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog import FEATURES, PERIOD_MINUTES
from playlog.functions import is_weekend

PROFILE_COLUMNS = ["source_id", *FEATURES]


def pair_counts(detections: DataFrame) -> DataFrame:
    """Plays and weekend plays per ``(source_id, track_id)``."""
    return detections.groupBy("source_id", "track_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(is_weekend(F.col("created_at"))).alias("weekend_plays"),
    )


def counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per source: plays, distinct tracks and weekend plays from pair counts."""
    return pairs.groupBy("source_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("distinct_tracks"),
        F.sum("weekend_plays").cast("bigint").alias("weekend_plays"),
    )


def play_counts(detections: DataFrame) -> DataFrame:
    """Per source: ``plays``, ``distinct_tracks`` and ``weekend_plays``."""
    return counts_from_pairs(pair_counts(detections))


def profiles_from_counts(
    counts: DataFrame,
    period_minutes: int = PERIOD_MINUTES,
    distinct_col: str = "distinct_tracks",
) -> DataFrame:
    """The five features from per-source counts."""
    period = F.lit(float(period_minutes))
    return counts.select(
        "source_id",
        F.ln(F.col("plays").cast("double")).alias("log_plays"),
        F.ln(F.col(distinct_col).cast("double")).alias("log_unique"),
        (F.col("plays") / period).alias("plays_per_min"),
        (F.col(distinct_col) / period).alias("unique_per_min"),
        F.col("weekend_plays").cast("double").alias("weekend_plays"),
    )


def source_profiles(detections: DataFrame, period_minutes: int = PERIOD_MINUTES) -> DataFrame:
    """Behaviour profile of every source with at least one play.

    ``period_minutes`` is a fixed constant (eight days), not the data's span.
    """
    return profiles_from_counts(play_counts(detections), period_minutes)


def approx_distinct_counts(detections: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per source and for the whole table, an HLL estimate of distinct tracks.

    A DataSketches HLL sketch keeps exact coupon lists for small sets, so
    counts up to a few hundred are exact; larger ones have about 1.6%
    standard error at ``lg_config_k=12``. One scan and one shuffle of
    per-source sketches: no per-track state is shuffled. The whole-table row
    has a null ``source_id`` and merges the per-source sketches.
    """
    sketched = detections.rollup("source_id").agg(
        F.hll_sketch_agg("track_id", lg_config_k).alias("sketch"),
        F.grouping_id().alias("level"),
    )
    return sketched.select(
        F.when(F.col("level") == 0, F.col("source_id")).alias("source_id"),
        F.greatest(F.round(F.hll_sketch_estimate("sketch")), F.lit(1.0))
        .cast("bigint").alias("distinct_tracks"),
    )


def approx_source_profiles(
    detections: DataFrame, period_minutes: int = PERIOD_MINUTES, lg_config_k: int = 12
) -> DataFrame:
    """Source profiles with the distinct-track count estimated by an HLL sketch.

    Plays and weekend plays stay exact. Aggregates by source only, so it
    avoids the per-``(source, track)`` shuffle of :func:`source_profiles`.
    """
    counts = detections.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.greatest(
            F.round(F.hll_sketch_estimate(F.hll_sketch_agg("track_id", lg_config_k))), F.lit(1.0)
        ).alias("distinct_tracks"),
        F.count_if(is_weekend(F.col("created_at"))).alias("weekend_plays"),
    )
    return profiles_from_counts(counts, period_minutes)


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def profile_vectors(profiles: DataFrame) -> DataFrame:
    """``(source_id, features)`` with the five features in their fixed order.

    A null or non-finite feature fails the job with the source's id; the check
    is a filter, so it cannot be pruned away.
    """
    ok = F.lit(True)
    for name in FEATURES:
        ok = ok & _finite(F.col(name))
    guard = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(
            F.lit("source "), F.col("source_id").cast("string"),
            F.lit(" has a null or non-finite feature"),
        ))
    )
    return profiles.where(guard.cast("boolean")).select(
        "source_id", F.array(*[F.col(n).cast("double") for n in FEATURES]).alias("features")
    )


def hourly_vectors(detections: DataFrame) -> DataFrame:
    """``(source_id, features)`` with 72 features: ln(1 + count) per hour of day.

    First come the plays of hours 0 to 23, then the different tracks among them,
    then those of the plays that fall on a weekend.
    """
    hours = pair_counts(detections.withColumn("source_id", F.struct("source_id", F.hour("created_at").alias("hour"))))
    counts = counts_from_pairs(hours).select("source_id.*", "plays", "distinct_tracks", "weekend_plays")
    features = [
        F.log1p(F.sum(F.when(F.col("hour") == hour, F.col(count)).otherwise(0)))
        for count in ("plays", "distinct_tracks", "weekend_plays")
        for hour in range(24)
    ]
    return counts.groupBy("source_id").agg(F.array(*features).alias("features"))


def normalized_profile_vectors(profiles: DataFrame) -> DataFrame:
    """Five features divided by their Euclidean norm; an all-zero row stays zero."""
    norm = F.sqrt(sum(F.col(n) * F.col(n) for n in FEATURES))
    scaled = [
        F.when(norm > 0, F.col(n) / norm).otherwise(F.lit(0.0)).alias(n) for n in FEATURES
    ]
    return profiles.select("source_id", *scaled).select(
        "source_id", F.array(*FEATURES).alias("features")
    )


def vectors_to_profiles(vectors: DataFrame) -> DataFrame:
    """Inverse of :func:`profile_vectors`: named feature columns from an array."""
    return vectors.select(
        "source_id", *[F.col("features")[i].alias(n) for i, n in enumerate(FEATURES)]
    )
