"""Clustering jobs: fits, costs, labels and cost curves.

End-to-end jobs persist their feature vectors once for the fit, score and
write, write ``source_id,cluster`` lines into a new folder and return the
labels read back from it, so the result never recomputes the pipeline. The
fitted centres and their cost are saved beside the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from playlog.operators import kmeans as km
from playlog.operators import playlists as pl
from playlog.operators import profiles as pf
from playlog.operators import reports
from playlog.operators import sparse_kmeans as sk
from playlog.plans import features, inputs
from playlog.sources import sinks
from playlog.sources.tables import new_output

K = 8
MAX_ITER = 100
SEED = 42


def _profile_points(profiles: DataFrame) -> DataFrame:
    return pf.profile_vectors(profiles)


def cluster_and_write(
    vectors: DataFrame, name: str, reproducible: bool = False,
    k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
) -> DataFrame:
    """Validate, fit, score and write labels; return the written labels.

    Writes ``<out>/labels`` (one headerless ``source_id,cluster`` file) and
    ``<out>/model`` (centres with the fit's summed squared distance).
    """
    spark = vectors.sparkSession
    out = new_output(spark, name)
    points = km.cached_points(vectors)
    try:
        if reproducible:
            centres = km.fit_reproducible(points, k, max_iter)
        else:
            centres = km.fit_kmeans(points, k, max_iter, seed, checked=True)
        labels = km.assign(points, centres)
        sinks.write_assignments(labels, f"{out}/labels")
        cost = km.wsse_value(points, centres)
        model = km.centres_frame(spark, centres).withColumn("wsse", F.lit(cost))
        model.write.mode("errorifexists").parquet(f"{out}/model")
    finally:
        points.unpersist()
    return sinks.read_assignments(spark, f"{out}/labels")


def cluster_entries_and_write(entries: DataFrame, name: str, reproducible: bool = False, k: int = K) -> DataFrame:
    """As :func:`cluster_and_write` for sparse vectors of any length, given entry by entry.

    ``<out>/model`` has a row per position with a column per centre, and
    ``<out>/cost`` the fit's summed squared distance.
    """
    spark = entries.sparkSession
    out = new_output(spark, name)
    points = sk.cached_entries(entries)
    try:
        fitted = sk.fit(points, k, MAX_ITER, SEED, reproducible)
        sinks.write_assignments(fitted.labels, f"{out}/labels")
        fitted.centres.write.parquet(f"{out}/model")
        spark.createDataFrame([(fitted.k, fitted.cost)], "centers int, wsse double").write.parquet(f"{out}/cost")
        fitted.close()
    finally:
        points.unpersist()
    return sinks.read_assignments(spark, f"{out}/labels")


def _entry_cost_curve(entries: DataFrame, reproducible: bool = False) -> DataFrame:
    points = sk.cached_entries(entries)
    try:
        return km.curve(entries.sparkSession, km.COST_CURVE_KS, sk.costs(points, km.COST_CURVE_KS, reproducible).get)
    finally:
        points.unpersist()


def _centres_of_fit(vectors: DataFrame, reproducible: bool = False) -> DataFrame:
    spark = vectors.sparkSession
    points = km.cached_points(vectors)
    try:
        if reproducible:
            centres = km.fit_reproducible(points, K, MAX_ITER)
        else:
            centres = km.fit_kmeans(points, K, MAX_ITER, SEED, checked=True)
    finally:
        points.unpersist()
    return km.centres_frame(spark, centres)


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of an 8-centre k-means fit on the stored profiles."""
    return _centres_of_fit(_profile_points(inputs.source_profiles(spark, data_dir)))


def playlist_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of an 8-centre k-means fit on the playlist vectors."""
    points = sk.cached_entries(pl.unit_entries(inputs.detections(spark, data_dir)))
    try:
        fitted = sk.fit(points, K, MAX_ITER, SEED)
        fitted.close()
    finally:
        points.unpersist()
    return sk.dense_centres(fitted)


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed squared distance of the stored profiles to a stored model's centres."""
    centres = km.read_centres(inputs.cluster_centers(spark, data_dir))
    return km.wsse(_profile_points(inputs.source_profiles(spark, data_dir)), centres)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre and its squared distance for every stored profile."""
    centres = km.read_centres(inputs.cluster_centers(spark, data_dir))
    return km.assign(_profile_points(inputs.source_profiles(spark, data_dir)), centres)


def kmeans_update_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd step from the stored model over the stored profiles."""
    centres = km.read_centres(inputs.cluster_centers(spark, data_dir))
    return km.update_step(_profile_points(inputs.source_profiles(spark, data_dir)), centres)


def kmeans_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 8-centre labels of the stored profiles (MD5-ordered start).

    Labels are returned through a written table, not recomputed: see
    :func:`cluster_and_write`.
    """
    vectors = _profile_points(inputs.source_profiles(spark, data_dir))
    return cluster_and_write(vectors, "kmeans-reproducible", reproducible=True)


def kmeans_reproducible_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centres, member counts and per-centre cost of the deterministic fit."""
    points = km.cached_points(_profile_points(inputs.source_profiles(spark, data_dir)))
    try:
        rows = km.fit_with_members(points, K, MAX_ITER)
    finally:
        points.unpersist()
    return spark.createDataFrame(
        rows, "cluster int, center array<double>, members bigint, wsse double"
    )


def behavior_clusters_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections to profiles to deterministic 8-centre labels, written as text."""
    vectors = _profile_points(pf.source_profiles(inputs.detections(spark, data_dir)))
    return cluster_and_write(vectors, "behavior-clusters-reproducible", reproducible=True)


def playlist_clusters_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections to playlist vectors to deterministic 8-centre labels, written as text."""
    entries = pl.unit_entries(inputs.detections(spark, data_dir))
    return cluster_entries_and_write(entries, "playlist-clusters-reproducible", reproducible=True)


def behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log to good plays (bad lines quarantined) to profiles to k-means labels."""
    plays, _ = features.ingested_plays(spark, data_dir, "behavior-ingest")
    vectors = _profile_points(pf.source_profiles(plays))
    return cluster_and_write(vectors, "behavior-clusters")


def behavior_clusters_from_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed detections to profiles to k-means labels, written as text."""
    vectors = _profile_points(pf.source_profiles(inputs.detections(spark, data_dir)))
    return cluster_and_write(vectors, "behavior-clusters-detections")


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles, validated, to k-means labels written as text."""
    vectors = _profile_points(inputs.source_profiles(spark, data_dir))
    return cluster_and_write(vectors, "profile-clusters")


def playlist_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections to playlist vectors to k-means labels, written as text."""
    return cluster_entries_and_write(pl.unit_entries(inputs.detections(spark, data_dir)), "playlist-clusters")


def time_aligned_playlist_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist clustering with zeros where a source was silent, so that equal places mean equal hours."""
    entries = pl.unit_entries(inputs.detections(spark, data_dir), aligned=True)
    return cluster_entries_and_write(entries, "time-aligned-playlist-clusters")


def shared_track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sources by which tracks they play, each track a dimension of its own."""
    return cluster_entries_and_write(pl.track_entries(inputs.detections(spark, data_dir)), "shared-track-clusters")


def hourly_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour clustering on plays, distinct tracks and weekend plays per hour of day.

    ``<out>/fit`` compares it with the five-feature model: each fit's summed
    squared distance as a share of that around the overall mean.
    """
    out = new_output(spark, "hourly-behavior-clusters")
    detections = inputs.detections(spark, data_dir)
    shares = []
    for name, vectors in (("hourly", pf.hourly_vectors(detections)), ("five features", _profile_points(pf.source_profiles(detections)))):
        points = km.cached_points(vectors)
        try:
            centres = km.fit_kmeans(points, K, MAX_ITER, SEED, checked=True)
            if name == "hourly":
                sinks.write_assignments(km.assign(points, centres), f"{out}/labels")
            mean = km.overall_mean(points, len(centres[0]))
            cost, total = km.wsse_value(points, centres), km.wsse_value(points, mean)
            shares.append((name, cost, cost / total if total else 0.0))
        finally:
            points.unpersist()
    spark.createDataFrame(shares, "model string, wsse double, share double").write.parquet(f"{out}/fit")
    return sinks.read_assignments(spark, f"{out}/labels")


def playlist_clusters_capped(
    spark: SparkSession, data_dir: str, max_length: int = features.CAPPED_MAX_LENGTH
) -> DataFrame:
    """Playlist clustering on each source's first ``max_length`` plays."""
    entries = pl.unit_entries(inputs.detections(spark, data_dir), max_length)
    return cluster_entries_and_write(entries, "playlist-clusters-capped")


def playlist_clusters_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log to playlist labels; bad lines and unloggable plays set aside."""
    kept, _ = features.loggable_plays(spark, data_dir, "playlist-ingest")
    return cluster_entries_and_write(pl.unit_entries(kept), "playlist-clusters-log")


def behavior_kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of centres and summed squared distance of a behaviour fit."""
    vectors = _profile_points(pf.source_profiles(inputs.detections(spark, data_dir)))
    points = km.cached_points(vectors)
    try:
        centres = km.fit_kmeans(points, K, MAX_ITER, SEED, checked=True)
        cost = km.wsse_value(points, centres)
    finally:
        points.unpersist()
    return spark.createDataFrame([(len(centres), cost)], "centers int, wsse double")


def behavior_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of seeded k-means on detection profiles for k = 2, 4, ..., 18."""
    vectors = _profile_points(pf.source_profiles(inputs.detections(spark, data_dir)))
    return km.cost_curve(vectors)


def playlist_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of seeded k-means on playlist vectors for k = 2, 4, ..., 18."""
    return _entry_cost_curve(pl.unit_entries(inputs.detections(spark, data_dir)))


def profile_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of seeded k-means on the stored profiles for k = 2, 4, ..., 18."""
    return km.cost_curve(_profile_points(inputs.source_profiles(spark, data_dir)))


def behavior_cost_curve_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of deterministic k-means on detection profiles for k = 2, 4, ..., 18."""
    vectors = _profile_points(pf.source_profiles(inputs.detections(spark, data_dir)))
    return km.cost_curve(vectors, reproducible=True)


def playlist_cost_curve_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of deterministic k-means on playlist vectors for k = 2, 4, ..., 18."""
    return _entry_cost_curve(pl.unit_entries(inputs.detections(spark, data_dir)), reproducible=True)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deterministic behaviour cost curve with the elbow's k marked ``chosen``.

    The elbow is the k farthest below the straight line from the first to the
    last point of the curve, both axes scaled to [0, 1]: past it, more
    clusters buy little.
    """
    curve = behavior_cost_curve_reproducible(spark, data_dir).collect()
    chosen = km.elbow([(r["k"], r["wsse"]) for r in curve])
    schema = StructType([
        StructField("k", IntegerType(), False),
        StructField("wsse", DoubleType(), False),
        StructField("chosen", BooleanType(), False),
    ])
    return spark.createDataFrame([(r["k"], r["wsse"], r["k"] == chosen) for r in curve], schema)


def relabel_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current nearest stored centre of every source beside its earlier label."""
    centres = km.read_centres(inputs.cluster_centers(spark, data_dir))
    profiles = pf.source_profiles(inputs.detections(spark, data_dir))
    return reports.relabel_sources(profiles, centres, inputs.assignments(spark, data_dir))


def fresh_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre of every source with plays."""
    centres = km.read_centres(inputs.cluster_centers(spark, data_dir))
    profiles = pf.source_profiles(inputs.detections(spark, data_dir))
    return km.assign(pf.profile_vectors(profiles), centres).select("source_id", "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources per cluster label of the stored assignments."""
    return reports.cluster_sizes(inputs.assignments(spark, data_dir))


def cluster_play_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play volume, variety and weekend share of each stored cluster."""
    return reports.cluster_play_summary(
        inputs.assignments(spark, data_dir), inputs.detections(spark, data_dir)
    )


def unassigned_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources with plays but no label, and labels without plays."""
    return reports.unassigned_sources(
        inputs.assignments(spark, data_dir), inputs.detections(spark, data_dir)
    )


def format_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels as ``source_id,cluster`` text lines."""
    return sinks.format_assignments(inputs.assignments(spark, data_dir))


def write_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored labels to one headerless file in a new folder; return its lines."""
    out = new_output(spark, "assignments")
    sinks.write_assignments(inputs.assignments(spark, data_dir), out, single_file=True)
    return sinks.read_lines(spark, out)


def write_assignments_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored labels as many headerless files in parallel; return all lines."""
    out = new_output(spark, "assignments-parallel")
    sinks.write_assignments(inputs.assignments(spark, data_dir), out, single_file=False)
    return sinks.read_lines(spark, out)
