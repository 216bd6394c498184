"""Streaming jobs: raw-log ingest, running counts, profiles, playlists and labels.

Each ``start_*`` function builds a streaming query from a streaming DataFrame
(for example ``spark.readStream.parquet(folder)``), a state folder and a
checkpoint location, and returns the started query. Each ``read_*`` function
gives the current result from the state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlog.operators import kmeans as km
from playlog.operators import playlists as pl
from playlog.operators import profiles as pf
from playlog.sources import logs
from playlog.streaming.state import latest_per_key, read_batches, write_batch

LOG_SCHEMA = "file_name string, line_no bigint, value string"
DETECTION_SCHEMA = "created_at timestamp_ntz, source_id bigint, track_id bigint"
PAIR_SCHEMA = "source_id bigint, track_id bigint, plays bigint, weekend_plays bigint, batch bigint"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def start_log_ingest(
    lines: DataFrame, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream raw lines into ``state/table=detections`` and ``state/table=quarantine``.

    Each line is judged alone, so there is no watermark and a late line is
    never dropped. One write per micro-batch routes both tables.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(logs._routed(batch), state, batch_id, partition_by=["table"])

    return _start(lines, handle, checkpoint, available_now)


def read_log_ingest(spark: SparkSession, state: str, table: str = "detections") -> DataFrame:
    columns = logs.DETECTION_COLUMNS if table == "detections" else logs.QUARANTINE_COLUMNS
    return read_batches(spark, state).where(F.col("table") == table).select(*columns)


def _pair_state_handler(state: str, from_log: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if from_log:
            routed = logs._routed(batch).persist()
            try:
                bad = routed.where(F.col("table") == "quarantine").select(*logs.QUARANTINE_COLUMNS)
                write_batch(bad, f"{state}/quarantine", batch_id)
                good = routed.where(F.col("table") == "detections")
                write_batch(pf.pair_counts(good), f"{state}/pairs", batch_id)
            finally:
                routed.unpersist()
        else:
            write_batch(pf.pair_counts(batch), f"{state}/pairs", batch_id)
    return handle


def _pairs(spark: SparkSession, state: str) -> DataFrame:
    return read_batches(spark, f"{state}/pairs", PAIR_SCHEMA).drop("batch")


def start_play_counts(
    stream: DataFrame, state: str, checkpoint: str, from_log: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-``(source, track)`` play and weekend counts of each micro-batch.

    ``from_log=True`` reads raw lines: bad lines go to ``state/quarantine``
    and only good plays are counted.
    """
    return _start(stream, _pair_state_handler(state, from_log), checkpoint, available_now)


def read_play_counts(spark: SparkSession, state: str) -> DataFrame:
    """Per source: plays, distinct tracks and weekend plays over all batches so far."""
    merged = _pairs(spark, state).groupBy("source_id", "track_id").agg(
        F.sum("plays").alias("plays"), F.sum("weekend_plays").alias("weekend_plays")
    )
    return pf.counts_from_pairs(merged)


def start_source_profiles(
    detections: DataFrame, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep pair counts per batch and rewrite the profiles of the sources each batch touches.

    ``state/profiles/batch=<id>`` holds the new profile of every source seen in
    that batch, computed over all its plays so far; the current profile of a
    source is the one from its latest batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(pf.pair_counts(batch), f"{state}/pairs", batch_id)
        touched = spark.read.parquet(f"{state}/pairs").where(F.col("batch") == batch_id)
        keys = touched.select("source_id").distinct()
        pairs = _pairs(spark, state).join(keys, "source_id", "left_semi")
        merged = pairs.groupBy("source_id", "track_id").agg(
            F.sum("plays").alias("plays"), F.sum("weekend_plays").alias("weekend_plays")
        )
        write_batch(pf.profiles_from_counts(pf.counts_from_pairs(merged)),
                    f"{state}/profiles", batch_id)

    return _start(detections, handle, checkpoint, available_now)


def read_source_profiles(spark: SparkSession, state: str) -> DataFrame:
    """The current profile of every source (its latest refresh)."""
    return latest_per_key(spark.read.parquet(f"{state}/profiles"))


def start_assign_clusters(
    detections: DataFrame, centres: km.Centres, state: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Relabel every source a batch touches with the nearest fixed centre.

    ``state/labels/batch=<id>`` holds ``source_id, cluster, plays`` of the
    touched sources, from their profiles over all plays so far.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(pf.pair_counts(batch), f"{state}/pairs", batch_id)
        touched = spark.read.parquet(f"{state}/pairs").where(F.col("batch") == batch_id)
        keys = touched.select("source_id").distinct()
        pairs = _pairs(spark, state).join(keys, "source_id", "left_semi")
        merged = pairs.groupBy("source_id", "track_id").agg(
            F.sum("plays").alias("plays"), F.sum("weekend_plays").alias("weekend_plays")
        )
        counts = pf.counts_from_pairs(merged)
        vectors = pf.profile_vectors(pf.profiles_from_counts(counts))
        labels = km.assign(vectors, centres).join(
            counts.select("source_id", "plays"), "source_id"
        ).select("source_id", "cluster", "plays")
        write_batch(labels, f"{state}/labels", batch_id)

    return _start(detections, handle, checkpoint, available_now)


def read_assign_clusters(spark: SparkSession, state: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(f"{state}/labels"))


def start_playlists(
    detections: DataFrame, state: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each batch's plays to ``state/plays``; playlists are ordered on read.

    Order is by play time, never by arrival, so a late row lands in its place.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("created_at", "source_id", "track_id"), f"{state}/plays", batch_id)

    return _start(detections, handle, checkpoint, available_now)


def read_playlists(spark: SparkSession, state: str, max_length: int | None = None) -> DataFrame:
    plays = read_batches(spark, f"{state}/plays", DETECTION_SCHEMA + ", batch bigint")
    return pl.playlists(plays.drop("batch"), max_length)
