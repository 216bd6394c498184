"""Repeated batch runs that merge new input into stored tables exactly once.

- :func:`ingest_new_lines` loads only raw lines whose ``(file_name, line_no)``
  is not loaded yet; each run is a committed folder of its own.
- :func:`upsert_source_profiles` merges a named batch of detections into
  per-``(source, track)`` counts and republishes the profiles table.
- :func:`upsert_assignments` replaces labels by source in a versioned table.

A failed run leaves no committed folder, so readers keep seeing the previous
state and a rerun starts clean; a rerun of a finished run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import profiles as pf
from playlog.operators import reports
from playlog.sources import logs
from playlog.sources.tables import (
    committed_versions,
    exists,
    list_dir,
    read_version,
    write_version,
)

KEY = ["file_name", "line_no"]


def _runs(spark: SparkSession, state: str) -> DataFrame | None:
    versions = committed_versions(spark, state)
    if not versions:
        return None
    paths = [f"{state}/v={v}" for v in versions]
    return spark.read.option("basePath", state).parquet(*paths)


def ingest_new_lines(lines: DataFrame, state: str) -> int:
    """Load the offered lines not loaded by an earlier run; return the run number.

    Good lines go to ``table=detections`` and bad ones to ``table=quarantine``
    of the run's folder, in one write. Lines already loaded, good or bad, are
    skipped by an anti-join on ``(file_name, line_no)``.
    """
    spark = lines.sparkSession
    offered = lines.select(*logs.LINE_COLUMNS).dropDuplicates(KEY)
    done = _runs(spark, state)
    if done is not None:
        offered = offered.join(done.select(*KEY), KEY, "left_anti")
    numbers = [int(n.split("=", 1)[1]) for n in list_dir(spark, state) if n.startswith("v=")]
    run = (max(numbers) + 1) if numbers else 0
    logs._routed(offered).write.mode("errorifexists").partitionBy("table").parquet(
        f"{state}/v={run}"
    )
    return run


def read_ingested_lines(spark: SparkSession, state: str, table: str = "detections") -> DataFrame:
    """Everything the runs loaded into one of the two tables."""
    columns = logs.DETECTION_COLUMNS if table == "detections" else logs.QUARANTINE_COLUMNS
    runs = _runs(spark, state)
    if runs is None:
        raise FileNotFoundError(f"nothing loaded under {state}")
    return runs.where(F.col("table") == table).select(*columns)


def upsert_source_profiles(detections: DataFrame, batch: str, state: str) -> DataFrame:
    """Merge a named batch of detections; return the profiles of all merged plays.

    The batch's per-``(source, track)`` counts are stored once under
    ``state/pairs/batch=<name>``; a batch already stored is not added again.
    The profiles table (``state/profiles``) is then republished from all
    stored counts, which also completes a run that stopped after storing.
    """
    spark = detections.sparkSession
    target = f"{state}/pairs/batch={batch}"
    if not exists(spark, f"{target}/_SUCCESS"):
        pf.pair_counts(detections).write.mode("overwrite").parquet(target)
    pairs = spark.read.parquet(f"{state}/pairs").drop("batch")
    merged = pairs.groupBy("source_id", "track_id").agg(
        F.sum("plays").alias("plays"), F.sum("weekend_plays").alias("weekend_plays")
    )
    write_version(pf.profiles_from_counts(pf.counts_from_pairs(merged)), f"{state}/profiles")
    return read_version(spark, f"{state}/profiles")


def upsert_assignments(fresh: DataFrame, table: str) -> DataFrame:
    """Replace labels by source in a versioned table; return the new version.

    The new version is written beside the old one and becomes current only
    when complete, so a failed run leaves the table readable and unchanged.
    """
    spark = fresh.sparkSession
    current = read_version(spark, table)
    write_version(reports.merge_assignments(current, fresh), table)
    return read_version(spark, table)
