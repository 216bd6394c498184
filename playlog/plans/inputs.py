"""Loading the tables a job reads from its data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.sources.logs import read_log_lines


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_lines(spark, f"{data_dir.rstrip('/')}/log_lines.parquet")


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "detections").select("created_at", "source_id", "track_id")


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "source_profiles")


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "cluster_centers").select("cluster", "center")


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "assignments").select("source_id", "cluster")
