"""Per-batch state folders shared by the streaming and incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.sources.tables import exists, list_dir


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as ``path/batch=<id>``, replacing only that batch's folder.

    Rewriting the same batch id (a replay after a restart) replaces what an
    earlier attempt wrote, so each batch is stored once.
    """
    tagged = df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch")
        .parquet(path)
    )


def has_batches(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS") or any(
        name.startswith("batch=") or "=" in name for name in list_dir(spark, path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written under ``path`` (with their ``batch`` column)."""
    if not has_batches(spark, path):
        if schema is None:
            raise FileNotFoundError(f"no batches under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def latest_per_key(df: DataFrame, key: str = "source_id", order: str = "batch") -> DataFrame:
    """For each key, the row from its highest ``order`` value."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", order)
