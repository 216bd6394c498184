"""Prepare a corpus of documents for training, stage by stage.

Low-quality documents go first, then near-duplicates but one of each group,
then documents that hold benchmark items. The rest is mixed to the sources'
target weights and written as token files. Each stage is written as Parquet and
read again, so a stage starts from files whatever happened to the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import decontaminate, jobs, mixing, quality, simhash
from playlog.llm.common import stored
from playlog.plans.inputs import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.where(quality.score(F.col("text"), jobs.fit_quality(spark, sf_dir)) >= jobs.KEEP_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows without an id can't be named and stay.
    """
    groups = simhash.near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate.clean(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mixed(docs, mixing.mix(sized, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list what they hold."""
    return jobs.tokenise(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
