"""The text operators over the tables of a data folder, with production settings.

Every job takes ``(spark, data_dir)``, reads whole tables named
``<name>.parquet`` and returns one row per document, vector or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import (
    decontaminate,
    licenses,
    mixing,
    neighbours,
    passages,
    personal_data,
    quality,
    secrets,
    simhash,
    suffixes,
    token_files,
    whitening,
)
from playlog.plans.inputs import table
from playlog.sources.tables import new_output

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
"""Weights that the sources get in turn."""
MIX_SHARE = 1.5
"""Size of the mix as a multiple of the corpus."""
HOLD_OUT = 5
"""One document in so many is kept from training."""
KEEP_SCORE = 0.3
"""Quality score from which a document is kept."""
END_ID = 2
"""Token id that closes a document."""


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of pattern matches, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = secrets.train(secrets.labelled_samples(docs))
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), ratios).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, in order or rearranged."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate.leaks(docs, table(spark, data_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The nearest other vectors of every hundredth embedding."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = neighbours.build_index(vectors, members=k + 1)
    return neighbours.search(index, vectors.where("vec_id % 100 = 0"), k)


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    cut = suffixes.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words."""
    cut = passages.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan(table(spark, data_dir, "documents").select("doc_id", "text"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(docs, SOURCE_WEIGHTS, MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def write_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return tokenise(spark, table(spark, data_dir, "documents"), tokenizer)


def tokenise(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    path = new_output(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, path, tokenizer, END_ID)
    return token_files.read_tokens(spark.read.parquet(path), "ids_crc32 long", token_files.checksum)


def fit_quality(spark: SparkSession, data_dir: str) -> quality.Model:
    """Train on the documents outside the held-out fifth.

    Positives are labelled good; all other documents are unlabelled. The share
    of good ones among the labels estimates the class prior.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0
    docs = table(spark, data_dir, "documents").select("doc_id", "text").where(~held_out)
    labels = table(spark, data_dir, "labels").where(~held_out & F.col("quality").isNotNull())
    good = labels.where("quality = 1").select("doc_id")
    prior = labels.agg(F.avg("quality")).first()[0]
    return quality.fit(docs, good, 0.5 if prior is None else prior)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select(
        "doc_id",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0, F.lit(False)).alias("held_out"),
        quality.score(F.col("text"), fit_quality(spark, data_dir)).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitened component of every usable embedding, with its share of the variance."""
    vectors = table(spark, data_dir, "embeddings").where(whitening.usable(F.col("embedding"))).select("vec_id", "embedding")
    model = whitening.fit(vectors)
    done = vectors.select("vec_id", whitening.whitened(F.col("embedding"), model).alias("found")).select("vec_id", "found.*")
    error = whitening.identity_error(done, "components", len(model.explained))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return done.select("vec_id", "deviation", F.posexplode("components").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of pattern matches, and all spans."""
    found = personal_data.find(table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        rank = personal_data.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.PATTERNS),
        F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )
