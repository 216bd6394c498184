"""Small tables for the tests of the text operators. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "river stone garden window paper morning engine harbour quiet silver market letter bridge winter copper table".split()

# Names that the operators use themselves, here as columns of the input.
CLASHING = [
    "print", "node", "component_id", "anchor", "region", "spans", "_doc", "kept", "n_words", "size", "target",
    "copies", "weight", "finish_time", "_time", "_id", "score", "part", "shard", "start", "item_id", "found",
]

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "one two",
    "Grüße aus Köln, 漢字 und 🎉 " * 3,
    "\x00 zero \x01 byte \x7f",
    " ".join(WORDS * 3),
    " ".join(WORDS * 3),
    "x" * 5_000,
    "long " * 60_000,
]


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + str(chance.randrange(40)) for _ in range(words))


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls, empty and long texts, repeated rows and columns with the operators' own names."""
    docs = documents(spark, ODD_TEXTS, [None, "a", "b", "", "a", "a", "b", None, "a", "c", "a"])
    nameless = docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.unionByName(docs.where("doc_id in (5, 8)")).unionByName(nameless)
    return docs.withColumns({name: F.lit(7) for name in CLASHING})


def write_tables(docs: DataFrame, folder: str, **others: DataFrame) -> str:
    """The tables as Parquet under ``folder``, as the jobs read them."""
    for name, table in {"documents": docs, **others}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder
