"""Repeating stretches of words, against a search of every lag. All texts are made up."""

import random

from pyspark.sql import functions as F

from playlog.llm import runs
from tests.llm.rows import documents, odd_documents, prose


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = lag
        for i in range(lag, len(words) + 1):
            if i == len(words) or words[i] != words[i - lag]:
                if i - start + lag >= max(24, 3 * lag):
                    found.setdefault((start - lag, i - start + lag), lag)
                start = i + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def nested(chance, depth):
    """A word, or a few repeats of nested texts."""
    if depth == 0:
        return [chance.choice("ab")]
    part = [w for _ in range(chance.randrange(1, 4)) for w in nested(chance, depth - 1)]
    return part * chance.choice([1, 1, 2, 3, 5, 9])


def test_runs_equal_a_search_of_every_lag():
    chance = random.Random(5)
    for i in range(600):
        text = nested(chance, chance.randrange(1, 5))[:400] + nested(chance, 3)[:300]
        if i % 3 == 0:
            text[chance.randrange(len(text))] = "c"
        words = [w.encode() for w in text]
        assert runs.find_runs(words) == plain_runs(words), text


def test_repeats_after_the_first_period_go(spark):
    loop = "one two three four five six seven eight nine".split()
    before, after = prose(1, 50), prose(2, 50)
    text = f"{before}\n {' '.join(loop * 4)} one two\t{after}"
    (row,) = runs.periodic_runs(documents(spark, [text])).select("*", runs.strongest(F.col("runs")).alias("best")).collect()
    assert [tuple(r) for r in row["runs"]] == [(50, 38, 9)] and tuple(row["best"]) == (50, 38, 9)
    assert row["kept"] == f"{before} {' '.join(loop)} {after}"


def test_the_strongest_run_has_most_periods(spark):
    rows = [([(0, 30, 10), (40, 60, 20), (200, 100, 3), (400, 200, 6)],), ([],)]
    frame = spark.createDataFrame(rows, "runs array<struct<start:long,length:long,period:long>>")
    best = [r[0] for r in frame.select(runs.strongest(F.col("runs"))).collect()]
    assert tuple(best[0]) == (200, 100, 3) and best[1] is None


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = runs.periodic_runs(docs, keep=("doc_id", "kept", "start")).toDF("doc_id", "a", "b", "runs", "kept").collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] == 10:
            assert [tuple(x) for x in r["runs"]] == [(0, 60_000, 1)] and r["kept"] == "long"
        elif r["doc_id"] in (0, 1, 2):
            assert r["runs"] == [] and r["kept"] == ""
    assert runs.periodic_runs(docs.limit(0)).count() == 0
