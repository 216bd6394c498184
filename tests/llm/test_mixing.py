"""Source mixing: targets against sharing in turns, and what the mix takes."""

import math

import pytest

from playlog.llm import mixing
from tests.llm.rows import documents, odd_documents, prose

WEIGHTS = [5.0, 2.0, 1.0]


def shared(sizes, weights, share, most):
    """Targets by handing out what is left, until no source is above its limit."""
    limits = {s: most * n for s, n in sizes.items()}
    full, budget = {}, share * sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        left = budget - sum(full.values())
        given = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: limits[s] for s in given if given[s] > limits[s]}
        if not over:
            return full | given
        full |= over


@pytest.mark.parametrize("sizes", [[90, 500, 900, 10, 3000], [100, 100, 100], [5000, 20, 1], [7]])
def test_targets(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes))]
    rows = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
    got = mixing.targets(mixing.repeating_weights(rows, WEIGHTS), 1.5, 2.0).collect()
    weights = {n: WEIGHTS[i % 3] for i, n in enumerate(names)}
    want = shared(dict(zip(names, sizes, strict=True)), weights, 1.5, 2.0)
    for r in got:
        assert math.isclose(r["target"], want[r["source"]])


def test_sources_come_near_their_targets_in_any_layout(spark, monkeypatch):
    texts = [prose(i, 5 + i * 7 % 50) for i in range(400)]
    names = [[None, "b", "Z", "a", "a", "a"][i % 6] for i in range(400)]
    docs = documents(spark, texts, names).withColumn("size", mixing.word_count("text"))
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 30)
    rows = mixing.mix(docs, WEIGHTS).collect()
    assert len(rows) == 400
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    for own in by_source.values():
        taken = sum(r["copies"] * r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own)
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert all(0 <= r["copies"] <= 2 for r in rows)
    again = mixing.mix(docs.repartition(7), WEIGHTS).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}
    plan = mixing.mix(docs, WEIGHTS)
    assert mixing.mixed(docs, plan).count() == sum(r["copies"] for r in rows)


@pytest.mark.parametrize("slots", [3, 10_000])
def test_the_mix_ends_where_finish_times_use_up_the_budget(spark, monkeypatch, slots):
    monkeypatch.setattr(mixing, "SLOTS", slots)
    docs = documents(spark, [prose(i, 1 + i * 7 % 60) for i in range(300)], [["a", "b", "b", "b"][i % 4] for i in range(300)])
    rows = mixing.mix(docs.withColumn("size", mixing.word_count("text")), WEIGHTS).collect()
    readings = sorted(
        (r["finish_time"] + n * r["source_size"] / r["weight"], r["doc_id"], r["size"], n < r["copies"]) for r in rows for n in (0, 1)
    )
    left = 1.5 * sum(r["size"] for r in rows)
    for _, _, size, taken in readings:
        left = left - size if left >= size else -1  # nothing fits after the first that doesn't
        assert taken == (left >= 0)


def test_finish_times_serve_sources_by_weight(spark):
    """However early the mix is cut, words are shared nearly by weight."""
    docs = documents(spark, [prose(i, 10) for i in range(600)], ["a", "b", "c"] * 200)
    docs = docs.withColumn("size", mixing.word_count("text"))
    first = mixing.mixed(docs, mixing.mix(docs, WEIGHTS)).limit(160).groupBy("source").count()
    assert {r["source"]: r["count"] for r in first.collect()} == pytest.approx({"a": 100, "b": 40, "c": 20}, abs=2)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    sized = docs.withColumn("size", mixing.word_count("text"))
    plan = mixing.mix(sized, WEIGHTS)
    assert plan.count() == docs.count()
    assert mixing.mixed(docs, plan).schema == docs.schema
    assert mixing.mixed(docs, plan).count() > 0
    assert mixing.mix(sized.limit(0), WEIGHTS).collect() == []
    silent = documents(spark, [None, ""]).withColumn("size", mixing.word_count("text"))
    assert [r["copies"] for r in mixing.mix(silent, WEIGHTS).collect()] == [1, 1]
