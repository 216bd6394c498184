"""Benchmark leaks: the tiling against its definition, and planted items."""

import random

import numpy as np

from playlog.llm import decontaminate
from tests.llm.rows import documents, odd_documents, prose


def longest_free_run(doc, item, used_doc, used_item):
    best = 0
    before = [0] * (len(item) + 1)
    for i, word in enumerate(doc):
        now = [0] * (len(item) + 1)
        for j, other in enumerate(item):
            if word == other and word >= 0 and not used_doc[i] and not used_item[j]:
                now[j + 1] = before[j] + 1
                best = max(best, now[j + 1])
        before = now
    return best


def test_tiles_are_the_longest_common_runs_in_turn():
    chance = random.Random(3)
    for _ in range(60):
        doc = np.array([chance.randrange(-1, 5) for _ in range(60)])
        item = np.array([chance.randrange(0, 5) for _ in range(30)])
        used_doc, used_item = np.zeros(60, bool), np.zeros(30, bool)
        for there, at, length in decontaminate.tile(doc, item, 3):
            assert length == longest_free_run(doc, item, used_doc, used_item)
            assert (doc[there : there + length] == item[at : at + length]).all()
            assert not used_doc[there : there + length].any() and not used_item[at : at + length].any()
            used_doc[there : there + length] = used_item[at : at + length] = True
        assert longest_free_run(doc, item, used_doc, used_item) < 3


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_whole_changed_and_reordered_items_are_found(spark):
    items = [prose(500 + i, 40) for i in range(12)]
    words = items[3].split()
    texts = [
        prose(1, 200) + " " + items[0] + " " + prose(2, 100),
        items[1].upper().replace(" ", ", "),
        " ".join(items[2].split()[:20]) + " " + prose(4, 50),  # half of it: no leak
        " ".join(words[20:]) + " and then " + " ".join(words[:20]),
        prose(5, 300),
        items[5] + " " + items[6],
    ]
    docs, tests = documents(spark, texts), benchmark(spark, items)
    for block in (30, 500_000):
        found = decontaminate.leaks(docs, tests, block_words=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (3, 3), (5, 5), (5, 6)}
        assert {r["tiles"] for r in found if r["doc_id"] == 3} == {2}
        assert [r[0] for r in decontaminate.clean(docs, tests, block_words=block).select("doc_id").orderBy("doc_id").collect()] == [2, 4]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    tests = benchmark(spark, [None, "", "one two", " ".join(["long"] * 30), "Grüße aus Köln, 漢字 und 🎉"])
    leaked = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, tests).collect()}
    assert leaked == {(10, 3), (5, 4)}
    kept = decontaminate.clean(docs, tests)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 3
    assert decontaminate.clean(docs, tests.limit(0)).count() == docs.count()
    assert decontaminate.leaks(docs.limit(0), tests).collect() == []
