"""The quality classifier on held-out labels, and the whole pipeline on odd rows."""

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import jobs, quality
from tests.llm.rows import documents, odd_documents, prose, write_tables


def test_held_out_labels(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality is not null")
    rows = jobs.score_quality(spark, sf_mid).join(labels, "doc_id").where("held_out").collect()
    right = np.mean([r["predicted"] == r["quality"] for r in rows])
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    ranked = np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good])
    assert right >= 0.9
    assert ranked >= 0.95


def test_positives_and_a_prior_are_enough():
    """No row is labelled bad, and a third of the unlabelled ones are good."""
    chance = np.random.default_rng(0)
    good, more = chance.normal(1.0, 1.0, (400, 6)), chance.normal(1.0, 1.0, (300, 6))
    bad = chance.normal(-1.0, 1.0, (600, 6))
    model = quality.fit_rows(good, np.concatenate([more, bad]), prior=1 / 3)
    assert (model.score(chance.normal(1.0, 1.0, (500, 6))) > 0.5).mean() > 0.9
    assert (model.score(chance.normal(-1.0, 1.0, (500, 6))) < 0.5).mean() > 0.9


def test_odd_rows(spark):
    docs = odd_documents(spark)
    model = quality.fit(docs, docs.where("doc_id % 2 = 0"), 0.5)
    scores = [r[0] for r in docs.select(quality.score(F.col("text"), model)).collect()]
    assert len(scores) == docs.count()
    assert all(0 <= s <= 1 for s in scores)
    empty = quality.fit(docs, docs.limit(0), 0.25)
    assert [r[0] for r in docs.select(quality.score(F.col("text"), empty)).collect()] == pytest.approx([0.25] * docs.count())


def test_pipeline_on_odd_rows(spark, tmp_path, monkeypatch):
    """Every stage takes rows of all kinds; copies go and a leaked item goes."""
    item = prose(77, 40)
    texts = [prose(i, 120) for i in range(30)]
    texts += [texts[0], texts[1] + " more", prose(60, 20) + " " + item, None, "", "x"]
    docs = documents(spark, texts, [None, "a", "b"] * 12)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, None) for i in range(20)], "doc_id long, quality int, toxic int")
    folder = write_tables(docs, str(tmp_path), benchmark=benchmark, labels=labels)
    monkeypatch.setattr(jobs, "KEEP_SCORE", 0.0)  # what the classifier rejects is tested above
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.stored(stage(spark, kept, folder), "stage")
        seen[name] = [r["doc_id"] for r in kept.select("doc_id").collect()]
        if name != "token files":
            assert kept.columns == docs.columns
    assert 30 not in seen["near-duplicates"] and 0 in seen["near-duplicates"]
    assert 32 in seen["near-duplicates"] and 32 not in seen["benchmark decontamination"]
    assert sorted(seen["token files"]) == sorted(seen["source mixing"])
    empty = write_tables(docs.limit(0), str(tmp_path / "none"), benchmark=benchmark, labels=labels)
    assert corpus_pipeline.run(spark, empty).collect() == []
