"""Small-world graph search, against all distances."""

import math

import numpy as np

from playlog.llm import neighbours


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def nearest(vectors, queries, k):
    out = {}
    for q in queries:
        away = sorted((math.dist(vectors[q], v), i) for i, v in vectors.items() if i != q)
        out[q] = away[:k]
    return out


def test_recall_over_several_shards(spark):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(20, 24))
    points = (centres[chance.integers(0, 20, 3000)] + 0.4 * chance.normal(size=(3000, 24))).astype(np.float32)
    vectors = {i: p.astype(float).tolist() for i, p in enumerate(points)}
    rows = frame(spark, list(vectors.items()))
    index = neighbours.build_index(rows, members=11, shard_rows=1000)
    assert index.count() == 3
    found = neighbours.search(index, rows.where("vec_id % 50 = 0"), 10).collect()
    want = nearest(vectors, range(0, 3000, 50), 10)
    hits = sum(r["vec_id"] in {i for _, i in want[r["query_id"]]} for r in found)
    assert len(found) == 600
    assert hits >= 0.95 * 600
    for r in found:
        assert math.isclose(r["score"], math.dist(vectors[r["query_id"]], vectors[r["vec_id"]]), rel_tol=1e-12)


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 1.0]) for i in range(30)] + [(100, [1.0, 2.0]), (101, [2.0, 1.0]), (102, [5.0, 5.0])]
    rows += [(200, None), (201, [0.0, 0.0]), (202, [1.0, None]), (203, [float("nan"), 1.0]), (204, [float("inf"), 1.0])]
    rows += [(205, []), (300, [1.0, 0.0, 0.0])]
    vectors = frame(spark, rows)
    found = neighbours.search(neighbours.build_index(vectors, members=6), vectors, 5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    usable = {i: v for i, v in rows if i < 200}
    assert got == nearest(usable, usable, 5)


def test_fewer_vectors_than_asked_for(spark):
    vectors = frame(spark, [(1, [1.0]), (2, [3.0]), (3, [2.0])])
    index = neighbours.build_index(vectors, members=11)
    found = neighbours.search(index, vectors.where("vec_id = 1"), 10).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 1.0), (1, 2, 2, 2.0)]
    none = vectors.limit(0)
    assert neighbours.search(index, none, 10).collect() == []
    assert neighbours.search(neighbours.build_index(none, members=11), vectors, 10).collect() == []
