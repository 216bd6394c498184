"""K-means: nearest-centre rule, deterministic Lloyd fit and the seeded fit."""

import hashlib

import numpy as np
import pytest

from playlog.operators import kmeans as km


def brute_lloyd(ids, points, k, max_iter=100, same=0.0):
    """Plain NumPy Lloyd's algorithm with the same start and tie rules.

    Squared distances that differ by at most ``same`` count as a tie.
    """
    order = sorted(range(len(ids)), key=lambda i: (hashlib.md5(str(ids[i]).encode()).hexdigest(), ids[i]))
    centres = np.array([points[i] for i in order[:k]], dtype=float)
    for _ in range(max_iter):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = (d <= d.min(axis=1, keepdims=True) + same).argmax(axis=1)
        new = centres.copy()
        for j in range(len(centres)):
            members = points[labels == j]
            if len(members):
                new[j] = members.mean(axis=0)
        moved = not np.allclose(new, centres, rtol=1e-12, atol=0)
        centres = new
        if not moved:
            break
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return centres, (d <= d.min(axis=1, keepdims=True) + same).argmax(axis=1), d.min(axis=1)


def frame(spark, ids, points):
    return spark.createDataFrame(
        [(int(i), [float(x) for x in p]) for i, p in zip(ids, points)],
        "source_id bigint, features array<double>",
    )


@pytest.mark.parametrize("dims", [2, 5, 40])
def test_reproducible_fit_matches_numpy(spark, dims):
    rng = np.random.default_rng(dims)
    blobs = rng.normal(size=(4, dims)) * 10
    points = np.vstack([b + rng.normal(size=(15, dims)) for b in blobs])
    ids = list(range(1000, 1000 + len(points)))
    want_centres, want_labels, want_d = brute_lloyd(ids, points, 8)
    vectors = frame(spark, ids, points)
    centres = km.fit_reproducible(vectors, 8, 100)
    np.testing.assert_allclose(np.array(centres), want_centres, rtol=1e-9, atol=1e-9)
    got = {r["source_id"]: (r["cluster"], r["sq_dist"]) for r in km.assign(vectors, centres).collect()}
    for i, label, d in zip(ids, want_labels, want_d):
        assert got[i][0] == label
        assert got[i][1] == pytest.approx(d, rel=1e-9, abs=1e-12)


def test_short_vectors_count_as_zero_padded(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(30):
        n = int(rng.integers(1, 40))
        v = rng.random(n)
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)]))
    width = max(len(v) for _, v in rows)
    padded = np.array([v + [0.0] * (width - len(v)) for _, v in rows])
    ids = [i for i, _ in rows]
    want_centres, want_labels, _ = brute_lloyd(ids, padded, 5)
    short = spark.createDataFrame(rows, "source_id bigint, features array<double>")
    centres = km.fit_reproducible(short, 5, 100)
    np.testing.assert_allclose(np.array(centres), want_centres, rtol=1e-9, atol=1e-12)
    got = {r["source_id"]: r["cluster"] for r in km.assign(short, centres).collect()}
    assert [got[i] for i in ids] == list(want_labels)


def test_curve_has_the_cost_of_each_fit(spark):
    rng = np.random.default_rng(3)
    points = rng.random((40, 3)) * 5
    curve = km.cost_curve(frame(spark, range(40), points), [2, 4, 6], reproducible=True)
    for k, wsse in curve.collect():
        assert wsse == pytest.approx(brute_lloyd(range(40), points, k)[2].sum())


def test_centres_are_means_even_when_stopped_early(spark):
    rng = np.random.default_rng(5)
    points = rng.random((200, 2)) * 5
    vectors = frame(spark, range(200), points)
    for max_iter in (1, 2, 100):
        fitted = km.fit_with_members(vectors, 8, max_iter)
        want, labels, _ = brute_lloyd(range(200), points, 8, max_iter - 1)
        for j, centre, members, cost in fitted:
            mine = points[labels == j]
            assert members == len(mine)
            assert centre == pytest.approx(mine.mean(axis=0))
            assert cost == pytest.approx(((mine - mine.mean(axis=0)) ** 2).sum())


def test_ties_go_to_lowest_cluster(spark):
    vectors = frame(spark, [1], [[1.0, 0.0]])
    got = km.assign(vectors, [[0.0, 0.0], [2.0, 0.0]]).collect()[0]
    assert got["cluster"] == 0 and got["sq_dist"] == 1.0


def test_seeded_fit_two_clusters(spark):
    vectors = frame(spark, range(4), [[0, 0], [0, 2], [10, 0], [10, 2]])
    centres = km.fit_kmeans(vectors, 2, 100, seed=42)
    assert sorted(map(tuple, centres)) == [(0.0, 1.0), (10.0, 1.0)]
    assert km.wsse_value(vectors, centres) == pytest.approx(4.0)


def test_fewer_distinct_points_than_k(spark):
    pts = [[1, 2]] * 5 + [[3, 4]] * 5 + [[9, 9]] * 5
    vectors = frame(spark, range(15), pts)
    centres = km.fit_kmeans(vectors, 8, 100, seed=42)
    assert sorted(set(map(tuple, centres))) == [(1.0, 2.0), (3.0, 4.0), (9.0, 9.0)]
    assert km.wsse_value(vectors, centres) == pytest.approx(0.0)
    one = frame(spark, range(5), [[1, 1]] * 5)
    assert [tuple(c) for c in km.fit_kmeans(one, 2, 100, seed=42)] == [(1.0, 1.0)]


def test_bad_points_are_rejected(spark):
    with pytest.raises(ValueError, match="empty"):
        km.check_vectors(spark.createDataFrame([], "source_id bigint, features array<double>"))
    bad = frame(spark, [5, 6], [[1.0, float("nan")], [1.0, 2.0]])
    with pytest.raises(ValueError, match="source 5"):
        km.check_vectors(bad)


def test_update_step_keeps_empty_centre(spark):
    vectors = frame(spark, range(3), [[0, 0], [0, 2], [1, 1]])
    rows = {r["cluster"]: r for r in km.update_step(vectors, [[0, 1], [50, 50]]).collect()}
    assert rows[0]["members"] == 3 and rows[0]["center"] == pytest.approx([1 / 3, 1.0])
    assert rows[1]["members"] == 0 and rows[1]["center"] == [50.0, 50.0]


def test_elbow_picks_the_bend():
    curve = [(2, 100.0), (4, 30.0), (6, 20.0), (8, 15.0), (10, 12.0)]
    assert km.elbow(curve) == 4


@pytest.mark.parametrize("width", [3, 16, 17])
def test_short_vectors_at_every_width(spark, width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(40, width))
    sizes = np.append(width, rng.integers(1, width + 1, 39))
    points[np.arange(width) >= sizes[:, None]] = 0
    rows = [(i, p[:n].tolist()) for i, (p, n) in enumerate(zip(points, sizes))]
    vectors = spark.createDataFrame(rows, "source_id bigint, features array<double>")
    centres = km.fit_reproducible(vectors, 4)
    want, labels, away = brute_lloyd(list(range(40)), points, 4)
    np.testing.assert_allclose(np.array(centres), want, rtol=1e-9, atol=1e-9)
    got = {r["source_id"]: r["cluster"] for r in km.assign(vectors, centres).collect()}
    assert [got[i] for i in range(40)] == labels.tolist()
    assert km.wsse_value(vectors, km.fit_kmeans(vectors, 4)) > 0


def test_a_pass_over_few_points_takes_one_task(spark):
    points = km.cached_points(spark.range(50).selectExpr("id AS source_id", "array(cast(id AS double)) AS features").repartition(8))
    assert km._in_few_tasks(points).rdd.getNumPartitions() == 1
    points.unpersist()
