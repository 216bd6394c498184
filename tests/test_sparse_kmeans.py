"""K-means over sparse vectors: against the same fit on dense arrays, and the laws of the jobs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playlog.operators import playlists as pl
from playlog.operators import sparse_kmeans as sk
from playlog.plans import clustering
from tests.test_kmeans import brute_lloyd


def detections(spark, plays):
    rows = [(f"2026-02-{2 + m // 1440:02d} {m // 60 % 24:02d}:{m % 60:02d}:00", s, t) for s, m, t in plays]
    return spark.createDataFrame(rows, "at string, source_id long, track_id long").selectExpr(
        "cast(at AS timestamp_ntz) AS created_at", "source_id", "track_id"
    )


def random_plays(seed, sources=40):
    chance = random.Random(seed)
    plays = []
    for s in range(sources):
        taste = chance.randrange(4) * 50
        # One source has most plays.
        for _ in range(400 if s == 3 else chance.randrange(1, 30)):
            plays.append((s, chance.randrange(3 * 1440), 1 + taste + chance.randrange(20)))
    return plays


def dense(entries):
    rows = entries.collect()
    ids = sorted({r["source_id"] for r in rows})
    places = {p: i for i, p in enumerate(sorted({r["position"] for r in rows}))}
    out = np.zeros((len(ids), len(places)))
    for r in rows:
        out[ids.index(r["source_id"]), places[r["position"]]] = r["value"]
    return ids, out


def test_playlist_positions_match_whole_playlists(spark):
    plays = detections(spark, random_plays(1))
    whole = {r["source_id"]: r["tracks"] for r in pl.playlists(plays).collect()}
    placed = defaultdict(dict)
    for r in pl.placed_plays(plays).collect():
        placed[r["source_id"]][r["position"]] = r["track_id"]
    assert {s: [t[i] for i in range(len(t))] for s, t in placed.items()} == whole
    cut = {r["source_id"]: r["tracks"] for r in pl.playlists(plays, max_length=7).collect()}
    assert cut == {s: t[:7] for s, t in whole.items()}


def test_hours_keep_their_places(spark):
    plays = [(1, 0, 5), (1, 10, 6), (1, 130, 7), (2, 20, 8), (2, 70, 9), (2, 80, 4), (2, 75, 3), (3, 70, 2), (3, 70, 2)]
    found = {(r["source_id"], r["position"]): r["track_id"] for r in pl.placed_plays(detections(spark, plays), aligned=True).collect()}
    # Hour 0 has two places, hour 1 three and hour 2 one.
    assert found == {(1, 0): 5, (1, 1): 6, (1, 5): 7, (2, 0): 8, (2, 2): 9, (2, 3): 3, (2, 4): 4, (3, 2): 2, (3, 3): 2}


@pytest.mark.parametrize("kind", ["playlist", "aligned", "tracks"])
def test_reproducible_fit_matches_dense_arrays(spark, kind):
    plays = detections(spark, random_plays(2))
    entries = pl.track_entries(plays) if kind == "tracks" else pl.unit_entries(plays, aligned=kind == "aligned")
    ids, vectors = dense(entries)
    np.testing.assert_allclose((vectors**2).sum(axis=1), 1)
    centres, labels, away = brute_lloyd(ids, vectors, 6, same=1e-12)
    fitted = sk.fit(sk.cached_entries(entries), 6, reproducible=True)
    found = {r["source_id"]: r for r in fitted.labels.collect()}
    assert [found[i]["cluster"] for i in ids] == labels.tolist()
    assert [found[i]["sq_dist"] for i in ids] == pytest.approx(away.tolist(), abs=1e-9)
    assert fitted.cost == pytest.approx(away.sum())
    rows = sorted(fitted.centres.collect(), key=lambda r: r["position"])
    np.testing.assert_allclose(np.array([r[1:] for r in rows]).T, centres, atol=1e-12)


def test_seeded_fits_keep_their_laws(spark, tmp_path):
    detections(spark, random_plays(3)).write.parquet(f"{tmp_path}/detections.parquet")
    for job in (clustering.playlist_clusters, clustering.shared_track_clusters, clustering.time_aligned_playlist_clusters, clustering.hourly_behavior_clusters):
        labels = {r["source_id"]: r["cluster"] for r in job(spark, str(tmp_path)).collect()}
        assert set(labels) == set(range(40)) and set(labels.values()) <= set(range(8))
    entries = pl.track_entries(spark.read.parquet(f"{tmp_path}/detections.parquet"))
    ids, vectors = dense(entries)
    fitted = sk.fit(sk.cached_entries(entries), 4)
    rows = sorted(fitted.centres.collect(), key=lambda r: r["position"])
    away = ((vectors[:, None] - np.array([r[1:] for r in rows]).T[None]) ** 2).sum(axis=2)
    labels = {r["source_id"]: r["cluster"] for r in fitted.labels.collect()}
    assert all(away[n, labels[i]] <= away[n].min() + 1e-9 for n, i in enumerate(ids))
    # Four tastes share no track.
    assert Counter(labels.values()).total() == 40 and fitted.cost < 40 * 0.8


def test_equal_and_zero_vectors(spark):
    plays = [(s, 5 * s, t) for s in range(12) for t in ([1], [7, 8], [9])[s % 3]]
    entries = pl.unit_entries(detections(spark, plays))
    points = sk.cached_entries(entries)
    for k in (2, 3, 8):
        fitted = sk.fit(points, k)
        labels = {r["source_id"]: r["cluster"] for r in fitted.labels.collect()}
        assert fitted.k == min(k, 3) and all(labels[s] == labels[s % 3] for s in range(12))
        assert k == 2 or (fitted.cost == 0 and len(set(labels.values())) == 3)
    centres = sorted(tuple(r["center"]) for r in sk.dense_centres(sk.fit(points, 8)).collect())
    assert centres[0] == (0, 0) and centres[2] == pytest.approx((1, 0)) and math.hypot(*centres[1]) == pytest.approx(1)
    with pytest.raises(ValueError, match="empty"):
        sk.cached_entries(entries.limit(0))


def test_fits_of_a_cost_curve_share_their_passes(spark, tmp_path):
    # Sources 40 to 51 repeat three playlists, so some starts are equal and lose all members.
    plays = random_plays(4) + [(40 + s, m, 7 + s % 3 + m) for s in range(12) for m in range(3)]
    detections(spark, plays).write.parquet(f"{tmp_path}/detections.parquet")
    ids, vectors = dense(pl.unit_entries(spark.read.parquet(f"{tmp_path}/detections.parquet")))
    spark.sparkContext.setJobGroup("cost-curve", "all sizes")
    try:
        found = {r["k"]: r["wsse"] for r in clustering.playlist_cost_curve_reproducible(spark, str(tmp_path)).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("cost-curve"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {k: pytest.approx(brute_lloyd(ids, vectors, k, same=1e-12)[2].sum(), abs=1e-9) for k in range(2, 19, 2)}
    assert jobs < 150


def test_narrow_vectors_keep_all_distances(spark, monkeypatch):
    monkeypatch.setattr(sk, "LONGEST", 5)
    entries = pl.unit_entries(detections(spark, random_plays(5)))
    ids, vectors = dense(entries)
    points = sk.cached_entries(entries)
    narrow, width = sk._narrow(points, 8)
    assert vectors.shape[1] == 400 and width <= 30 + 5
    found = {r["source_id"]: dict(zip(r["positions"], r["values"])) for r in narrow.collect()}
    short = np.array([[found[i].get(p, 0.0) for p in range(width)] for i in ids])
    np.testing.assert_allclose(short @ short.T, vectors @ vectors.T, atol=1e-12)
    labels = brute_lloyd(ids, vectors, 6, same=1e-12)[1].tolist()
    for limit in (sk.NARROW, 0):  # centres held whole, and in blocks of positions
        monkeypatch.setattr(sk, "NARROW", limit)
        assert (sk._narrow(points, 6) is None) == (limit == 0)
        cluster = {r["source_id"]: r["cluster"] for r in sk.fit(points, 6, reproducible=True).labels.collect()}
        assert [cluster[i] for i in ids] == labels


def test_norms_of_whole_playlists_need_no_places(spark):
    entries = pl.unit_entries(detections(spark, random_plays(6)))
    plan = entries._jdf.queryExecution().optimizedPlan().toString()
    # Plays meet the starts of their hours once, and the norms of their sources.
    assert plan.count("Join Inner") == 2


def test_passes_read_packed_vectors(spark):
    rows = [(1, [0, 3], [0.5, 1.0]), (2, [], []), (3, [2], [-1.0])]
    packed = sk._packed(spark.createDataFrame(rows, "source_id long, positions array<long>, values array<double>"))
    table = packed.toArrow().combine_chunks().to_batches()[0]
    for batch in (table, table.slice(1)):
        ids, vectors = next(sk._dense(batch, 4))
        every = {1: [0.5, 0, 0, 1], 2: [0] * 4, 3: [0, 0, -1, 0]}
        assert dict(zip(ids.to_pylist(), vectors.tolist())) == {i: every[i] for i in batch["source_id"].to_pylist()}
    packed.unpersist()


@pytest.mark.parametrize("kind", ["whole", "aligned", "capped"])
def test_plays_are_not_shuffled_after_they_are_placed(spark, kind):
    plays = detections(spark, random_plays(7))
    entries = pl.unit_entries(plays, 5 if kind == "capped" else None, aligned=kind == "aligned")
    plan = entries._jdf.queryExecution().executedPlan().toString()
    after = plan[: plan.index("row_number()")].splitlines()
    assert not [line for line in after if "SortMergeJoin" in line or "Exchange hashpartitioning(hour" in line]


@pytest.mark.parametrize("max_length", [None, 5])
def test_busy_sources_are_placed_hour_by_hour(spark, monkeypatch, max_length):
    plays = detections(spark, random_plays(8))
    order = ["source_id", "position"]
    whole = [(r["source_id"], r["position"], r["track_id"]) for r in pl.placed_plays(plays, max_length).orderBy(order).collect()]
    monkeypatch.setattr(pl, "BUSY", 3)
    cut = [(r["source_id"], r["position"], r["track_id"]) for r in pl.placed_plays(plays, max_length).orderBy(order).collect()]
    assert cut == whole
