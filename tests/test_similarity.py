"""Similar sources against a comparison of all pairs."""

import random

import pyarrow as pa
import pytest

from playlog.operators import similarity


def brute(sets, n):
    out = {}
    for a, mine in sets.items():
        rated = sorted((-len(mine & theirs) / len(mine | theirs), b, len(mine & theirs)) for b, theirs in sets.items() if b != a and mine & theirs)
        out |= {(a, i + 1): (b, shared, pytest.approx(-s)) for i, (s, b, shared) in enumerate(rated[:n])}
    return out


@pytest.mark.parametrize("n, part", [(1, 10_000), (3, 7), (10, 7)])
def test_equals_a_comparison_of_all_pairs(spark, n, part):
    chance = random.Random(n)
    sets = {}
    for s in range(90):
        # Track 0 is played by nearly all; some sources are copies of others, some play alone.
        popular = {t for t in range(12) if chance.random() < 1 / (1 + t)}
        sets[s] = popular | {100 * (s % 9) + chance.randrange(30) for _ in range(chance.randrange(25))} or {5_000 + s}
        if s % 10 == 9:
            sets[s] = set(sets[s - 3])
    sets[90] = {-7}
    rows = [(s, t) for s, tracks in sets.items() for t in tracks for _ in range(1 + t % 2)]
    found = similarity.similar_sources(spark.createDataFrame(rows, "source_id long, track_id long"), n, part).collect()
    assert {(r["source_id"], r["rank"]): (r["similar_source_id"], r["shared_tracks"], r["similarity"]) for r in found} == brute(sets, n)


def test_popular_tracks_are_split(spark):
    rows = [(s, 1) for s in range(1000)]
    tracks = similarity.played_tracks(spark.createDataFrame(rows, "source_id long, track_id long"), 50)
    assert max(r["count"] for r in tracks.groupBy("track_id", "part").count().collect()) < 100


def test_only_the_best_partners_leave_a_task(spark, monkeypatch):
    monkeypatch.setattr(similarity, "AT_ONCE", 500)
    sets = {s: {0, 1 + s % 7, 100 + s} for s in range(60)}
    ids, tracks = list(sets), [sorted(t) for t in sets.values()]
    found = similarity.best_partners(
        pa.table({"source_id": ids, "tracks": tracks}), pa.table({"other": ids, "other_tracks": tracks}), 3
    ).to_pylist()
    assert len(found) == 60 * 3
    best = brute(sets, 3)
    for n, r in enumerate(found):
        assert (r["similar_source_id"], r["shared_tracks"], r["similarity"]) == best[r["source_id"], n % 3 + 1]
