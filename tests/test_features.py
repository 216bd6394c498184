"""Profiles, playlist vectors and the label sink on small made-up inputs."""

import datetime as dt
import math
import os

import pytest
from pyspark.errors import PySparkException

from playlog.operators import playlists as pl
from playlog.operators import profiles as pf
from tests.test_logs import SMALL_LOG, lines_frame
from playlog.sources import logs


def small_detections(spark):
    return logs.plays(lines_frame(spark, SMALL_LOG))


def test_profiles_of_small_log(spark):
    rows = {r.source_id: r for r in pf.source_profiles(small_detections(spark)).collect()}
    assert rows[1].log_plays == pytest.approx(math.log(3))
    assert rows[1].log_unique == pytest.approx(math.log(2))
    assert rows[1].plays_per_min == pytest.approx(3 / 11520)
    assert rows[1].weekend_plays == 2.0
    assert rows[2].weekend_plays == 1.0
    assert rows[3].log_plays == 0.0 and rows[3].weekend_plays == 0.0


def test_profiles_ignore_row_order_and_partitioning(spark):
    det = small_detections(spark)
    a = sorted(map(tuple, pf.source_profiles(det).collect()))
    b = sorted(map(tuple, pf.source_profiles(det.repartition(5).orderBy("track_id")).collect()))
    assert a == b


def test_profile_plan_aggregates_pairs_first(spark):
    plan = pf.source_profiles(small_detections(spark))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "Expand" not in plan


def test_playlist_vectors_of_small_log(spark):
    rows = {r.source_id: r.features for r in pl.playlist_vectors(small_detections(spark)).collect()}
    assert rows[1] == pytest.approx([0.408248290, 0.408248290, 0.816496581])
    assert rows[2] == pytest.approx([0.894427191, 0.447213595, 0.0])
    assert rows[3] == [0.0, 0.0, 0.0]


def test_capped_playlists_keep_first_plays(spark):
    rows = {r.source_id: r.tracks for r in pl.playlists(small_detections(spark), max_length=2).collect()}
    assert rows[1] == [10, 10] and rows[2] == [100, 10] and rows[3] == [1]


def test_unloggable_track_fails(spark):
    det = spark.createDataFrame(
        [(dt.datetime(2015, 8, 1), 7, 0)], "created_at timestamp_ntz, source_id bigint, track_id bigint"
    )
    with pytest.raises(PySparkException, match="track id 0 of source 7"):
        pl.log_playlists(det).collect()


def test_profile_vectors_reject_non_finite(spark):
    profiles = spark.createDataFrame(
        [(9, 1.0, 1.0, 0.1, 0.1, float("nan"))],
        "source_id bigint, log_plays double, log_unique double, plays_per_min double, "
        "unique_per_min double, weekend_plays double",
    )
    with pytest.raises(PySparkException, match="source 9"):
        pf.profile_vectors(profiles).collect()


def test_approx_counts_exact_when_small(spark):
    det = spark.range(5000).selectExpr(
        "timestamp_ntz'2026-02-07 10:00:00' AS created_at", "id % 3 AS source_id", "id % 90 AS track_id"
    )
    rows = {r.source_id: r.distinct_tracks for r in pf.approx_distinct_counts(det).collect()}
    assert rows == {0: 30, 1: 30, 2: 30, None: 90}
