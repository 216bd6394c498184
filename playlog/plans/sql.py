"""Reference SQL of the jobs whose result SQL can state, keyed by job name.

Each statement reads the tables as views named ``log_lines``, ``detections``,
``source_profiles``, ``cluster_centers`` and ``assignments`` and returns the
job's columns. It is written in portable analytic SQL (checked with DuckDB),
independently of the DataFrame code, so a test can compare the two.
"""

PLAY_COUNTS_SQL = """
SELECT source_id,
       count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks,
       count(*) FILTER (WHERE dayofweek(created_at) IN (0, 6)) AS weekend_plays
FROM detections
GROUP BY source_id
"""

SOURCE_PROFILES_SQL = """
SELECT source_id,
       ln(count(*)) AS log_plays,
       ln(count(DISTINCT track_id)) AS log_unique,
       count(*) / 11520.0::DOUBLE AS plays_per_min,
       count(DISTINCT track_id) / 11520.0::DOUBLE AS unique_per_min,
       (count(*) FILTER (WHERE dayofweek(created_at) IN (0, 6)))::DOUBLE AS weekend_plays
FROM detections
GROUP BY source_id
"""

CALENDAR_FIELDS_SQL = """
SELECT created_at, source_id, track_id,
       dayofmonth(created_at)::INTEGER AS day,
       hour(created_at)::INTEGER AS hour,
       minute(created_at)::INTEGER AS minute,
       dayofweek(created_at)::INTEGER AS weekday
FROM detections
"""

WEEKEND_DETECTIONS_SQL = """
SELECT created_at, source_id, track_id
FROM detections
WHERE dayofweek(created_at) IN (0, 6)
"""

PLAYLISTS_SQL = """
SELECT source_id,
       list(track_id ORDER BY created_at, track_id) AS tracks,
       count(*)::INTEGER AS length
FROM detections
GROUP BY source_id
"""

MAX_PLAYLIST_LENGTH_SQL = """
SELECT max(n)::INTEGER AS width
FROM (SELECT count(*) AS n FROM detections GROUP BY source_id)
"""

LOG_PLAYLISTS_SQL = """
SELECT source_id, list(ln(track_id) ORDER BY created_at, track_id) AS "values"
FROM detections
GROUP BY source_id
"""

PADDED_PLAYLISTS_SQL = """
WITH logged AS (
  SELECT source_id, list(ln(track_id) ORDER BY created_at, track_id) AS v
  FROM detections GROUP BY source_id
), width AS (SELECT max(len(v)) AS w FROM logged)
SELECT source_id, list_resize(v, w, 0.0::DOUBLE) AS "values"
FROM logged, width
"""

PLAYLIST_VECTORS_SQL = """
WITH logged AS (
  SELECT source_id, list(ln(track_id) ORDER BY created_at, track_id) AS v
  FROM detections GROUP BY source_id
), width AS (SELECT max(len(v)) AS w FROM logged),
normed AS (
  SELECT source_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM logged
)
SELECT source_id,
       list_resize(CASE WHEN norm > 0 THEN list_transform(v, lambda x: x / norm) ELSE v END,
                   w, 0.0::DOUBLE) AS features
FROM normed, width
"""

PROFILE_VECTORS_SQL = """
SELECT source_id,
       [log_plays, log_unique, plays_per_min, unique_per_min, weekend_plays]::DOUBLE[] AS features
FROM source_profiles
"""

NORMALIZED_PROFILE_VECTORS_SQL = """
WITH normed AS (
  SELECT *, sqrt(log_plays * log_plays + log_unique * log_unique
                 + plays_per_min * plays_per_min + unique_per_min * unique_per_min
                 + weekend_plays * weekend_plays) AS norm
  FROM source_profiles
)
SELECT source_id,
       CASE WHEN norm > 0
            THEN [log_plays / norm, log_unique / norm, plays_per_min / norm,
                  unique_per_min / norm, weekend_plays / norm]
            ELSE [0.0, 0.0, 0.0, 0.0, 0.0] END::DOUBLE[] AS features
FROM normed
"""

INVALID_PROFILES_SQL = """
WITH flagged AS (
  SELECT source_id,
         CASE
           WHEN log_plays IS NULL OR log_unique IS NULL OR plays_per_min IS NULL
                OR unique_per_min IS NULL OR weekend_plays IS NULL THEN 'null_feature'
           WHEN NOT (isfinite(log_plays) AND isfinite(log_unique) AND isfinite(plays_per_min)
                     AND isfinite(unique_per_min) AND isfinite(weekend_plays)) THEN 'not_finite'
           WHEN least(log_plays, log_unique, plays_per_min, unique_per_min, weekend_plays) < 0
                THEN 'negative'
           WHEN count(*) OVER (PARTITION BY source_id) > 1 THEN 'repeated_id'
         END AS problem
  FROM source_profiles
)
SELECT source_id, problem FROM flagged WHERE problem IS NOT NULL
"""

_DISTANCES = """
distances AS (
  SELECT p.source_id, c.cluster,
         list_sum(list_transform(
           list_zip([p.log_plays, p.log_unique, p.plays_per_min, p.unique_per_min,
                     p.weekend_plays], c.center),
           lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS sq_dist
  FROM source_profiles p CROSS JOIN cluster_centers c
),
nearest AS (
  SELECT source_id, cluster, sq_dist,
         row_number() OVER (PARTITION BY source_id ORDER BY sq_dist, cluster) AS rn
  FROM distances
)
"""

ASSIGN_CLUSTERS_SQL = (
    "WITH" + _DISTANCES
    + "SELECT source_id, cluster, sq_dist FROM nearest WHERE rn = 1"
)

KMEANS_COST_SQL = (
    "WITH" + _DISTANCES
    + "SELECT coalesce(sum(sq_dist), 0.0) AS wsse FROM nearest WHERE rn = 1"
)

KMEANS_UPDATE_STEP_SQL = (
    "WITH" + _DISTANCES + """,
members AS (
  SELECT n.cluster, count(*) AS members,
         [avg(p.log_plays), avg(p.log_unique), avg(p.plays_per_min),
          avg(p.unique_per_min), avg(p.weekend_plays)] AS center
  FROM nearest n JOIN source_profiles p USING (source_id)
  WHERE n.rn = 1
  GROUP BY n.cluster
)
SELECT c.cluster, coalesce(m.members, 0) AS members, coalesce(m.center, c.center) AS center
FROM cluster_centers c LEFT JOIN members m USING (cluster)
""")

CLUSTER_SIZES_SQL = """
SELECT cluster, count(*) AS sources FROM assignments GROUP BY cluster
"""

CLUSTER_PLAY_SUMMARY_SQL = """
WITH per_source AS (
  SELECT source_id, count(*) AS n, count(DISTINCT track_id) AS u,
         count(*) FILTER (WHERE dayofweek(created_at) IN (0, 6)) AS w
  FROM detections GROUP BY source_id
)
SELECT a.cluster, count(*) AS sources, sum(n)::BIGINT AS plays, avg(n) AS avg_plays,
       avg(u) AS avg_distinct_tracks, sum(w) / sum(n) AS weekend_share
FROM per_source s JOIN assignments a USING (source_id)
GROUP BY a.cluster
"""

UNASSIGNED_SOURCES_SQL = """
WITH plays AS (SELECT source_id, count(*) AS plays FROM detections GROUP BY source_id),
labelled AS (SELECT DISTINCT source_id FROM assignments)
SELECT source_id, 'no_label' AS side, plays FROM plays
WHERE source_id NOT IN (SELECT source_id FROM labelled)
UNION ALL
SELECT source_id, 'no_plays' AS side, 0 AS plays FROM labelled
WHERE source_id NOT IN (SELECT source_id FROM plays)
"""

RELABEL_SOURCES_SQL = """
WITH profiles AS (
  SELECT source_id,
         ln(count(*)) AS log_plays, ln(count(DISTINCT track_id)) AS log_unique,
         count(*) / 11520.0::DOUBLE AS plays_per_min,
         count(DISTINCT track_id) / 11520.0::DOUBLE AS unique_per_min,
         (count(*) FILTER (WHERE dayofweek(created_at) IN (0, 6)))::DOUBLE AS weekend_plays
  FROM detections GROUP BY source_id
),
distances AS (
  SELECT p.source_id, c.cluster,
         list_sum(list_transform(
           list_zip([p.log_plays, p.log_unique, p.plays_per_min, p.unique_per_min,
                     p.weekend_plays], c.center),
           lambda t: (t[1] - t[2]) * (t[1] - t[2]))) AS sq_dist
  FROM profiles p CROSS JOIN cluster_centers c
),
nearest AS (
  SELECT source_id, cluster,
         row_number() OVER (PARTITION BY source_id ORDER BY sq_dist, cluster) AS rn
  FROM distances
)
SELECT n.source_id, n.cluster AS new_cluster, a.cluster AS old_cluster,
       coalesce(a.cluster <> n.cluster, false) AS changed
FROM nearest n LEFT JOIN assignments a USING (source_id)
WHERE n.rn = 1
"""

FORMAT_ASSIGNMENTS_SQL = """
SELECT CAST(source_id AS VARCHAR) || ',' || CAST(cluster AS VARCHAR) AS line FROM assignments
"""

CLUSTER_PROFILE_MEANS_SQL = f"""
SELECT cluster, count(*) AS sources, avg(log_plays) AS log_plays, avg(log_unique) AS log_unique,
       avg(plays_per_min) AS plays_per_min, avg(unique_per_min) AS unique_per_min,
       avg(weekend_plays) AS weekend_plays
FROM assignments JOIN ({SOURCE_PROFILES_SQL}) USING (source_id)
GROUP BY cluster
"""

TRACK_POPULARITY_SQL = """
SELECT track_id, count(*) AS plays, count(DISTINCT source_id) AS sources
FROM detections
GROUP BY track_id
"""

HOURLY_PLAY_VOLUME_SQL = """
SELECT source_id, h::INTEGER AS hour, count(*) FILTER (WHERE hour(created_at) = h) AS plays
FROM detections, range(24) AS hours(h)
GROUP BY source_id, h
"""

CLUSTER_DRIFT_SQL = """
SELECT source_id, o.cluster AS old_cluster, n.cluster AS new_cluster
FROM previous_assignments o JOIN assignments n USING (source_id)
WHERE o.cluster <> n.cluster
"""

CLUSTER_TOP_TRACKS_SQL = """
SELECT cluster,
       row_number() OVER (
           PARTITION BY cluster
           ORDER BY count(DISTINCT source_id) DESC, count(*) DESC, track_id
       )::INTEGER AS rank,
       track_id, count(DISTINCT source_id) AS sources, count(*) AS plays, any_value(n) AS all_sources
FROM detections
JOIN assignments USING (source_id)
JOIN (SELECT track_id, count(DISTINCT source_id) AS n FROM detections GROUP BY track_id) USING (track_id)
GROUP BY cluster, track_id
QUALIFY rank <= 20
"""

MARKET_CLUSTER_REPORT_SQL = """
SELECT market, cluster, count(*) AS sources, count(DISTINCT station) AS stations,
       coalesce(sum(n), 0)::BIGINT AS plays, count(*) / sum(count(*)) OVER (PARTITION BY market) AS market_share
FROM assignments
LEFT JOIN sources USING (source_id)
LEFT JOIN (SELECT source_id, count(*) AS n FROM detections GROUP BY source_id) USING (source_id)
GROUP BY market, cluster
"""

SIMILAR_SOURCES_SQL = """
WITH played AS (SELECT DISTINCT source_id, track_id FROM detections),
sizes AS (SELECT source_id, count(*) AS size FROM played GROUP BY source_id),
pairs AS (
    SELECT a.source_id, b.source_id AS similar_source_id, count(*) AS shared_tracks
    FROM played a JOIN played b ON a.track_id = b.track_id AND a.source_id <> b.source_id
    GROUP BY a.source_id, b.source_id
),
rated AS (
    SELECT p.*, shared_tracks / (s.size + o.size - shared_tracks) AS similarity
    FROM pairs p JOIN sizes s ON s.source_id = p.source_id JOIN sizes o ON o.source_id = p.similar_source_id
)
SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY similarity DESC, similar_source_id) AS rank,
    similar_source_id, shared_tracks, similarity
FROM rated QUALIFY rank <= 10
"""

ORACLES: dict[str, str] = {
    "play_counts": PLAY_COUNTS_SQL,
    "source_profiles": SOURCE_PROFILES_SQL,
    "playlists": PLAYLISTS_SQL,
    "max_playlist_length": MAX_PLAYLIST_LENGTH_SQL,
    "log_playlists": LOG_PLAYLISTS_SQL,
    "padded_playlists": PADDED_PLAYLISTS_SQL,
    "playlist_vectors": PLAYLIST_VECTORS_SQL,
    "profile_vectors": PROFILE_VECTORS_SQL,
    "normalized_profile_vectors": NORMALIZED_PROFILE_VECTORS_SQL,
    "invalid_profiles": INVALID_PROFILES_SQL,
    "assign_clusters": ASSIGN_CLUSTERS_SQL,
    "kmeans_cost": KMEANS_COST_SQL,
    "kmeans_update_step": KMEANS_UPDATE_STEP_SQL,
    "cluster_sizes": CLUSTER_SIZES_SQL,
    "cluster_play_summary": CLUSTER_PLAY_SUMMARY_SQL,
    "unassigned_sources": UNASSIGNED_SOURCES_SQL,
    "relabel_sources": RELABEL_SOURCES_SQL,
    "format_assignments": FORMAT_ASSIGNMENTS_SQL,
    "write_assignments": FORMAT_ASSIGNMENTS_SQL,
    "write_assignments_parallel": FORMAT_ASSIGNMENTS_SQL,
    "cluster_profile_means": CLUSTER_PROFILE_MEANS_SQL,
    "track_popularity": TRACK_POPULARITY_SQL,
    "hourly_play_volume": HOURLY_PLAY_VOLUME_SQL,
    "cluster_drift": CLUSTER_DRIFT_SQL,
    "cluster_top_tracks": CLUSTER_TOP_TRACKS_SQL,
    "market_cluster_report": MARKET_CLUSTER_REPORT_SQL,
    "similar_sources": SIMILAR_SOURCES_SQL,
}
