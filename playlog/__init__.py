"""playlog: play-log analytics on Spark.

A play log records that, at time T, audio source S played track K. This package
turns raw pipe-delimited logs into typed detections, describes every source by
its play volumes (behaviour profile) or by its time-ordered playlist, groups
similar sources with k-means and exports the labels. Everything is expressed
with DataFrame operations so Catalyst plans it and the work scales with the
cluster.

Layout:

- ``functions``: column expressions (field splitting, id and timestamp parsing,
  calendar fields).
- ``sources``: reading log files and tables, writing labels, versioned tables.
- ``operators``: profiles, playlists, k-means, checks and reports.
- ``plans``: end-to-end jobs built from the operators.
- ``streaming``: Structured Streaming and incremental versions of the jobs.
"""

PERIOD_MINUTES = 11520
"""Minutes in eight days: the fixed divisor of the per-minute rates."""

FEATURES = ["log_plays", "log_unique", "plays_per_min", "unique_per_min", "weekend_plays"]
"""The five behaviour features, in the order they enter a feature vector."""
