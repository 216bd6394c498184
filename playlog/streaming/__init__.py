"""Structured Streaming and incremental versions of the ingest and feature jobs.

Every job keeps its state as Parquet folders under a state folder, one
subfolder per micro-batch (``batch=<id>``). A micro-batch rewrites only its own
subfolder (dynamic partition overwrite), and Spark replays an unfinished batch
with the same id and the same input after a restart, so a restart neither
loses nor doubles a row. State is kept pre-aggregated where the result allows
(per ``(source_id, track_id)`` counts), so it grows with distinct pairs, not
plays.
"""
