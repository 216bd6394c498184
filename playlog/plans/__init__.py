"""End-to-end jobs over a folder of play-log tables.

Every job here takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet`` (``log_lines``, ``detections``, ``source_profiles``,
``cluster_centers``, ``assignments``). Jobs that write results put them in a
fresh folder under the session's ``spark.checkpoint.dir``.
"""
