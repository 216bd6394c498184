"""Raw play-log ingest: split, drop headers, type, and set bad lines aside.

The raw log is a table of ``(file_name, line_no, value)`` rows, one per line of
a pipe-delimited text file. Every step below is a column expression over that
table, so ingest is a single scan with no shuffle: Catalyst pipelines the
split, the header filter, the casts and the calendar fields into one
whole-stage-codegen stage, and the work grows linearly with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions import (
    calendar_columns,
    field,
    is_header,
    parse_id,
    parse_timestamp,
    split_value,
)
from playlog.sources.tables import folder_path, new_output

LINE_COLUMNS = ["file_name", "line_no", "value"]
DETECTION_COLUMNS = [
    "file_name", "line_no", "created_at", "source_id", "track_id",
    "day", "hour", "minute", "weekday",
]
QUARANTINE_COLUMNS = ["file_name", "line_no", "value", "reason"]
INGESTED = (
    "file_name string, line_no bigint, value string, created_at timestamp_ntz, source_id bigint,"
    " track_id bigint, day int, hour int, minute int, weekday int, reason string, table string"
)
"""Schema of both outputs of an ingest."""


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw log as stored: a Parquet table of ``file_name, line_no, value``."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """All text files under a folder as ``file_name, line_no, value`` rows.

    ``file_name`` is relative to the folder. LF, CR LF or CR ends a line, and
    blank lines count. Large files are read in blocks by several tasks, so the
    lines are first stored with their place in the block; the line counts of the
    blocks before then give the line numbers.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    landed = new_output(spark, "log-text")
    lines.write.parquet(landed)
    lines = spark.read.schema(lines.schema).parquet(landed)
    blocks = lines.groupBy("_file", "_block").agg(
        F.count("*").alias("_lines"), F.min("_row").alias("_first")
    )
    so_far = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_block"))
    shift = (so_far - F.col("_lines") - F.col("_first") + 1).alias("_shift")
    root = F.lit(folder_path(spark, path))
    file = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    below = file.substr(F.instr(file, root) + F.length(root) + 1, F.length(file))
    name = F.when(below != "", below).otherwise(F.substring_index(file, "/", -1))
    return lines.join(blocks.select("_file", "_block", shift), ["_file", "_block"]).select(
        name.alias("file_name"), (F.col("_row") + F.col("_shift")).alias("line_no"), "value"
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the unquoted first three fields ``f0, f1, f2``."""
    parts = split_value(F.col("value"))
    return (
        lines.withColumn("_parts", parts)
        .withColumn("n_fields", F.size("_parts"))
        .withColumn("f0", field(F.col("_parts"), 0))
        .withColumn("f1", field(F.col("_parts"), 1))
        .withColumn("f2", field(F.col("_parts"), 2))
        .drop("_parts")
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Every line with its field count and first three fields; nothing dropped."""
    return with_fields(lines).select("file_name", "line_no", "n_fields", "f0", "f1", "f2")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Remove header lines wherever they occur; every other line stays as it is.

    A header's unquoted first field is exactly ``created_at``. The test is
    null-safe, so empty lines and lines with an empty first field are kept.
    """
    first = field(split_value(F.col("value")), 0)
    return lines.where(~is_header(first))


def parse_timestamps(
    lines: DataFrame, lenient: bool = True, noon_as_midnight: bool = False
) -> DataFrame:
    """The first field of each non-header line as ``raw`` and its parsed time."""
    parts = with_fields(lines)
    return (
        parts.where(~is_header(F.col("f0")))
        .select(
            "file_name", "line_no", F.col("f0").alias("raw"),
            parse_timestamp(F.col("f0"), lenient, noon_as_midnight).alias("created_at"),
        )
    )


def parse_ids(lines: DataFrame) -> DataFrame:
    """Source and track ids of each non-header line as bigint, null if not integers."""
    parts = with_fields(lines)
    return (
        parts.where(~is_header(F.col("f0")))
        .select(
            "file_name", "line_no",
            parse_id(F.col("f1")).alias("source_id"),
            parse_id(F.col("f2")).alias("track_id"),
        )
    )


def bad_reason(
    n_fields: Column, f0: Column, f1: Column, f2: Column,
    created_at: Column, source_id: Column, track_id: Column,
) -> Column:
    """Label of the first rule a line breaks, or null for a good line."""
    empty = (f0 == "") | (f1 == "") | (f2 == "")
    return (
        F.when(n_fields < 3, F.lit("too_few_fields"))
        .when(empty, F.lit("empty_field"))
        .when(created_at.isNull(), F.lit("bad_timestamp"))
        .when(source_id.isNull(), F.lit("bad_source_id"))
        .when(track_id.isNull(), F.lit("bad_track_id"))
    )


def judge(
    lines: DataFrame,
    noon_as_midnight: bool = False,
    keep: tuple[str, ...] = ("file_name", "line_no", "value"),
) -> DataFrame:
    """Every line, headers included, with ``header``, typed fields and ``reason``.

    ``reason`` is null for good lines and for headers. ``keep`` names the
    input columns passed through unchanged; ``value`` is always read.
    """
    parts = with_fields(lines)
    typed = parts.select(
        *keep, "n_fields", "f0", "f1", "f2",
        is_header(F.col("f0")).alias("header"),
        parse_timestamp(F.col("f0"), True, noon_as_midnight).alias("created_at"),
        parse_id(F.col("f1")).alias("source_id"),
        parse_id(F.col("f2")).alias("track_id"),
    )
    reason = bad_reason(
        F.col("n_fields"), F.col("f0"), F.col("f1"), F.col("f2"),
        F.col("created_at"), F.col("source_id"), F.col("track_id"),
    )
    judged = F.struct(
        "header", "created_at", "source_id", "track_id",
        F.when(~F.col("header"), reason).alias("reason"),
    )
    return _evaluated_once(typed.select(*keep, judged.alias("_judged")), "_judged")


def _evaluated_once(df: DataFrame, struct_name: str) -> DataFrame:
    """Unpack ``struct_name`` through a generator so its fields are computed once.

    Catalyst pushes a filter below projections by substituting their
    expressions, so a filter on ``reason`` would re-run the split and every
    parse inside the filter once per reference, and again in the projection.
    A generator's output cannot be substituted, so filters on the unpacked
    fields test the computed values; filters on the passed-through columns
    still reach the scan. Both stay in the same code-generated stage.
    """
    rest = [c for c in df.columns if c != struct_name]
    return df.select(*rest, F.inline(F.array(F.col(struct_name))))


def classify(lines: DataFrame, noon_as_midnight: bool = False) -> DataFrame:
    """Every non-header line, typed, with ``reason`` null for good lines.

    Columns: the detection columns, ``value`` and ``reason``.
    """
    return judge(lines, noon_as_midnight).where(~F.col("header")).select(
        "file_name", "line_no", "value", "created_at", "source_id", "track_id", "reason",
    )


def good_detections(lines: DataFrame) -> DataFrame:
    """Typed detections of the good lines, with calendar fields."""
    return (
        classify(lines).where(F.col("reason").isNull())
        .select("file_name", "line_no", "created_at", "source_id", "track_id",
                *calendar_columns("created_at"))
    )


def plays(lines: DataFrame) -> DataFrame:
    """Only what the profiles need from good lines: time, source and track."""
    return classify(lines).where(F.col("reason").isNull()).select(
        "created_at", "source_id", "track_id"
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every bad non-header line, unchanged, with the first rule it breaks."""
    return classify(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _routed(lines: DataFrame) -> DataFrame:
    """Good and bad lines in one frame, tagged with the table they belong to."""
    return classify(lines).select(
        F.when(F.col("reason").isNull(), F.lit("detections"))
        .otherwise(F.lit("quarantine")).alias("table"),
        "file_name", "line_no",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "created_at", "source_id", "track_id", *calendar_columns("created_at"), "reason",
    )


def ingest(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write detections and quarantined lines under ``path`` in one scan.

    One write partitioned by the target table sends good lines to
    ``path/table=detections`` and bad ones to ``path/table=quarantine``, so
    the log is parsed once however many outputs there are.
    """
    _routed(lines).write.mode(mode).partitionBy("table").parquet(path)


def read_ingested(spark: SparkSession, path: str, table: str = "detections") -> DataFrame:
    """Read back one side of :func:`ingest` with its own columns; no rows if nothing went there."""
    columns = DETECTION_COLUMNS if table == "detections" else QUARANTINE_COLUMNS
    return spark.read.schema(INGESTED).parquet(path).where(F.col("table") == table).select(*columns)


def strict_detections(lines: DataFrame) -> DataFrame:
    """Detections where any bad line fails the job, quoting that line.

    The check is a filter, so column pruning cannot drop it, and it runs in
    the same scan as the typing: no second pass over the log.
    """
    checked = classify(lines)
    message = F.concat(
        F.lit("bad play-log line ("), F.col("reason"), F.lit(") at "),
        F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(": "), F.col("value"),
    )
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return checked.where(guard.cast("boolean")).select(
        "file_name", "line_no", "created_at", "source_id", "track_id",
        *calendar_columns("created_at"),
    )


def ingest_strict(lines: DataFrame, path: str) -> None:
    """Write detections to ``path``; a bad line fails the job and no data is committed."""
    strict_detections(lines).write.mode("errorifexists").parquet(path)
