"""Raw-log ingest: splitting, headers, timestamps, ids, bad lines."""

import re
import datetime as dt

import pytest
from pyspark.errors import PySparkException

from playlog.sources import logs

# Made-up play-log lines for the tests: a repeated header, quoted fields, an
# extra field, noon, both edges of a weekend, a repeated track and track id 1.
SMALL_LOG = [
    "created_at|audio_source_id|track_id",
    "2015-08-01 00:15:00|1|10",
    "2015-08-01 12:30:00|1|10",
    '"2015-08-03 13:45:00"|"1"|"100"',
    "created_at|audio_source_id|track_id",
    "2015-08-02 23:59:59|2|100|ignored",
    "2015-08-03 00:00:00|2|10",
    "2015-08-07 23:59:59|3|1",
]

# Made-up edge-case lines and what ingest must make of them.
EDGE_LINES = [
    ("2015-08-01 13:30:00.5+03|1|10", dt.datetime(2015, 8, 1, 13, 30), None),
    ("2015-02-30 01:00:00|1|10", dt.datetime(2015, 3, 2, 1, 0), None),
    ("2015-08-02 24:00:00|1|10", dt.datetime(2015, 8, 3, 0, 0), None),
    ("2015-08-01|1|10", None, "bad_timestamp"),
    ("|4|40", None, "empty_field"),
    ("2015-08-01 02:00:00|3", None, "too_few_fields"),
    ("2015-08-01 02:00:00|3|7.0", None, "bad_track_id"),
    ("", None, "too_few_fields"),
    ("2015-08-01 02:00:00|3|0", dt.datetime(2015, 8, 1, 2, 0), None),
    ("2015-08-01 02:00:00| 3 |-5", dt.datetime(2015, 8, 1, 2, 0), None),
    ("2015-08-01 02:00:00|src12|5", None, "bad_source_id"),
    ("2015-08-01 02:00:00|99999999999999999999|5", None, "bad_source_id"),
]


def lines_frame(spark, values, name="f.psv"):
    return spark.createDataFrame(
        [(name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string"
    )


def test_small_log_ingests_to_typed_detections(spark):
    got = logs.good_detections(lines_frame(spark, SMALL_LOG)).orderBy("line_no").collect()
    want = [
        (dt.datetime(2015, 8, 1, 0, 15), 1, 10, 1, 0, 15, 6),
        (dt.datetime(2015, 8, 1, 12, 30), 1, 10, 1, 12, 30, 6),
        (dt.datetime(2015, 8, 3, 13, 45), 1, 100, 3, 13, 45, 1),
        (dt.datetime(2015, 8, 2, 23, 59, 59), 2, 100, 2, 23, 59, 0),
        (dt.datetime(2015, 8, 3, 0, 0), 2, 10, 3, 0, 0, 1),
        (dt.datetime(2015, 8, 7, 23, 59, 59), 3, 1, 7, 23, 59, 5),
    ]
    assert [tuple(r)[2:] for r in got] == want


def test_headers_dropped_by_value_only(spark):
    values = ['"created_at"|x|y', "Created_At|1|2", " created_at|1|2", "", "|1|2", "created_at"]
    kept = [r["value"] for r in logs.drop_headers(lines_frame(spark, values)).collect()]
    assert sorted(kept) == sorted(["Created_At|1|2", " created_at|1|2", "", "|1|2"])


def test_split_fields_counts_and_quotes(spark):
    values = ['"a|b"|c|d|e', "x|y|", "", "one"]
    rows = logs.split_fields(lines_frame(spark, values)).orderBy("line_no").collect()
    assert [(r.n_fields, r.f0, r.f1, r.f2) for r in rows] == [
        (4, "a|b", "c", "d"), (3, "x", "y", ""), (1, "", None, None), (1, "one", None, None)
    ]


@pytest.mark.parametrize("value,created_at,reason", EDGE_LINES)
def test_edge_lines(spark, value, created_at, reason):
    row = logs.classify(lines_frame(spark, [value])).collect()[0]
    assert row["reason"] == reason
    if reason is None:
        assert row["created_at"] == created_at


def test_strict_and_noon_parsing(spark):
    values = ["2015-08-01 12:30:00|1|1", "2015-08-01 13:30:00.5|1|1", "2015-02-30 01:00:00|1|1",
              "2015-08-01 24:00:00|1|1", "2015-08-01 00:10:00|1|1"]
    frame = lines_frame(spark, values)
    strict = [r.created_at for r in logs.parse_timestamps(frame, lenient=False).orderBy("line_no").collect()]
    assert strict == [dt.datetime(2015, 8, 1, 12, 30), None, None, None, dt.datetime(2015, 8, 1, 0, 10)]
    noon = [r.created_at for r in logs.parse_timestamps(frame, noon_as_midnight=True).orderBy("line_no").collect()]
    assert noon[0] == dt.datetime(2015, 8, 1, 0, 30)
    assert noon[3] == dt.datetime(2015, 8, 2, 0, 0)


def test_quarantine_keeps_the_whole_line(spark):
    long_bad = "2015-08-01 02:00:00|3|abc|" + "x" * 4000
    rows = logs.quarantine(lines_frame(spark, SMALL_LOG + [long_bad, long_bad])).collect()
    assert len(rows) == 2 and all(r["value"] == long_bad for r in rows)


def test_strict_ingest_fails_quoting_the_line(spark, tmp_path):
    frame = lines_frame(spark, SMALL_LOG + ["2015-08-01 02:00:00|3"], name="bad.psv")
    with pytest.raises(PySparkException, match="bad.psv:9"):
        logs.ingest_strict(frame, str(tmp_path / "out"))
    ok = lines_frame(spark, SMALL_LOG)
    logs.ingest_strict(ok, str(tmp_path / "good"))
    assert spark.read.parquet(str(tmp_path / "good")).count() == 6


def test_ingest_routes_both_tables_in_one_write(spark, tmp_path):
    frame = lines_frame(spark, SMALL_LOG + [v for v, _, _ in EDGE_LINES])
    out = str(tmp_path / "ingest")
    logs.ingest(frame, out)
    det = logs.read_ingested(spark, out, "detections")
    bad = logs.read_ingested(spark, out, "quarantine")
    assert det.count() == 6 + sum(1 for _, _, r in EDGE_LINES if r is None)
    assert bad.count() == sum(1 for _, _, r in EDGE_LINES if r is not None)


def test_ingest_plan_has_no_shuffle(spark):
    plan = logs.good_detections(lines_frame(spark, SMALL_LOG))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_filters_on_reason_test_the_computed_value(spark):
    lines = lines_frame(spark, SMALL_LOG + [value for value, _, _ in EDGE_LINES])
    plan = logs.quarantine(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline" in plan
    filters = [row for row in plan.splitlines() if "Filter" in row and "reason" in row]
    assert filters and all("split(" not in row for row in filters)


def test_filters_on_file_name_still_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "lines")
    lines_frame(spark, SMALL_LOG).union(lines_frame(spark, SMALL_LOG, "g.psv")).write.parquet(path)
    judged = logs.classify(spark.read.parquet(path)).where("file_name = 'g.psv'")
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,g.psv)]" in plan
    assert judged.count() == 6


def test_line_quality_matches_a_line_by_line_count(spark):
    from playlog.operators.reports import log_line_quality

    # Made-up files: repeats of good, bad and header lines, a non-positive
    # track id, and a file with nothing but a header.
    files = {
        "a.psv": SMALL_LOG + SMALL_LOG[1:3] + ["", "", "2015-08-01 02:00:00|3|0"] * 2,
        "b.psv": [value for value, _, _ in EDGE_LINES] * 3,
        "c.psv": ["created_at|audio_source_id|track_id"],
    }
    frames = [lines_frame(spark, values, name) for name, values in files.items()]
    lines = frames[0].union(frames[1]).union(frames[2])
    judged = {
        (r["file_name"], r["line_no"]): r
        for r in logs.classify(lines).collect()
    }
    want = {}
    for name, values in files.items():
        seen, row = set(), [0, 0, 0, 0, 0, 0]
        for i, value in enumerate(values, start=1):
            row[0] += 1
            verdict = judged.get((name, i))
            if verdict is None:
                row[1] += 1
            elif verdict["reason"] is None:
                row[2] += 1
                row[4] += verdict["track_id"] <= 0
                row[5] += value in seen
                seen.add(value)
            else:
                row[3] += 1
        want[name] = tuple(row)
    got = {
        r["file_name"]: (r["lines"], r["header_lines"], r["good_lines"], r["bad_lines"],
                         r["nonpositive_tracks"], r["repeated_lines"])
        for r in log_line_quality(lines).collect()
    }
    assert got == want


# Made-up lines that are odd or corrupted on purpose.
STRANGE_LINES = [
    ('2026-02-05 10:00:00|12|34|5" tape', dt.datetime(2026, 2, 5, 10), None),
    ("2026-02-05 10:00:00|12|34|" + '"' * 100_001, dt.datetime(2026, 2, 5, 10), None),
    ('"2026-02-05 10:00:00"|12|"34"|"a|b"|', dt.datetime(2026, 2, 5, 10), None),
    ("999999-01-01 00:00:00|1|2", None, "bad_timestamp"),
    ("2147483647-13-01 00:00:00|1|2", None, "bad_timestamp"),
    ("99999999999999999999-01-01 00:00:00|1|2", None, "bad_timestamp"),
    ("2026-02-05 10:00:9223372036854775807|1|2", None, "bad_timestamp"),
    ("2026-02-05 10:00:1000000|1|2", dt.datetime(2026, 2, 16, 23, 46, 40), None),
    ("0000-00-00 00:00:00|1|2", None, "bad_timestamp"),
    ("9999-12-31 24:00:00|1|2", None, "bad_timestamp"),
    ("2026-14-01 00:00:00|1|2", dt.datetime(2027, 2, 1), None),
    ("2026-02-05 10:00:00|12|34\r", None, "bad_track_id"),
]


def test_strange_lines_never_stop_the_job(spark):
    values = [line for line, _, _ in STRANGE_LINES]
    got = logs.classify(lines_frame(spark, values)).orderBy("line_no").collect()
    assert [r["reason"] for r in got] == [reason for _, _, reason in STRANGE_LINES]
    assert [r["created_at"] for r in got if r["reason"] is None] == [t for _, t, reason in STRANGE_LINES if reason is None]
    fields = logs.split_fields(lines_frame(spark, values)).orderBy("line_no").collect()
    assert [r["n_fields"] for r in fields[:3]] == [4, 4, 5]


def test_one_side_of_an_ingest_may_be_empty(spark, tmp_path):
    for name, values, good, bad in (("a", SMALL_LOG, 6, 0), ("b", ["x"], 0, 1), ("c", [SMALL_LOG[0]], 0, 0)):
        out = f"file://{tmp_path}/{name}"
        logs.ingest(lines_frame(spark, values), out)
        assert logs.read_ingested(spark, out, "detections").count() == good
        assert logs.read_ingested(spark, out, "quarantine").count() == bad


def test_text_files_get_exact_line_numbers(spark, tmp_path):
    """However small the blocks are that a file is read in."""
    lines = [f"line {i}" * (i % 9) for i in range(500)]
    (tmp_path / "day 1").mkdir()
    for name, end in (("day 1/a.psv", "\n"), ("day 1/b.psv", "\r\n"), ("c.psv", "\r")):
        (tmp_path / name).write_bytes((end.join(lines) + end + end).encode())
    (tmp_path / "empty.psv").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("100", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = logs.read_log_text(spark, f"file://{tmp_path}").orderBy("file_name", "line_no").collect()
            want = [(f, i + 1, v) for f in ("c.psv", "day 1/a.psv", "day 1/b.psv") for i, v in enumerate([*lines, ""])]
            assert [tuple(r) for r in rows] == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_usual_timestamps_are_cast_and_others_roll_over(spark):
    # Times made up for the test.
    texts = {
        "2026-02-02 17:12:15": "2026-02-02 17:12:15",
        "2026-02-29 23:59:60": "2026-03-02 00:00:00",
        "2026-02-02 24:00:00": "2026-02-03 00:00:00",
        "2026-02-02 17:12:15.9": "2026-02-02 17:12:15",
        "2026-02-02 17:12:15\n": "2026-02-02 17:12:15",
        "0000-05-01 00:00:00": None,
        "0000-13-01 00:00:00": "0001-01-01 00:00:00",
        "9999-12-31 23:59:60": None,
    }
    found = logs.parse_timestamps(spark.createDataFrame([("f", i, f"{t}|1|2") for i, t in enumerate(texts)], "file_name string, line_no long, value string"))
    assert [r[0] for r in found.orderBy("line_no").selectExpr("cast(created_at AS string)").collect()] == list(texts.values())
    assert "as timestamp_ntz)" in found._jdf.queryExecution().optimizedPlan().toString().lower()


def test_generated_code_is_short_enough_for_the_jvm_to_compile(spark, capsys):
    logs.classify(lines_frame(spark, SMALL_LOG)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
