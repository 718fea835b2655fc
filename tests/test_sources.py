"""Loading rules: CSV export lines, frame validation and the current-matches merge."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rarecast import preset
from rarecast.sources import csv_lines
from rarecast.sources import frames as frame_source
from rarecast.sources import matches as match_source
from rarecast.streaming import csv_lines as csv_stream


def good_line(game="7", event="1", label="0"):
    vals = ["1.5"] * len(preset.CSV_FIELDS)
    vals[0], vals[1] = game, event
    vals[-4], vals[-3], vals[-2], vals[-1] = "", "", label, "0"
    return ",".join(vals)


def test_csv_rules(spark):
    # Made-up export lines, one per rule.
    lines = [
        ("f", 1, csv_lines.HEADER),
        ("f", 2, good_line()),
        ("f", 3, good_line() + "\r"),
        ("f", 4, ",,,"),
        ("f", 5, ""),
        ("f", 6, good_line() + ",1"),
        ("f", 7, good_line().replace("1.5", "#VALUE!", 1)),
        ("f", 8, good_line(game="")),
        ("f", 9, good_line(event="2.5")),
        ("f", 10, good_line(label="2.0")),
        ("f", 11, good_line()),
        ("f", 12, good_line().replace("1.5", ' "1e1" ', 1).replace("1.5", "NaN", 1)),
        ("g", 1, good_line()),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rejected = {r["line_no"]: r["reason"] for r in csv_lines.rejected_lines(df).collect()}
    assert rejected == {6: "field_count", 7: "bad_number", 8: "missing_key", 9: "missing_key", 10: "bad_code"}
    loaded = csv_lines.loaded_lines(df)
    keys = sorted((r["file_name"], r["line_no"]) for r in loaded.collect())
    assert keys == [("f", 2), ("f", 12), ("g", 1)]
    long = csv_lines.long_values(loaded).where((F.col("line_no") == 12) & (F.col("file_name") == "f"))
    vals = {r["field"]: r["value"] for r in long.collect()}
    assert len(vals) == 61 and vals["event_time"] == 10.0 and vals["ball_pos_x"] is None


def test_nan_to_null_and_validation(spark):
    schema = ("frame_id long, event_time double, ball_pos_z double, p0_boost double, p1_boost double, "
              "p2_boost double, p3_boost double, p4_boost double, p5_boost double, "
              "team_A_scoring_within_10sec int, team_B_scoring_within_10sec int")
    rows = [
        (1, -1.0, 1.0, float("nan"), 50.0, None, 0.0, 100.0, 1.0, 0, 1),
        (2, 0.5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 0),
        (3, -1.0, -999.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 0),
        (4, -1.0, 1.0, 255.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 0),
        (5, -1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, 0),
        (6, float("nan"), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 0),
    ]
    df = frame_source.nan_to_null(spark.createDataFrame(rows, schema))
    valid, quarantine = frame_source.split_valid(df)
    assert [r["frame_id"] for r in valid.collect()] == [1]
    assert valid.first()["p0_boost"] is None
    reasons = {r["frame_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {2: "event_time", 3: "ball_z", 4: "boost", 5: "label", 6: "event_time"}


def test_upsert_is_idempotent_and_keeps_latest(spark):
    schema = "match_id long, updated_at timestamp_ntz, arena string"
    feed1 = spark.createDataFrame([(1, "2026-03-01 00:00:00", "a"), (1, "2026-03-02 00:00:00", "b"),
                                   (2, "2026-03-01 00:00:00", None)], "match_id long, updated_at string, arena string")
    feed1 = feed1.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz")).select("match_id", "updated_at",
                                                                                            "arena")
    table = tempfile.mkdtemp(prefix="rarecast-upsert-")
    first = sorted(tuple(r) for r in match_source.upsert_matches(spark, feed1, table).collect())
    again = sorted(tuple(r) for r in match_source.upsert_matches(spark, feed1, table).collect())
    older = feed1.where("arena = 'a'")
    third = sorted(tuple(r) for r in match_source.upsert_matches(spark, older, table).collect())
    assert first == again == third
    assert [r[2] for r in first] == ["b", None]
    assert spark.createDataFrame([], schema).columns == ["match_id", "updated_at", "arena"]


def test_upsert_survives_a_stopped_merge(spark):
    rows = [(1, "2026-03-02", "new"), (2, "2026-03-01", "only")]
    feed = spark.createDataFrame(rows, "match_id long, updated_at string, arena string")
    table = tempfile.mkdtemp(prefix="rarecast-upsert-")
    match_source.upsert_matches(spark, feed, table)
    os.makedirs(f"{table}/v=2/_temporary")  # what a merge leaves that stops while writing
    older = spark.createDataFrame([(1, "2026-03-01", "old")], feed.schema)
    assert sorted(map(tuple, match_source.upsert_matches(spark, older, table).collect())) == rows
    assert match_source.current_version(spark, table) == 3


def test_line_and_its_carriage_return_twin_load_once(spark):
    lines = [("f", 4, good_line() + "\r"), ("f", 3, good_line()), ("f", 5, good_line() + "\r")]
    loaded = csv_lines.loaded_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [(r.file_name, r.line_no) for r in loaded.collect()] == [("f", 3)]


def test_stream_loads_a_line_once_over_batches(spark):
    base = tempfile.mkdtemp(prefix="rarecast-csv-")
    schema = "file_name string, line_no long, line string"
    for line_no in (7, 3):
        spark.createDataFrame([("f", line_no, good_line())], schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    csv_stream.ingest(spark, f"{base}/landing", f"{base}/out", f"{base}/state", max_files_per_trigger=1)
    loaded = csv_stream.read_loaded(spark, f"{base}/out").select("file_name", "line_no").distinct().collect()
    assert [tuple(r) for r in loaded] == [("f", 3)]
