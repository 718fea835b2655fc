"""The CSV loader against a plain-Python reading of the same rules, on the stored export lines."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from rarecast import preset
from rarecast.plans import ingest

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
HEADER = ",".join(preset.CSV_FIELDS)


def field(raw: str):
    t = raw.strip(" \t")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    t = t.strip(" \t")
    return None if t == "" or t.lower() == "nan" else t


def judge(line: str):
    """('skip', None), ('reject', reason) or ('load', values)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == HEADER or re.fullmatch(r"[\s,]*", line):
        return "skip", None
    parts = line.split(",")
    if len(parts) != len(preset.CSV_FIELDS):
        return "reject", "field_count"
    vals = [field(p) for p in parts]
    if any(v is not None and not NUMBER.fullmatch(v) for v in vals):
        return "reject", "bad_number"
    nums = dict(zip(preset.CSV_FIELDS, [None if v is None else float(v) for v in vals]))

    def whole(x):
        return x is not None and x == int(x)

    if not whole(nums["game_num"]) or not whole(nums["event_id"]):
        return "reject", "missing_key"
    for name in ("team_scoring_next", preset.LABEL_A, preset.LABEL_B):
        if nums[name] is not None and nums[name] not in (0.0, 1.0):
            return "reject", "bad_code"
    psn = nums["player_scoring_next"]
    if psn is not None and not (whole(psn) and 0 <= psn <= 5):
        return "reject", "bad_code"
    return "load", nums


def test_loader_matches_plain_reading(spark, sf001):
    rows = pq.read_table(f"{sf001}/frame_csv_lines.parquet").to_pylist()
    rejected, first_seen, loaded = {}, {}, {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        kind, out = judge(r["line"])
        if kind == "reject":
            rejected[(r["file_name"], r["line_no"])] = out
        elif kind == "load" and (r["file_name"], r["line"].removesuffix("\r")) not in first_seen:
            first_seen[(r["file_name"], r["line"].removesuffix("\r"))] = r["line_no"]
            loaded[(r["file_name"], r["line_no"])] = out
    got_rej = {(r["file_name"], r["line_no"]): r["reason"] for r in ingest.csv_line_quarantine(spark, sf001).collect()}
    assert got_rej == rejected
    got = {}
    for r in ingest.ingest_frame_csv(spark, sf001).collect():
        got.setdefault((r["file_name"], r["line_no"]), {})[r["field"]] = r["value"]
    assert got.keys() == loaded.keys()
    for k, vals in loaded.items():
        assert got[k] == vals
