"""Plan checks: hot paths stay in the JVM and no window gathers all rows in one task."""

from __future__ import annotations

import re

import pytest

from rarecast.plans import evaluation, frames, profiles, reports, samples


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_LEVEL = {
    "stratified_folds": samples.stratified_folds,
    "stratified_split": samples.stratified_split,
    "sample_per_class": samples.sample_per_class,
    "roc_auc": evaluation.roc_auc,
    "frame_gap_report": reports.frame_gap_report,
    "engineer_features": frames.engineer_features,
    "scoring_rate_by_goal_distance": profiles.scoring_rate_by_goal_distance,
    "boost_box_stats": profiles.boost_box_stats,
}


@pytest.mark.parametrize("name", sorted(ROW_LEVEL))
def test_no_python_udf(spark, sf0001, name):
    plan = physical_plan(ROW_LEVEL[name](spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["stratified_folds", "stratified_split", "sample_per_class", "frame_gap_report"])
def test_row_level_windows_are_partitioned(spark, sf0001, name):
    plan = physical_plan(ROW_LEVEL[name](spark, sf0001))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, "expected a window"
    for partition_spec in windows:
        assert partition_spec.strip(), plan


def test_feature_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(frames.ball_speed(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert "p0_pos_x" not in schema and "ball_vel_x" in schema


def test_time_differences_do_not_depend_on_session_zone(spark, sf0001):
    utc = sorted(tuple(r) for r in reports.per_match_summary(spark, sf0001).collect())
    gaps_utc = sorted(tuple(r) for r in reports.frame_gap_report(spark, sf0001).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in reports.per_match_summary(spark, sf0001).collect())
        gaps_other = sorted(tuple(r) for r in reports.frame_gap_report(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other and gaps_utc == gaps_other
