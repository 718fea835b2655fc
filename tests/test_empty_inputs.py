"""Results for inputs without rows, and for groups without any spread."""

from __future__ import annotations

from pyspark.sql import functions as F

from rarecast.operators import binning, metrics, profile


def test_scores_without_rows(spark):
    none = spark.createDataFrame([], "label int, score double")
    assert metrics.roc_curve(none).count() == 0
    assert [r.auc for r in metrics.roc_auc(none).collect()] == [None]


def test_rates_without_values(spark):
    none = spark.createDataFrame([(None, 1)], "x double, y int")
    rates = binning.binned_rates(none, {"a": (F.col("x"), F.col("y"))}, 5, group_name="team")
    assert rates.columns == ["team", "bin", "lo", "hi", "mid", "frames", "positive_rate"] and rates.count() == 0


def test_cells_of_a_class_with_one_point(spark):
    points = spark.createDataFrame([(1.0, 2.0, 0), (3.0, 5.0, 1), (4.0, 5.0, 1)], "x double, y double, c int")
    cells = profile.hexbin_counts(points, "x", "y", "c").collect()
    assert sorted((r["class"], r.frames) for r in cells) == [(0, 1), (1, 1), (1, 1)]
    assert [(r.center_x, r.center_y) for r in cells if r["class"] == 0] == [(1.0, 2.0)]
