"""Moved distributions, against cumulative shares computed by sorting."""

from __future__ import annotations

import numpy as np
import pytest

from rarecast.operators import drift
from rarecast.sources import frames


def greatest_difference(new: np.ndarray, old: np.ndarray) -> float | None:
    """Between the shares of values up to each value, over all values of both."""
    if not len(new) or not len(old):
        return None
    at = np.concatenate([new, old])
    share = lambda values: np.searchsorted(np.sort(values), at, side="right") / len(values)
    return float(np.abs(share(new) - share(old)).max())


def moved(spark, rows: list[tuple]) -> dict:
    df = spark.createDataFrame(rows, "week int, x double, y double").repartition(3)
    return {(r.week, r.feature): r for r in drift.distribution_drift(df, ["x", "y"], "week").collect()}


def test_small_cases(spark):
    rows = [(1, v, 5.0) for v in (2.0, 3.0, 4.0)] + [(2, v, None) for v in (1.0, 2.0, 3.0)] + [(3, v, 5.0) for v in (1.0, 2.0, 2.0, 3.0, 3.0, 4.0)]
    found = moved(spark, rows + [(None, 100.0, 100.0)])
    assert set(found) == {(w, c) for w in (2, 3) for c in "xy"}
    assert found[2, "x"].drift == pytest.approx(1 / 3) and found[3, "x"].drift == 0
    assert (found[2, "y"].drift, found[2, "y"].n, found[2, "y"].null_share, found[2, "y"].earlier_null_share) == (None, 0, 1, 0)
    assert (found[3, "y"].drift, found[3, "y"].earlier_n, found[3, "y"].earlier_null_share) == (0, 3, 0.5)
    assert moved(spark, []) == {} and moved(spark, rows[:3]) == {}


def test_many_ranges_match_sorting(spark):
    """Values that a third of the rows share, several batches and many ranges."""
    rng = np.random.default_rng(3)
    rows = [(int(w), float(x) if x > 0.3 else 0.3, None if rng.random() < 0.1 else float(round(y, 2)))
            for w in range(4) for x, y in zip(rng.random(3000), rng.normal(w / 10, 1, 3000))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = moved(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for (week, feature), row in found.items():
        column = 1 if feature == "x" else 2
        side = lambda chosen: np.array([r[column] for r in rows if chosen(r[0]) and r[column] is not None])
        assert row.drift == pytest.approx(greatest_difference(side(lambda w: w == week), side(lambda w: w < week)), abs=1e-11)
