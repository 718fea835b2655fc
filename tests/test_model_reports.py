"""Reports on how far the models' scores can be trusted."""

from __future__ import annotations

import pytest

from rarecast.plans import samples
from rarecast.sources import frames


def test_share_sample_keeps_the_class_ratio(spark, sf0001):
    valid = frames.valid_frames(spark, sf0001)
    drawn = samples.stratified_share_sample(spark, sf0001)
    rate = lambda df: df.selectExpr("avg(team_A_scoring_within_10sec)").first()[0]
    assert drawn.count() == drawn.select("frame_id").distinct().count() == valid.count() // 10
    assert rate(drawn) == pytest.approx(rate(valid), abs=1 / drawn.count())
