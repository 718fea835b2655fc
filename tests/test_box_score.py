"""Box scores of made-up matches, counted by hand."""

from __future__ import annotations

import datetime as dt

from rarecast import preset
from rarecast.operators import box_score


def test_goals_and_assists(spark):
    numbers = [*preset.BALL_POS, *(f"p{k}_{f}" for k in preset.SLOTS for f in ("pos_x", "pos_y", "pos_z", "boost"))]
    values = [0.0] * 3 + [3.0, 4.0, 0.0, 50.0] + [None] * 20
    frames = [(1, event, scorer, *values) for event, scorer in [(0, 0), (0, 0), (1, 0), (2, 3), (3, None), (None, 0)]]
    frames = spark.createDataFrame(frames, "match_id int, event_id int, player_scoring_next int, " + ", ".join(f"{c} double" for c in numbers))
    at = lambda second: dt.datetime(2026, 1, 1, 0, 0, second)
    touches = spark.createDataFrame([
        (1, 1, 0, 1, at(1)), (2, 1, 0, 0, at(2)), (2, 1, 0, 0, at(2)),  # the scorer's own last touch, sent twice
        (3, 1, 1, 2, at(5)), (4, 1, 1, 4, at(5)),  # an opponent touches at the same time, with the greater id
        (5, 1, 2, 1, at(1)), (6, 1, 9, 5, at(1)), (7, 1, 2, 8, at(9)),  # a segment without frames; an unknown slot
    ], "touch_id int, match_id int, event_id int, slot int, touched_at timestamp_ntz")
    found = {r.slot: (r.team, r.goals, r.assists, r.touches, r.mean_boost, r.mean_ball_distance) for r in box_score.box_score(frames, touches).collect()}
    assert found == {0: ("A", 2, 0, 1, 50.0, 5.0), 1: ("A", 0, 1, 2, None, None), 2: ("A", 0, 0, 1, None, None),
                     3: ("B", 1, 0, 0, None, None), 4: ("B", 0, 0, 1, None, None), 5: ("B", 0, 0, 1, None, None)}
    assert box_score.box_score(frames.limit(0), touches).count() == 0
