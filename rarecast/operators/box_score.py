"""Box scores: what each player of a match did, from frames and touches.

Frames and touches are each added up per play segment first, so only one row
per segment meets another table, also in a match that holds many of all frames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions.geometry import pairwise_distance
from . import possession


def _segment_totals(frames: DataFrame) -> DataFrame:
    """Per segment and slot: whether the player scored, and sums and counts of boost and distance to the ball."""
    totals = []
    for slot in preset.SLOTS:
        boost, away = F.col(f"p{slot}_boost"), pairwise_distance(preset.BALL_POS, [f"p{slot}_pos_{axis}" for axis in "xyz"])
        totals += [(F.count_if(F.col("player_scoring_next") == slot) > 0).alias(f"scored_{slot}"),
                   F.sum(boost).alias(f"boost_{slot}"), F.count(boost).alias(f"boosts_{slot}"),
                   F.sum(away).alias(f"away_{slot}"), F.count(away).alias(f"aways_{slot}")]
    return frames.groupBy(*possession.SEGMENT).agg(*totals)


def _last_touches(touches: DataFrame) -> DataFrame:
    """Per segment, the latest touch of each slot; the greatest touch_id of several at once."""
    touch = F.struct("touched_at", "touch_id", "slot")
    latest = [F.max(F.when(F.col("slot") == slot, touch)) for slot in preset.SLOTS]
    return touches.groupBy(*possession.SEGMENT).agg(F.array_compact(F.array(*latest)).alias("latest"))


def _assisted(slot: int) -> Column:
    """Goals of the segment by team-mates of ``slot`` that came from its touch: the latest one but for the scorer's own."""
    mates = next(slots for slots in preset.TEAM_SLOTS.values() if slot in slots)
    others = lambda scorer: F.array_max(F.filter("latest", lambda touch: touch["slot"] != scorer))["slot"]
    goals = [F.when(F.col(f"scored_{mate}") & (others(mate) == slot), 1).otherwise(0) for mate in mates if mate != slot]
    return reduce(Column.__add__, goals)


def box_score(frames: DataFrame, touches: DataFrame) -> DataFrame:
    """Six rows per match with frames, one per slot: goals, assists, touches, mean boost and mean distance to the ball.

    A segment that names its next scorer is that player's goal. Means over
    nothing are NULL. Frames without a segment count for the means only.
    """
    touches = possession.distinct_touches(touches)
    segments = _segment_totals(frames).join(_last_touches(touches), list(possession.SEGMENT), "left")
    in_segment = F.col("event_id").isNotNull()
    totals = [F.sum(value).alias(f"{name}_{slot}") for slot in preset.SLOTS for name, value in {
        "goals": F.when(in_segment & F.col(f"scored_{slot}"), 1).otherwise(0), "assists": F.when(in_segment, _assisted(slot)).otherwise(0),
        **{name: F.col(f"{name}_{slot}") for name in ("boost", "boosts", "away", "aways")}}.items()]
    players = [F.struct(F.lit(slot).alias("slot"), F.lit(team).alias("team"),
                        F.col(f"goals_{slot}").alias("goals"), F.col(f"assists_{slot}").alias("assists"),
                        F.try_divide(f"boost_{slot}", f"boosts_{slot}").alias("mean_boost"),
                        F.try_divide(f"away_{slot}", f"aways_{slot}").alias("mean_ball_distance"))
               for team, slots in preset.TEAM_SLOTS.items() for slot in slots]
    score = segments.groupBy("match_id").agg(*totals).select("match_id", F.explode(F.array(*players)).alias("player")).select("match_id", "player.*")
    counts = touches.groupBy("match_id", "slot").agg(F.count(F.lit(1)).alias("touches"))
    return score.join(counts, ["match_id", "slot"], "left").withColumn("touches", F.coalesce("touches", F.lit(0)))
