"""Small daily summaries that answer for any period without the frames they were made from.

A day's players and ball speeds are kept as sketches, whose size does not grow
with the day. Sketches of any days can be merged, in any order, and the merged
one is as exact as one made from all their frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions.geometry import vector_norm

#: 2**14 registers: the number of players is off by 0.8% as a rule.
PLAYER_SKETCH_BITS = 14
#: Ranks of speeds are off by about 0.3% of all speeds.
SPEED_SKETCH_SIZE = 1600
SPEED_SHARES = {"speed_p50": 0.5, "speed_p95": 0.95}


def summarise_days(frames: DataFrame, seats: DataFrame) -> DataFrame:
    """One row per day with frames: day, frames, speeds (their number), and the sketches of speeds and players.

    ``seats`` has match_id and player_key. A player counts for the days on
    which a match with them has frames.
    """
    day = F.to_date("frame_ts").alias("day")
    speed = vector_norm(preset.BALL_VEL)
    of_frames = frames.select(day, speed.alias("speed")).groupBy("day").agg(
        F.count(F.lit(1)).alias("frames"), F.count("speed").alias("speeds"),
        F.kll_sketch_agg_double("speed", F.lit(SPEED_SKETCH_SIZE)).alias("speed_sketch"))
    played = frames.select(day, "match_id").distinct().join(seats.select("match_id", "player_key"), "match_id")
    of_players = played.groupBy("day").agg(F.hll_sketch_agg("player_key", PLAYER_SKETCH_BITS).alias("player_sketch"))
    return of_frames.join(of_players, "day", "left")


def answer_periods(summaries: DataFrame, period: str = "period") -> DataFrame:
    """frames, players and speed percentiles per value of the period column, from the days' summaries alone."""
    merged = summaries.groupBy(period).agg(
        F.sum("frames").alias("frames"), F.sum("speeds").alias("speeds"), F.hll_union_agg("player_sketch").alias("players"),
        F.kll_merge_agg_double(F.when(F.col("speeds") > 0, F.col("speed_sketch"))).alias("speed_sketch"))
    players = F.when(F.col("players").isNull(), 0).otherwise(F.hll_sketch_estimate("players"))
    speeds = [F.when(F.col("speeds") > 0, F.kll_sketch_get_quantile_double("speed_sketch", F.lit(share))).alias(name) for name, share in SPEED_SHARES.items()]
    return merged.select(period, "frames", players.cast("bigint").alias("players"), *speeds)
