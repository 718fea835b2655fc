"""Ball possession: which player touched the ball last before each frame.

Frames and touches of a play segment are put in order of time together, and
windows over that order look back from each frame. A segment lasts minutes, so
a window's rows stay few even in a match that holds a large share of all frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset

SEGMENT = ("match_id", "event_id")
RECENT_SECONDS = 10


def slot_team(slot: Column) -> Column:
    """The team that owns the player slot; NULL for any other number."""
    team = F.lit(None).cast("string")
    for name, slots in preset.TEAM_SLOTS.items():
        team = F.when(slot.isin(*slots), F.lit(name)).otherwise(team)
    return team


def distinct_touches(touches: DataFrame) -> DataFrame:
    """Each touch by a player of either team once; rows sharing touch_id are copies."""
    known = touches.where(slot_team(F.col("slot")).isNotNull())
    return known.select("touch_id", *SEGMENT, "slot", "touched_at").dropDuplicates(["touch_id"])


def with_possession(frames: DataFrame, touches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """frame_id, columns to keep, and the possession known at the time of each frame.

    Only touches of the frame's segment up to its frame_ts count:

    * ``holder_slot``, ``holder_team`` and ``seconds_since_touch`` of the latest
      one (the greatest touch_id of several at once), NULL without any;
    * ``touches_A`` and ``touches_B``, each team's touches in the last ten seconds.
    """
    touch = F.struct(F.unix_micros(F.col("touched_at").cast("timestamp")).alias("at"), "touch_id", "slot")
    seen = distinct_touches(touches).select(*SEGMENT, touch.alias("_touch")).withColumn("_at", F.col("_touch.at"))
    shown = frames.select(*SEGMENT, F.unix_micros(F.col("frame_ts").cast("timestamp")).alias("_at"),
                          F.struct(preset.FRAME_KEY, *keep).alias("_frame"))
    timeline = shown.unionByName(seen, allowMissingColumns=True)

    # Ranges of time, so that touches at the very time of a frame count.
    order = Window.partitionBy(*SEGMENT).orderBy("_at")
    so_far = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    recent = order.rangeBetween(1 - RECENT_SECONDS * 1_000_000, Window.currentRow)
    team = slot_team(F.col("_touch.slot"))
    counts = {f"touches_{name}": F.count(F.when(team == name, 1)).over(recent) for name in preset.TEAM_SLOTS}
    looked_back = timeline.select("_frame", "_at", F.max("_touch").over(so_far).alias("_last"),
                                  *[c.alias(name) for name, c in counts.items()])
    return looked_back.where(F.col("_frame").isNotNull()).select(
        "_frame.*", F.col("_last.slot").alias("holder_slot"), slot_team(F.col("_last.slot")).alias("holder_team"),
        ((F.col("_at") - F.col("_last.at")) / 1e6).alias("seconds_since_touch"), *counts)


def segment_outcomes(frames: DataFrame, touches: DataFrame) -> DataFrame:
    """One row per play segment: its length, who scores, and how much that team attacked.

    ``attack_share`` is the share of the segment's frames in which the scoring
    team held the ball nearer to the goal it attacks; it is NULL, like
    ``scoring_team``, where no team or both are named as scoring next.
    """
    held = with_possession(frames, touches, [*SEGMENT, "event_time", "frame_ts", "team_scoring_next", "ball_pos_y"])
    attacks = {"A": F.col("ball_pos_y") > 0, "B": F.col("ball_pos_y") < 0}
    attacking = {name: F.count_if((F.col("holder_team") == name) & near) for name, near in attacks.items()}
    scores = {name: F.count_if(F.col("team_scoring_next") == code) > 0 for name, code in preset.TEAM_CODES.items()}
    in_window = F.col("event_time") >= -preset.SCORING_WINDOW_SECONDS
    out = held.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("frames"), (-F.min("event_time")).alias("length_seconds"),
        F.when(scores["A"] & ~scores["B"], "A").when(scores["B"] & ~scores["A"], "B").alias("scoring_team"),
        F.min(F.when(in_window, F.col("frame_ts"))).alias("last_10s_ts"),
        *[n.alias(f"_attacking_{name}") for name, n in attacking.items()])
    attacked = F.when(F.col("scoring_team") == "A", F.col("_attacking_A")).when(F.col("scoring_team") == "B", F.col("_attacking_B"))
    return out.select(*SEGMENT, "frames", "length_seconds", "scoring_team", "last_10s_ts",
                      (attacked / F.col("frames")).alias("attack_share"))
