"""Survival of play: how long a segment lasts until a goal ends it.

Segments that end without a goal are not thrown away. They count among those
at risk for as long as they were watched (the product-limit estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import ordering
from .possession import SEGMENT


def segment_lengths(frames: DataFrame) -> DataFrame:
    """match_id, event_id, seconds watched, and whether a goal ended the segment."""
    return frames.groupBy(*SEGMENT).agg((-F.min("event_time")).alias("seconds"), (F.count("team_scoring_next") > 0).alias("ended"))


def product_limit(lives: DataFrame, by: str, time: str = "seconds", ended: str = "ended") -> DataFrame:
    """Per group and distinct time at which a life ended: at_risk, ends and the share surviving beyond it.

    Rows whose ``ended`` is false were cut off at ``time``. A NULL group is a
    group of its own; rows with a NULL time are left out. Lives are first
    counted per distinct time, and running sums over these counts are cut into
    whole units of time, so no task sorts a whole group.
    """
    group = F.struct(F.col(by).alias(by)).alias("_group")  # a struct equals itself even around a NULL
    counts = lives.where(F.col(time).isNotNull()).groupBy(group, F.col(time).alias("_time")).agg(
        F.count(F.lit(1)).alias("_lives"), F.count_if(ended).alias("ends"))
    down, up = -F.col("_time"), F.col("_time")
    watched = ordering.running_sums(counts, F.floor(down), [down], {"at_risk": F.col("_lives")}, by=["_group"]).where("ends > 0")
    all_ended = F.col("ends") == F.col("at_risk")
    steps = {"_log": F.when(all_ended, 0.0).otherwise(F.log1p(-F.col("ends") / F.col("at_risk"))), "_none_left": all_ended.cast("int")}
    summed = ordering.running_sums(watched, F.floor(up), [up], steps, by=["_group"])
    survival = F.when(F.col("_none_left") > 0, 0.0).otherwise(F.exp("_log"))
    return summed.select(f"_group.{by}", F.col("_time").alias(time), "at_risk", "ends", survival.alias("survival"))
