"""Positions on a regular time grid, from frames recorded at any rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from .possession import SEGMENT

OBJECTS = ("ball", *(f"p{slot}" for slot in preset.SLOTS))
AXES = ("x", "y", "z")


def fixed_rate_tracks(frames: DataFrame, longest_gap: float = 5.0) -> DataFrame:
    """match_id, event_id, at (every whole second), object, x, y, z.

    A frame that stands exactly on a second gives its positions. Between two
    successive frames of a play segment, at most ``longest_gap`` seconds
    apart, positions lie on the straight line from one to the other. Nothing is
    put before the first frame, after the last one or into a longer gap, and no
    object gets a position where a frame that is used lacks one of its coordinates. Of
    several frames at one time, the one with the greatest frame_id counts.
    """
    places = [F.struct(*[F.col(f"{name}_pos_{axis}").alias(axis) for axis in AXES]).alias(name) for name in OBJECTS]
    moments = frames.groupBy(*SEGMENT, "frame_ts").agg(F.max_by(F.struct(*places), preset.FRAME_KEY).alias("here"))
    order = Window.partitionBy(*SEGMENT).orderBy("frame_ts")
    # Times count in microseconds, so that whole seconds are exact.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("frame_ts"))
    steps = moments.withColumn("t0", micros)
    steps = steps.withColumns({"t1": F.lead("t0").over(order), "there": F.lead("here").over(order)})

    first = F.ceil(F.col("t0") / 1_000_000)
    joined = F.col("t1") - F.col("t0") <= int(longest_gap * 1_000_000)
    last = F.when(joined, F.ceil(F.col("t1") / 1_000_000) - 1).otherwise(F.floor(F.col("t0") / 1_000_000))
    steps = steps.where(last >= first).withColumn("second", F.explode(F.sequence(first, last)))

    at = F.col("second") * 1_000_000
    share = (at - F.col("t0")) / (F.col("t1") - F.col("t0"))

    def position(name: str, axis: str) -> Column:
        v0, v1 = F.col(f"here.{name}.{axis}"), F.col(f"there.{name}.{axis}")
        return F.when(at == F.col("t0"), v0).otherwise(v0 + (v1 - v0) * share).alias(axis)

    objects = F.array(*[F.struct(F.lit(name).alias("object"), *[position(name, axis) for axis in AXES]) for name in OBJECTS])
    when = F.timestamp_add("SECOND", F.col("second"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    out = steps.select(*SEGMENT, when.alias("at"), F.explode(objects).alias("o")).select(*SEGMENT, "at", "o.*")
    return out.dropna(subset=list(AXES))
