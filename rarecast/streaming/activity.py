"""Periods in which players kept playing, and how hard touches hit the ball, from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.geometry import vector_norm
from ..operators.possession import SEGMENT
from ..sources.frames import nan_to_null
from . import sinks
from .frames import distinct_stream, frame_stream, start

BREAK_DAYS = 7
NEAR_SECONDS = 5


def match_days(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the first and last frame and the number of frames of each match and day, however late they arrive."""
    stream = distinct_stream(frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger).select(*SEGMENT, preset.FRAME_KEY, "frame_ts"))
    days = stream.groupBy("match_id", F.to_date("frame_ts").alias("day")).agg(
        F.min("frame_ts").alias("first_ts"), F.max("frame_ts").alias("last_ts"), F.count(F.lit(1)).alias("frames"))
    sinks.run_until_caught_up(start(days.writeStream.foreachBatch(sinks.epoch_writer(out_dir)).outputMode("update"), checkpoint_dir))


def player_sessions(days: DataFrame, seats: DataFrame, break_days: int = BREAK_DAYS) -> DataFrame:
    """Per player, the periods without a longer break: session_start, session_end, matches and frames.

    ``days`` has one row per match and day. No break within a day is long enough
    to end a session, so the days tell exactly where sessions begin, and a late
    frame that closes a gap makes one session of two. ``seats`` has match_id and
    player_key; a player with several seats in a match counts once.
    """
    played = days.join(seats.select("match_id", "player_key").distinct(), "match_id")
    order = Window.partitionBy("player_key").orderBy("first_ts", "last_ts", "match_id")
    earlier = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_ts") > F.timestamp_add("DAY", F.lit(break_days), earlier), F.lit(True))
    numbered = played.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(order))
    return numbered.groupBy("player_key", "_session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.count_distinct("match_id").alias("matches"), F.sum("frames").alias("frames")).drop("_session")


def read_player_sessions(spark: SparkSession, out_dir: str, seats: DataFrame) -> DataFrame:
    """The sessions as of the frames that have arrived so far."""
    return player_sessions(sinks.latest_per_key(spark, out_dir, ["match_id", "day"]), seats)


def touch_speeds(spark: SparkSession, touches_dir: str, frames_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Join the touches to the frames recorded just before and after them, whichever arrives first.

    Both streams are kept in the join's state for good, since a partner may
    come any time later; use the RocksDB state store for long ones. Each
    micro-batch writes the best frames that it has found for a touch, and one row
    per touch without frames, so that no touch is missing.
    """
    touches = frame_stream(spark, touches_dir, max_files_per_trigger=max_files_per_trigger).select("touch_id", *SEGMENT, "slot", "touched_at")
    frames = nan_to_null(frame_stream(spark, frames_dir, max_files_per_trigger=max_files_per_trigger).select(*SEGMENT, preset.FRAME_KEY, "frame_ts", *preset.BALL_VEL))
    frames = frames.select(*[F.col(c).alias(f"of_{c}") for c in SEGMENT], preset.FRAME_KEY, "frame_ts", vector_norm(preset.BALL_VEL).alias("speed"))
    away = F.timestamp_diff("MICROSECOND", F.col("touched_at"), F.col("frame_ts"))
    same_segment = [F.col(c) == F.col(f"of_{c}") for c in SEGMENT]
    near = touches.join(frames, [*same_segment, away.between(-NEAR_SECONDS * 1_000_000, NEAR_SECONDS * 1_000_000)])
    # Of several frames at one time, the one with the greatest id is the nearest.
    frame = F.struct(away.alias("away"), F.col(preset.FRAME_KEY), "speed")
    later = F.struct((-away).alias("sooner"), F.col(preset.FRAME_KEY), "speed")
    touch = ["touch_id", "match_id", "slot", "touched_at"]
    near = near.select(*touch, F.when(away <= 0, frame).alias("before"), F.when(away > 0, later).alias("after"))
    alone = touches.select(*touch, F.lit(None).cast(near.schema["before"].dataType).alias("before"), F.lit(None).cast(near.schema["after"].dataType).alias("after"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        best = batch.groupBy(*touch).agg(F.max("before").alias("before"), F.max("after").alias("after"))
        best.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    sinks.run_until_caught_up(start(near.union(alone).writeStream.foreachBatch(write).outputMode("append"), checkpoint_dir))


def read_touch_speeds(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each touch once: the frames before and after it, the ball's speed in both, and the gain."""
    touch = ["touch_id", "match_id", "slot", "touched_at"]
    best = sinks.read_epochs(spark, out_dir).groupBy(*touch).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return best.select(*touch, F.col("before.frame_id").alias("frame_before"), F.col("after.frame_id").alias("frame_after"),
                       F.col("before.speed").alias("speed_before"), F.col("after.speed").alias("speed_after"), (F.col("after.speed") - F.col("before.speed")).alias("speed_gain"))
