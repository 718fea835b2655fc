"""Pressure alerts: the ball has stayed in one team's half for some seconds while the match still runs.

Frames arrive almost in order. A frame may be up to ``LATEST`` seconds late;
until that time has passed, it could still land between two others. So frames
wait that long, are then put in order for good, and lengthen or end the
spell that their play segment is in. Waiting frames and open spells are
small tables of their own, one version per micro-batch. A batch that is
repeated after a failure starts from the same version and writes the same
folders again, so no alert is lost or raised twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..operators.possession import SEGMENT
from . import sinks
from .frames import distinct_stream, frame_stream, start

SPELL_SECONDS = 5
LATEST = 60
FRAME = (*SEGMENT, "frame_ts", preset.FRAME_KEY, "side")
OPEN = "spell_start timestamp_ntz, alerted boolean"


def _later(ts: Column, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), ts)


def attacked_half(y: Column) -> Column:
    """'A' while the ball is in the half that team A attacks, 'B' in the other one, NULL on the line or without a position."""
    return F.when(F.isnan(y), None).when(y > 0, "A").when(y < 0, "B")


def follow_spells(rows: DataFrame, seconds: int = SPELL_SECONDS) -> tuple[DataFrame, DataFrame]:
    """The alerts that these frames raise, and where each play segment's last spell stands after them.

    ``rows`` has match_id, event_id, frame_ts, frame_id and side. The last frame
    of an earlier call comes first in its segment, with its ``spell_start`` and
    whether the spell has ``alerted``; both are NULL on new frames.
    """
    segment = Window.partitionBy(*SEGMENT)
    order = segment.orderBy("frame_ts", preset.FRAME_KEY)
    goes_on = (F.lag("side").over(order) == F.col("side")) & (F.col("frame_ts") <= _later(F.lag("frame_ts").over(order), seconds))
    spells = rows.withColumn("_opens", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("_spell", F.sum("_opens").over(order))
    latest = F.struct("frame_ts", preset.FRAME_KEY)
    found = spells.groupBy(*SEGMENT, "_spell").agg(
        F.coalesce(F.min("spell_start"), F.min("frame_ts")).alias("spell_start"), F.coalesce(F.max("alerted"), F.lit(False)).alias("alerted"),
        F.max("side").alias("side"), F.max(latest).alias("latest"), F.sort_array(F.collect_set("frame_ts")).alias("times"))
    ready = F.get(F.filter("times", lambda t: t >= _later(F.col("spell_start"), seconds)), F.lit(0))
    found = found.withColumn("alert_at", F.when(F.col("side").isNotNull(), ready))
    alerts = found.where("alert_at is not null and not alerted").select(*SEGMENT, F.col("side").alias("attacking_team"), F.col("spell_start").alias("started_at"), "alert_at")
    last = found.withColumn("_last", F.max("_spell").over(segment)).where("_spell = _last")
    standing = last.select(*SEGMENT, "latest.*", "side", "spell_start", (F.col("alerted") | F.col("alert_at").isNotNull()).alias("alerted"))
    return alerts, standing


def pressure_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Raise alerts for the frames that have landed since the last run.

    Frames land in the order of arrived_at. Those that arrived more than
    ``LATEST`` seconds after they were recorded, or after the frames of their time had
    been put in order, are only written to the table ``late``.
    """
    stream = distinct_stream(frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    stream = stream.select(*SEGMENT, "frame_ts", preset.FRAME_KEY, attacked_half(F.col("ball_pos_y")).alias("side"), "arrived_at")

    def write(batch: DataFrame, epoch_id: int) -> None:
        session, batch = batch.sparkSession, batch.persist()
        state = lambda name, epoch: f"{out_dir}/{name}/epoch={epoch}"
        clock = batch.agg(F.max("arrived_at")).first()[0]
        before = session.read.parquet(state("clock", epoch_id - 1)).first()[0] if epoch_id else None
        clock = max((t for t in (clock, before) if t is not None), default=None)
        in_order = lambda ts, until: F.lit(False) if until is None else ts < F.lit(until - dt.timedelta(seconds=LATEST)).cast("timestamp_ntz")

        too_late = (F.col("arrived_at") > _later(F.col("frame_ts"), LATEST)) | in_order(F.col("frame_ts"), before)
        batch.where(too_late).write.mode("overwrite").parquet(state("late", epoch_id))
        rows = batch.where(~too_late).select(*FRAME, *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in OPEN.split(", ")])
        if epoch_id:
            rows = rows.unionByName(session.read.parquet(state("waiting", epoch_id - 1)))
        rows = rows.persist()
        ready = in_order(F.col("frame_ts"), clock)
        alerts, standing = follow_spells(rows.where(ready))
        alerts.write.mode("overwrite").parquet(state("alerts", epoch_id))
        # A spell that no frame can go on with any more needs no place in the next version.
        standing = standing.where(~in_order(_later(F.col("frame_ts"), SPELL_SECONDS), clock))
        rows.where(~ready).unionByName(standing).write.mode("overwrite").parquet(state("waiting", epoch_id))
        session.createDataFrame([(clock,)], "clock timestamp_ntz").write.mode("overwrite").parquet(state("clock", epoch_id))
        rows.unpersist()
        batch.unpersist()

    sinks.run_until_caught_up(start(stream.writeStream.foreachBatch(write).outputMode("append"), checkpoint_dir))


def read_alerts(spark: SparkSession, out_dir: str, ended: bool = False) -> DataFrame:
    """All alerts so far; if the stream has ended, also those of frames that were still waiting for late ones."""
    alerts = sinks.read_epochs(spark, f"{out_dir}/alerts").drop("epoch")
    if not ended:
        return alerts
    # The newest batch may have left no frame waiting; every batch has a clock.
    newest = sinks.read_epochs(spark, f"{out_dir}/clock").agg(F.max("epoch")).first()[0]
    return alerts.unionByName(follow_spells(spark.read.parquet(f"{out_dir}/waiting/epoch={newest}"))[0])
