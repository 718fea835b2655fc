"""Structured Streaming jobs over telemetry frames as they land in a folder.

The source is Spark's file stream over a folder of parquet files, read in
the order the files arrive. Every job checkpoints to a folder it is given
and runs with an available-now trigger: it processes what has landed since
the last run and stops, so a scheduler can call it run after run, and a run
stopped midway resumes from its checkpoint without loss or duplicates.

Copies of a frame are equal rows. Deduplication keeps every frame_id seen
so far in the state store, since a copy may arrive any time later; on a
large deployment use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import preset
from ..operators import features, quality
from ..sources import frames as frame_source
from . import sinks

#: Longest method, in bytes, that Spark generates for a frame's row before it splits the code by column.
METHOD_BYTES = 4000


def frame_stream(spark: SparkSession, source_dir: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw frames landing in ``source_dir`` as a stream, oldest file first."""
    schema = schema or spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Each frame_id once, NaN as NULL."""
    return frame_source.nan_to_null(stream).dropDuplicates([preset.FRAME_KEY])


@contextmanager
def code_by_column():
    """Queries started inside run with code split by column; the caller's session keeps its own setting.

    Frames have so many columns that one generated method for a whole row keeps
    the JVM from compiling it for a long time, or for good.
    """
    conf, limit = SparkSession.active().conf, "spark.sql.codegen.hugeMethodLimit"
    before = conf.get(limit)
    conf.set(limit, str(min(METHOD_BYTES, int(before))))
    try:
        yield
    finally:
        conf.set(limit, before)


def start(writer, checkpoint_dir: str, path: str | None = None):
    """Start a query that processes what has landed so far and then stops."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    with code_by_column():
        return writer.start(path) if path else writer.start()


def dedup_frames(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Append each frame once, with every column, to the parquet table at ``out_dir``."""
    stream = distinct_stream(frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    q = start(stream.writeStream.format("parquet").outputMode("append"), checkpoint_dir, out_dir)
    sinks.run_until_caught_up(q)


def load_clean_frames(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Incremental clean load: new frames once each, valid ones to ``frames``, the rest to ``quarantine``.

    Each micro-batch writes its own epoch folder in both tables, so a
    replayed batch replaces its earlier attempt.
    """
    stream = distinct_stream(frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))

    def write(batch: DataFrame, epoch_id: int) -> None:
        tagged = batch.withColumn("reason", frame_source.rejection_reason()).persist()
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{out_dir}/frames/epoch={epoch_id}")
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/epoch={epoch_id}")
        tagged.unpersist()

    q = start(stream.writeStream.foreachBatch(write).outputMode("append"), checkpoint_dir)
    sinks.run_until_caught_up(q)


def match_frame_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Frames per match and hour of recording time, updated as frames arrive, however late."""
    stream = distinct_stream(frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    agg = stream.groupBy("match_id", F.window(F.col("frame_ts"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(F.col(preset.LABEL_A) == 1).alias("positives_A"),
        F.max("arrived_at").alias("last_arrival"))
    out = agg.select("match_id", F.col("w.start").alias("window_start"), "frames",
                     "positives_A", "last_arrival")
    q = start(out.writeStream.foreachBatch(sinks.epoch_writer(out_dir)).outputMode("update"), checkpoint_dir)
    sinks.run_until_caught_up(q)


def read_match_frame_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.latest_per_key(spark, out_dir, ["match_id", "window_start"])


def scoring_rate_by_distance(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             width: float = 10.0, max_files_per_trigger: int | None = None) -> None:
    """Team A scoring rate in fixed-width bins of ball distance to goal A, kept current."""
    stream = distinct_stream(frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    binned = stream.where(F.col(preset.LABEL_A).isNotNull()).withColumn(
        "bin", F.floor(features.goal_distance(preset.GOAL_A) / F.lit(width)).cast("int")).where(F.col("bin").isNotNull())
    agg = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("frames"),
                                    F.count_if(F.col(preset.LABEL_A) == 1).alias("positives"))
    q = start(agg.writeStream.foreachBatch(sinks.epoch_writer(out_dir)).outputMode("update"), checkpoint_dir)
    sinks.run_until_caught_up(q)


def read_scoring_rate_by_distance(spark: SparkSession, out_dir: str, width: float = 10.0) -> DataFrame:
    df = sinks.latest_per_key(spark, out_dir, ["bin"])
    return df.select("bin", (F.col("bin") * F.lit(width)).cast("double").alias("lo"),
                     (F.col("bin") * F.lit(width) + F.lit(width)).cast("double").alias("hi"), "frames", "positives",
                     (F.col("positives") / F.col("frames")).alias("positive_rate"))


def quality_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Running quality counts: stored rows, distinct frames, and those among them that fail each check.

    One query counts rows and frames, so both counts always cover the same files.
    """
    raw = frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    names = quality.CHECKS[1:]
    frames = quality.check_flags(raw).dropDuplicates([preset.FRAME_KEY]).select(F.lit(0).alias("rows"), F.lit(1).alias("distinct_frames"), *names)
    rows = raw.select(F.lit(1).alias("rows"), F.lit(0).alias("distinct_frames"), *[F.lit(False).alias(c) for c in names])
    counts = frames.union(rows).groupBy().agg(F.sum("rows").alias("rows"), F.sum("distinct_frames").alias("distinct_frames"),
                                              *[F.count_if(F.col(c)).alias(c) for c in names])
    sinks.run_until_caught_up(start(counts.writeStream.foreachBatch(sinks.epoch_writer(out_dir)).outputMode("complete"), checkpoint_dir))


def read_quality_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Seven rows (check, frames) from the newest totals."""
    counts = sinks.latest_epoch(spark, out_dir).first()
    out = [("duplicate_copies", int(counts["rows"] - counts["distinct_frames"]))]
    out += [(c, int(counts[c])) for c in quality.CHECKS[1:]]
    return spark.createDataFrame(out, "check string, frames bigint")


def score_frames(spark: SparkSession, source_dir: str, models_dir: str, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Append both models' scores for every new frame, with the models fitted in batch."""
    from ..plans import modeling

    imputer, fitted = modeling.load_models(spark, models_dir)
    stream = distinct_stream(frame_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    scored = modeling.score_frames(stream, imputer, fitted)
    q = start(scored.writeStream.format("parquet").outputMode("append"), checkpoint_dir, out_dir)
    sinks.run_until_caught_up(q)
