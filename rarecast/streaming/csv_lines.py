"""Continuous load of recorder CSV exports as their lines land.

Each batch applies the rules of ``rarecast.sources.csv_lines`` and writes its
own epoch folder of loaded and rejected lines. The parts of an export may land
in different batches, so loaded lines carry a digest of their text, and readers
keep one of identical lines, wherever they landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import csv_lines
from . import sinks


def ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
           max_files_per_trigger: int | None = None) -> None:
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Stored, so that each line is parsed once for both tables and not again in every filter.
        parsed = csv_lines.parse_lines(batch).persist()
        loaded = csv_lines.loaded(parsed).withColumn("line_key", F.sha2("line", 256))
        csv_lines.typed_frames(loaded, "line_key").write.mode("overwrite").parquet(
            f"{out_dir}/frames/epoch={epoch_id}")
        csv_lines.rejected(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch_id}")
        parsed.unpersist()

    q = (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    sinks.run_until_caught_up(q)


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loaded lines in long form (file_name, line_no, field, value)."""
    frames = spark.read.parquet(f"{out_dir}/frames").drop("epoch")
    first = F.min_by(F.struct(*frames.columns), "line_no").alias("first")
    return csv_lines.typed_long_values(frames.groupBy("file_name", "line_key").agg(first).select("first.*"))
