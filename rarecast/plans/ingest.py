"""Loading jobs: raw CSV exports, the clean frame table and the current-matches table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import csv_lines
from ..sources import frames as frame_source
from ..sources import matches as match_source


def ingest_frame_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw export lines: write the typed table and the quarantine, return the long view."""
    lines = frame_source.read_table(spark, data_dir, "frame_csv_lines")
    paths = csv_lines.load(lines, out_dir or scratch_path(spark, "csv_load"))
    return csv_lines.typed_long_values(spark.read.parquet(paths["frames"]))


def valid_csv_frames(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the lines and return their valid frames, known by file and line number.

    Writes the loaded frames, the rejected lines (``quarantine``) and the frames
    that break a validation rule (``invalid_frames``) under ``out_dir``.
    """
    paths = csv_lines.load(lines, out_dir)
    frames = lines.sparkSession.read.parquet(paths["frames"])
    valid, invalid = frame_source.split_valid(frames.withColumn("frame_id", F.concat_ws(":", "file_name", "line_no")))
    invalid.write.mode("overwrite").parquet(f"{out_dir}/invalid_frames")
    return valid


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.rejected_lines(frame_source.read_table(spark, data_dir, "frame_csv_lines"))


def write_clean_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean frame table and its quarantine; return the clean table's frame view."""
    paths = frame_source.write_clean_frames(spark, data_dir, out_dir or scratch_path(spark, "clean_frames"))
    return frame_source.frame_view(spark.read.parquet(paths["frames"]))


def upsert_matches(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the match feed into the current-matches table (a fresh one unless given)."""
    feed = frame_source.read_table(spark, data_dir, "matches")
    return match_source.upsert_matches(spark, feed, table_dir or scratch_path(spark, "current_matches"))
