"""Frame-level jobs: shape, cleaning, features and label views of the telemetry table.

Each job takes a Spark session and the folder holding the tables, and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import binning, features
from ..sources import frames as frame_source


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows (copies included), distinct frame_ids and the column count of the raw table."""
    raw = frame_source.read_table(spark, data_dir, "game_frames")
    return raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(preset.FRAME_KEY).alias("distinct_frames"),
                   F.lit(len(raw.columns)).cast("int").alias("columns"))


def clean_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid frames, one per frame_id, NaN as NULL (see ``sources.frames``)."""
    return frame_source.frame_view(frame_source.valid_frames(spark, data_dir))


def clean_frames_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected frames with every column and the first rule they break."""
    _, quarantine = frame_source.split_valid(frame_source.frames(spark, data_dir))
    return quarantine


def ball_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_source.frames(spark, data_dir).select("frame_id", features.ball_speed().alias("ball_speed"))


def distance_to_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_source.frames(spark, data_dir).select(
        "frame_id", features.goal_distance(preset.GOAL_A).alias("dist_to_goal_A"),
        features.goal_distance(preset.GOAL_B).alias("dist_to_goal_B"))


def team_row_means(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = preset.TEAM_SLOTS["A"], preset.TEAM_SLOTS["B"]
    return frame_source.frames(spark, data_dir).select(
        "frame_id", features.team_mean(a, "boost").alias("team_A_avg_boost"),
        features.team_mean(b, "boost").alias("team_B_avg_boost"),
        features.team_mean(a, "pos_y").alias("team_A_avg_y"), features.team_mean(b, "pos_y").alias("team_B_avg_y"))


def player_ball_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_source.frames(spark, data_dir).select(
        "frame_id", *[features.player_ball_distance(k).alias(f"dist_p{k}") for k in preset.SLOTS])


def team_nearest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_source.frames(spark, data_dir).select(
        "frame_id", features.team_min_distance(preset.TEAM_SLOTS["A"]).alias("team_A_min_dist"),
        features.team_min_distance(preset.TEAM_SLOTS["B"]).alias("team_B_min_dist"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.engineer_features(frame_source.frames(spark, data_dir))
    return df.select("frame_id", *preset.DERIVED_FEATURES)


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """frame_id, the 28 ordered model inputs (NULLs kept) and the label of each valid frame."""
    return features.model_inputs(frame_source.valid_frames(spark, data_dir))


def filter_by_label(spark: SparkSession, data_dir: str, label: str = preset.TARGET, value: int = 1) -> DataFrame:
    df = features.filter_by_label(frame_source.frames(spark, data_dir), label, value)
    return frame_source.frame_view(df)


def recode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_source.frames(spark, data_dir).select(
        "frame_id", features.recode_label(preset.LABEL_A).alias("team_A_outcome"),
        features.recode_label(preset.LABEL_B).alias("team_B_outcome"))


def equal_width_bins(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Ball distance to goal A in 25 right-closed bins over its observed range."""
    df = frame_source.frames(spark, data_dir)
    return binning.equal_width_bins(df, features.goal_distance(preset.GOAL_A), k)
