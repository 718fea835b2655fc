"""Exploratory tables: the data behind each figure of the analysis, over the valid frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import binning, features, profile, quantiles, sampling
from ..session import checkpointed
from ..sources import frames as frame_source

INPUTS = list(preset.MODEL_INPUTS)
QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_source.valid_frames(spark, data_dir)


def _valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.engineer_features(_valid(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(_valid(spark, data_dir), preset.LABELS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives, positives and positive rate of the training part of the stratified split."""
    split = sampling.stratified_split(_valid(spark, data_dir).select(preset.FRAME_KEY, preset.TARGET),
                                      preset.TARGET, preset.FRAME_KEY, preset.TEST_SHARE, preset.SEED)
    train = split.where(F.col("split") == "train")
    return train.agg(F.count_if(F.col(preset.TARGET) == 0).alias("negatives"),
                     F.count_if(F.col(preset.TARGET) == 1).alias("positives")).select(
        "negatives", "positives", F.try_divide("positives", F.col("negatives") + F.col("positives")).alias("positive_rate"))


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_mean(_valid(spark, data_dir), "ball_pos_z")


def scoring_rate_by_goal_distance(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Team A rate over bins of distance to goal A, team B over distance to goal B."""
    return goal_distance_rates(_valid(spark, data_dir), k)


def goal_distance_rates(df: DataFrame, k: int = 25) -> DataFrame:
    series = {
        "A": (features.goal_distance(preset.GOAL_A), F.col(preset.LABEL_A)),
        "B": (features.goal_distance(preset.GOAL_B), F.col(preset.LABEL_B)),
    }
    return binning.binned_rates(df, series, k, group_name="team")


def scoring_rate_by_event_time(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Both labels over 30 bins of event_time shared by the two labels."""
    return event_time_rates(_valid(spark, data_dir), k)


def event_time_rates(df: DataFrame, k: int = 30) -> DataFrame:
    series = {label: (F.col("event_time"), F.col(label)) for label in preset.LABELS}
    return binning.binned_rates(df, series, k, group_name="label_column", shared_range=True)


def scoring_rate_by_field_cell(spark: SparkSession, data_dir: str, cell: float = 10.0) -> DataFrame:
    df = _valid(spark, data_dir)
    g = df.groupBy(binning.fixed_width_bin(F.col("ball_pos_x"), cell).alias("cell_x"),
                   binning.fixed_width_bin(F.col("ball_pos_y"), cell).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(F.col(preset.TARGET) == 1).alias("positives"))
    return g.where(F.col("cell_x").isNotNull() & F.col("cell_y").isNotNull()).withColumn(
        "positive_rate", F.col("positives") / F.col("frames"))


def ball_position_hexbin(spark: SparkSession, data_dir: str, gridsize: int = 40) -> DataFrame:
    return profile.hexbin_counts(_valid(spark, data_dir), "ball_pos_x", "ball_pos_y", preset.TARGET, gridsize)


def density_variables() -> dict:
    return {"ball_speed": features.ball_speed(), "ball_pos_z": F.col("ball_pos_z")}


def kernel_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.kernel_density(_valid(spark, data_dir), density_variables(), preset.TARGET)


def approximate_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approximate_kernel_density(_valid(spark, data_dir), density_variables(), preset.TARGET)


def team_boost_values(df: DataFrame) -> DataFrame:
    """(frame_id, team, outcome, value): each team's average boost with its outcome name."""
    arr = F.array(*[F.struct(F.lit(team).alias("team"), features.recode_label(preset.TEAM_LABEL[team]).alias("outcome"),
                             features.team_mean(slots, "boost").alias("value"))
                    for team, slots in preset.TEAM_SLOTS.items()])
    long = df.select("frame_id", F.explode(arr).alias("s")).select("frame_id", "s.*")
    return long.where(F.col("outcome").isNotNull() & F.col("value").isNotNull())


def boost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(checkpointed(team_boost_values(_valid(spark, data_dir))), ["team", "outcome"])


def boost_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    values = checkpointed(team_boost_values(_valid(spark, data_dir)))
    stats = profile.box_stats(values, ["team", "outcome"])
    return profile.box_outliers(values, stats, ["team", "outcome"]).select("frame_id", "team", "outcome", "value")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_profile(checkpointed(_valid_features(spark, data_dir).select(INPUTS)), INPUTS)


def approximate_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    long = quantiles.unpivot_values(_valid_features(spark, data_dir), INPUTS)
    return quantiles.approximate_quantiles(long, ["feature"], "value", QUANTILE_PROBS)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_correlation(_valid_features(spark, data_dir), INPUTS, preset.TARGET)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(_valid_features(spark, data_dir), INPUTS)
