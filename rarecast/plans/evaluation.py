"""Metric jobs on a fixed stand-in score, so the metrics can be checked without a fit.

The stand-in score is the ball's y position; the stand-in prediction is 1
when the ball is past y = 60, close to goal A.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import metrics
from ..sources import frames as frame_source

STAND_IN_THRESHOLD = 60.0


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """frame_id, label, score and prediction for every valid frame."""
    return frame_source.valid_frames(spark, data_dir).select(
        preset.FRAME_KEY, F.col(preset.TARGET).cast("int").alias("label"), F.col("ball_pos_y").alias("score"),
        (F.col("ball_pos_y") > STAND_IN_THRESHOLD).cast("int").alias("prediction"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(stand_in_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(stand_in_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(stand_in_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(stand_in_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(stand_in_predictions(spark, data_dir))


def approximate_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approximate_roc_auc(stand_in_predictions(spark, data_dir)).select("positives", "negatives", "auc")
