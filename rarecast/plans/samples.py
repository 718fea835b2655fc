"""Sampling and splitting jobs over the valid frames of the scoring label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import sampling
from ..sources import frames as frame_source

PER_CLASS_QUOTAS = {0: 10_000, 1: 5_000}


def stratified_sample(spark: SparkSession, data_dir: str, n: int = preset.SAMPLE_SIZE,
                      seed: int = preset.SEED) -> DataFrame:
    """Exactly ``n`` valid frames with the label's class ratio; fails when there are fewer frames."""
    df = frame_source.frame_view(frame_source.valid_frames(spark, data_dir))
    return sampling.stratified_sample(df, preset.TARGET, preset.FRAME_KEY, n, seed)


def stratified_share_sample(spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = preset.SEED) -> DataFrame:
    """A tenth of the valid frames, rounded down, with the label's class ratio."""
    df = frame_source.frame_view(frame_source.valid_frames(spark, data_dir))
    counts = sampling.class_counts(df, preset.TARGET)
    return sampling.stratified_sample(df, preset.TARGET, preset.FRAME_KEY, int(share * sum(counts.values())), seed, counts=counts)


def sample_per_class(spark: SparkSession, data_dir: str, quotas=None, seed: int = preset.SEED) -> DataFrame:
    """Up to 10,000 non-scoring and 5,000 scoring frames, as for the position heatmap."""
    df = frame_source.frame_view(frame_source.valid_frames(spark, data_dir))
    return sampling.sample_per_class(df, preset.TARGET, preset.FRAME_KEY, quotas or PER_CLASS_QUOTAS, seed)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_source.valid_frames(spark, data_dir).select(
        preset.FRAME_KEY, F.col(preset.TARGET).cast("int").alias("label"))


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = preset.TEST_SHARE,
                     seed: int = preset.SEED) -> DataFrame:
    return sampling.stratified_split(_labelled(spark, data_dir), "label", preset.FRAME_KEY, test_share, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = preset.CV_FOLDS, seed: int = preset.SEED) -> DataFrame:
    return sampling.stratified_folds(_labelled(spark, data_dir), "label", preset.FRAME_KEY, k, seed)


def match_grouped_split(spark: SparkSession, data_dir: str, test_share: float = preset.TEST_SHARE,
                        seed: int = preset.SEED) -> DataFrame:
    """Whole matches to train or test, so no match's frames fall on both sides."""
    df = frame_source.valid_frames(spark, data_dir).select(preset.FRAME_KEY, "match_id")
    return sampling.grouped_split(df, "match_id", test_share, seed).select(preset.FRAME_KEY, "match_id", "split")
