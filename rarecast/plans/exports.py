"""One run's result tables written to an output folder, one directory per result.

These are the tables behind every figure of the analysis: class balance,
ball position cells, densities, binned scoring rates, boost boxes, and the
model results (tree, importances, confusion matrices, ROC curves, fold
errors, comparison).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import preset
from ..operators import profile, sampling
from ..session import checkpointed, scratch_path
from ..sources import csv_lines
from ..sources import frames as frame_source
from . import ingest, model_jobs, profiles
from .samples import PER_CLASS_QUOTAS

MODEL_TABLES = ("comparison", "tree_nodes", "feature_importance", "confusion_matrices", "roc_curves", "classification_reports", "cv_folds", "cv_error_rates")


def exploratory_tables(valid: DataFrame, positions: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables behind the exploratory figures, by name, for any stored table of valid frames.

    ``positions`` are the frames whose ball positions are counted, by default all.
    """
    values = checkpointed(profiles.team_boost_values(valid))
    box = profile.box_stats(values, ["team", "outcome"])
    return {
        "class_distribution": profile.class_distribution(valid, preset.LABELS),
        "ball_position_hexbin": profile.hexbin_counts(valid if positions is None else positions, "ball_pos_x", "ball_pos_y", preset.TARGET),
        "kernel_density_by_class": profile.kernel_density(valid, profiles.density_variables(), preset.TARGET),
        "scoring_rate_by_goal_distance": profiles.goal_distance_rates(valid),
        "scoring_rate_by_event_time": profiles.event_time_rates(valid),
        "boost_box_stats": box,
        "boost_box_outliers": profile.box_outliers(values, box, ["team", "outcome"]),
        "column_mean": profile.column_mean(valid, "ball_pos_z"),
    }


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> list[tuple[str, str]]:
    """Write each table to a folder of its name; returns names and paths."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return [(name, f"{out_dir}/{name}") for name in tables]


def _listing(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "result string, path string, rows bigint").orderBy("result")


def export_results(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every result under ``out_dir``; return (result, path, rows), one row per result."""
    valid = checkpointed(frame_source.valid_frames(spark, data_dir))
    positions = sampling.sample_per_class(valid, preset.TARGET, preset.FRAME_KEY, PER_CLASS_QUOTAS, preset.SEED)
    written = write_tables(exploratory_tables(valid, positions), out_dir)
    model_jobs.compare_models(valid, f"{out_dir}/models")
    written += [(name, f"{out_dir}/models/{name}") for name in MODEL_TABLES]
    return _listing(spark, written)


def exploratory_results_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_results(spark, data_dir, scratch_path(spark, "results"))


def csv_exploratory_report(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """From a folder of raw CSV exports to the exploratory tables: (result, path, rows).

    Rejected lines and invalid frames are written under ``out_dir``, too, with reasons.
    """
    out_dir = out_dir or scratch_path(spark, "csv-report")
    valid = ingest.valid_csv_frames(csv_lines.read_lines(spark, csv_dir), f"{out_dir}/load")
    return _listing(spark, write_tables(exploratory_tables(checkpointed(valid)), out_dir))
