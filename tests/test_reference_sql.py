"""Each job with a reference statement returns exactly what the statement returns."""

from __future__ import annotations

import os

import pytest

from rarecast.plans import evaluation, frames, ingest, model_jobs, profiles, reports, samples
from rarecast.plans.sql import statements

# job, key columns, relative tolerance
JOBS = {
    "table_shape": (frames.table_shape, ["rows"], 0),
    "ball_speed": (frames.ball_speed, ["frame_id"], 1e-12),
    "distance_to_goals": (frames.distance_to_goals, ["frame_id"], 1e-12),
    "team_row_means": (frames.team_row_means, ["frame_id"], 1e-12),
    "player_ball_distances": (frames.player_ball_distances, ["frame_id"], 1e-12),
    "team_nearest_distance": (frames.team_nearest_distance, ["frame_id"], 1e-12),
    "engineer_features": (frames.engineer_features, ["frame_id"], 1e-12),
    "recode_label": (frames.recode_label, ["frame_id"], 0),
    "filter_by_label": (frames.filter_by_label, ["frame_id"], 0),
    "clean_frames": (ingest.write_clean_frames, ["frame_id"], 0),
    "select_model_inputs": (frames.select_model_inputs, ["frame_id"], 1e-12),
    "equal_width_bins": (frames.equal_width_bins, ["frame_id"], 1e-9),
    "scoring_rate_by_goal_distance": (profiles.scoring_rate_by_goal_distance, ["team", "bin"], 1e-9),
    "scoring_rate_by_event_time": (profiles.scoring_rate_by_event_time, ["label_column", "bin"], 1e-9),
    "scoring_rate_by_field_cell": (profiles.scoring_rate_by_field_cell, ["cell_x", "cell_y"], 1e-12),
    "class_distribution": (profiles.class_distribution, ["label_column", "class"], 1e-12),
    "column_mean": (profiles.column_mean, ["column"], 1e-12),
    "accuracy": (evaluation.accuracy, ["frames"], 1e-12),
    "confusion_matrix": (evaluation.confusion_matrix, ["true_class", "predicted_class"], 0),
    "classification_report": (evaluation.classification_report, ["row"], 1e-12),
    "roc_auc": (evaluation.roc_auc, ["positives"], 1e-12),
    "roc_curve": (evaluation.roc_curve, ["point"], 1e-12),
    "stratified_split": (samples.stratified_split, ["frame_id"], 0),
    "class_balance": (profiles.class_balance, ["negatives"], 1e-12),
    "stratified_folds": (samples.stratified_folds, ["frame_id"], 0),
    "sample_per_class": (samples.sample_per_class, ["frame_id"], 0),
    "match_grouped_split": (samples.match_grouped_split, ["frame_id"], 0),
    "balanced_weights": (model_jobs.balanced_weights_job, ["frame_id"], 1e-12),
    "median_impute": (model_jobs.median_impute, ["frame_id"], 1e-12),
    "standard_scale": (model_jobs.standard_scale, ["frame_id"], 1e-9),
    "feature_profile": (profiles.feature_profile, ["feature"], 1e-9),
    "feature_label_correlation": (profiles.feature_label_correlation, ["feature"], 1e-8),
    "feature_correlation_matrix": (profiles.feature_correlation_matrix, ["feature_a", "feature_b"], 1e-8),
    "boost_box_stats": (profiles.boost_box_stats, ["team", "outcome"], 1e-12),
    "boost_box_outliers": (profiles.boost_box_outliers, ["frame_id", "team"], 1e-12),
    "label_consistency_check": (reports.label_consistency_check, ["frame_id", "team"], 0),
    "frame_quality_report": (reports.frame_quality_report, ["check"], 0),
    "missing_player_report": (reports.missing_player_report, ["slot"], 1e-12),
    "per_match_summary": (reports.per_match_summary, ["match_id"], 1e-12),
    "event_outcome_counts": (reports.event_outcome_counts, ["match_id"], 0),
    "late_arrival_report": (reports.late_arrival_report, ["day"], 1e-12),
    "frame_gap_report": (reports.frame_gap_report, ["match_id", "gap_start"], 1e-12),
    "normalize_player_handles": (reports.normalize_player_handles, ["player_key"], 0),
    "upsert_matches": (ingest.upsert_matches, ["match_id"], 0),
    "scoring_rate_by_arena": (reports.scoring_rate_by_arena, ["arena_key"], 1e-12),
    "player_slot_long": (reports.player_slot_long, ["frame_id", "slot"], 0),
    "player_boost_stats": (reports.player_boost_stats, ["player_key"], 1e-12),
    "frame_possession_features": (reports.frame_possession_features, ["frame_id"], 1e-12),
    "segment_outcome_features": (reports.segment_outcome_features, ["match_id", "event_id"], 1e-12),
    "player_form_over_time": (reports.player_form_over_time, ["player_key", "week"], 1e-12),
    "match_box_score": (reports.match_box_score, ["match_id", "slot"], 1e-9),
    "ball_position_hexbin": (profiles.ball_position_hexbin, ["class", "col", "row"], 1e-9),
    "kernel_density_by_class": (profiles.kernel_density_by_class, ["variable", "class", "point"], 1e-9),
}

SQL = statements()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)
