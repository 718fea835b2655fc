"""Monitoring and per-match reports over the raw feed and the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import preset
from ..operators import box_score, possession, quality, roster
from ..sources import frames as frame_source


def frame_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven rows, one per data-quality check, counting frames (copies once)."""
    return quality.quality_counts(frame_source.read_table(spark, data_dir, "game_frames"))


def label_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_inconsistencies(frame_source.frames(spark, data_dir))


def missing_player_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_players(frame_source.frames(spark, data_dir))


def per_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_summary(frame_source.frames(spark, data_dir))


def event_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.outcome_counts(frame_source.frames(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(frame_source.frames(spark, data_dir))


def frame_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.recording_gaps(frame_source.frames(spark, data_dir))


def player_slot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows per frame, one per slot, with the seated player's handle as stored."""
    long = roster.slots_long(frame_source.frames(spark, data_dir))
    players = frame_source.read_table(spark, data_dir, "match_players")
    return roster.with_handles(long, players).select(
        "frame_id", "match_id", "slot", "team", "pos_x", "pos_y", "pos_z", "vel_x", "vel_y", "vel_z", "boost",
        "player_handle")


def normalize_player_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.handle_groups(frame_source.read_table(spark, data_dir, "match_players"))


def player_boost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.boost_by_player(frame_source.frames(spark, data_dir),
                                  frame_source.read_table(spark, data_dir, "match_players"))


def scoring_rate_by_arena(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team A scoring rate per normalised arena, from each match's latest metadata."""
    return roster.rate_by_arena(frame_source.valid_frames(spark, data_dir), frame_source.read_table(spark, data_dir, "matches"),
                                preset.TARGET)


def player_form_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and week: frames played, boost and the team's scoring rate, over the valid frames."""
    return roster.weekly_player_form(frame_source.valid_frames(spark, data_dir),
                                     frame_source.read_table(spark, data_dir, "match_players"))


def frame_possession_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid frame, who holds the ball and each team's recent touches: model inputs that are known during play."""
    return possession.with_possession(frame_source.valid_frames(spark, data_dir),
                                      frame_source.read_table(spark, data_dir, "ball_touches"))


def segment_outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play segment of valid frames, its length, the scoring team and how much that team attacked."""
    return possession.segment_outcomes(frame_source.valid_frames(spark, data_dir),
                                       frame_source.read_table(spark, data_dir, "ball_touches"))


def match_box_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each player of every match did: goals, assists, touches, boost and distance to the ball."""
    score = box_score.box_score(frame_source.valid_frames(spark, data_dir), frame_source.read_table(spark, data_dir, "ball_touches"))
    return roster.with_handles(score, frame_source.read_table(spark, data_dir, "match_players")).select(
        "match_id", "slot", "team", "player_handle", "goals", "assists", "touches", "mean_boost", "mean_ball_distance")
