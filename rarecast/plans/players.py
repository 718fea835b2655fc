"""Reports on matches, players and their play that need more than one pass over the frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import daily_summaries, passing, possession, quality, ratings, roster, survival, tracks
from ..session import scratch_path
from ..sources import frames as frame_source


def seated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """match_id, slot and player_key of the roster."""
    players = roster.roster(frame_source.read_table(spark, data_dir, "match_players"))
    return players.select("match_id", "slot", roster.player_key(F.col("player_handle")).alias("player_key"))


def time_to_goal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per playlist, the share of play segments that last beyond each time at which one ended in a goal."""
    segments = survival.segment_lengths(frame_source.valid_frames(spark, data_dir))
    matches = frame_source.read_table(spark, data_dir, "matches").select("match_id", "updated_at", "playlist")
    playlists = roster.broadcast_if_small(roster.latest_versions(matches).select("match_id", "playlist"))
    curve = survival.product_limit(segments.join(playlists, "match_id", "left"), "playlist")
    return curve.withColumnRenamed("ends", "goals")


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All players on one scale, by the matches their teams won or lost with and against whom."""
    goals = quality.outcome_counts(frame_source.frames(spark, data_dir))
    ahead = F.signum(F.col("team_A_goals") - F.col("team_B_goals"))
    results = goals.select("match_id", ((ahead + 1) / 2).alias("result"))
    side = F.when(possession.slot_team(F.col("slot")) == "A", 1).otherwise(-1)
    seats = seated_players(spark, data_dir).where(possession.slot_team(F.col("slot")).isNotNull())
    return ratings.rate_players(seats.select("match_id", "player_key", side.alias("side")).join(results, "match_id"))


def touch_network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes made and received by each player, and how much of all passing runs through them."""
    touches = frame_source.read_table(spark, data_dir, "ball_touches")
    return passing.centrality(passing.passes(touches, seated_players(spark, data_dir)))


def fixed_rate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ball and each player were at every whole second of play."""
    return tracks.fixed_rate_tracks(frame_source.valid_frames(spark, data_dir))


def mergeable_match_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frames, players and ball speeds per month and in all, from daily summaries written to a folder."""
    out_dir = out_dir or scratch_path(spark, "daily-summaries")
    frames = frame_source.valid_frames(spark, data_dir)
    daily_summaries.summarise_days(frames, seated_players(spark, data_dir)).write.parquet(out_dir)
    days = spark.read.parquet(out_dir)
    periods = F.explode(F.array(F.date_format("day", "yyyy-MM"), F.lit("all")))
    return daily_summaries.answer_periods(days.select("*", periods.alias("period")))
