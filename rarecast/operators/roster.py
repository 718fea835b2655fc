"""Players and match metadata: wide-to-long slots, handle keys, latest match versions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .. import preset

# A dimension table is broadcast only when it has at most this many rows.
MAX_BROADCAST_ROWS = 2_000_000


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def player_key(handle: Column) -> Column:
    """Handle without surrounding white space (tabs included), in Unicode NFC, lower-cased.

    Trimming and lower-casing run in the JVM; only the NFC step is an
    Arrow-batched Python helper, since Spark has no Unicode normaliser.
    """
    trimmed = F.regexp_replace(handle, r"(?U)^\s+|\s+$", "")
    return F.lower(_nfc(trimmed))


def roster(players: DataFrame) -> DataFrame:
    """One row per (match_id, slot); repeated rows are equal."""
    return players.dropDuplicates(["match_id", "slot"])


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension table when its row count is within the bound.

    Beyond it the join stays a shuffle, and adaptive execution splits hot
    keys of the large side (skew join).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def slots_long(frames: DataFrame, fields=("pos_x", "pos_y", "pos_z", "vel_x", "vel_y", "vel_z", "boost"),
               keep=()) -> DataFrame:
    """One row per frame and slot with that slot's player columns (and any ``keep`` columns)."""
    team_of = {k: t for t, slots in preset.TEAM_SLOTS.items() for k in slots}
    arr = F.array(*[F.struct(F.lit(k).alias("slot"), F.lit(team_of[k]).alias("team"),
                             *[F.col(f"p{k}_{f}").alias(f) for f in fields]) for k in preset.SLOTS])
    return frames.select("frame_id", "match_id", *keep, F.explode(arr).alias("s")).select(
        "frame_id", "match_id", *keep, "s.*")


def with_handles(long: DataFrame, players: DataFrame, how: str = "left") -> DataFrame:
    seated = broadcast_if_small(roster(players).select("match_id", "slot", "player_handle"))
    return long.join(seated, on=["match_id", "slot"], how=how)


def handle_groups(players: DataFrame) -> DataFrame:
    """Per player_key: distinct spellings, matches and (match, slot) pairs."""
    p = players.withColumn("player_key", player_key(F.col("player_handle")))
    return p.groupBy("player_key").agg(
        F.count_distinct("player_handle").alias("spellings"), F.count_distinct("match_id").alias("matches"),
        F.count_distinct("match_id", "slot").alias("slots"))


def _seated_totals(frames: DataFrame, players: DataFrame, sums: dict[str, dict[str, Column]], by=()) -> DataFrame:
    """Totals of each match and slot (and ``by``) with the seated player's key.

    ``sums`` names, per team, further values to add up. Frames are added up
    before they meet the roster, so the join takes six rows per match, not per frame.
    """
    totals = [F.count(F.lit(1)).alias("frames")]
    for slot in preset.SLOTS:
        totals += [F.count(f"p{slot}_boost").alias(f"present_{slot}"), F.sum(f"p{slot}_boost").alias(f"boost_{slot}")]
    totals += [F.sum(value).alias(f"{name}_{team}") for team, values in sums.items() for name, value in values.items()]
    per_match = frames.groupBy("match_id", *by).agg(*totals)
    slots = [F.struct(F.lit(slot).alias("slot"), F.col(f"present_{slot}").alias("present"), F.col(f"boost_{slot}").alias("boost"),
                      *[F.col(f"{name}_{team}").alias(name) for name in sums.get(team, ())])
             for team, of_team in preset.TEAM_SLOTS.items() for slot in of_team]
    long = per_match.select("match_id", *by, "frames", F.explode(F.array(*slots)).alias("s")).select("match_id", *by, "frames", "s.*")
    keyed = roster(players).select("match_id", "slot", player_key(F.col("player_handle")).alias("player_key"))
    return long.join(broadcast_if_small(keyed), on=["match_id", "slot"], how="inner")


def boost_by_player(frames: DataFrame, players: DataFrame) -> DataFrame:
    """Per player across matches: frame-slot pairs, present frames, mean boost, matches."""
    return _seated_totals(frames, players, {}).groupBy("player_key").agg(
        F.sum("frames").alias("frames"), F.sum("present").alias("present_frames"),
        F.try_divide(F.sum("boost"), F.sum("present")).alias("mean_boost"), F.count_distinct("match_id").alias("matches"))


def latest_versions(matches: DataFrame, key: str = "match_id", version: str = "updated_at") -> DataFrame:
    """The row with the greatest ``version`` per ``key`` (rows equal in both are copies).

    A hash aggregate with ``max_by`` over a struct of the row: map-side
    combined, so a match re-sent many times costs no skew.
    """
    cols = [c for c in matches.columns]
    best = matches.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
    return best.select("_r.*")


def arena_key(arena: Column) -> Column:
    """Arena name trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(arena, r"(?U)\s+", " ")))


def rate_by_arena(frames: DataFrame, matches: DataFrame, label: str) -> DataFrame:
    """Per normalised arena name of the latest match metadata: matches, frames and the label's mean.

    Frames are added up per match first, so the join takes one row per match.
    """
    arenas = latest_versions(matches.select("match_id", "updated_at", "arena")).select("match_id", arena_key(F.col("arena")).alias("arena_key"))
    per_match = frames.groupBy("match_id").agg(F.count(F.lit(1)).alias("frames"), F.sum(label).alias("positives"))
    return per_match.join(arenas, "match_id").groupBy("arena_key").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("frames").alias("frames"), (F.sum("positives") / F.sum("frames")).alias("positive_rate"))


def weekly_player_form(frames: DataFrame, players: DataFrame) -> DataFrame:
    """Per player key and calendar week (Monday start) of frame_ts: frames played,
    present frames, mean boost, and the scoring rate of the player's team label.

    ``frames`` are valid ones, whose labels are 0 or 1.
    """
    weekly = frames.withColumn("week", F.to_date(F.date_trunc("week", F.col("frame_ts"))))
    goals = {team: {"scoring": F.col(label)} for team, label in preset.TEAM_LABEL.items()}
    return _seated_totals(weekly, players, goals, by=["week"]).groupBy("player_key", "week").agg(
        F.sum("frames").alias("frames"), F.sum("present").alias("present_frames"),
        F.try_divide(F.sum("boost"), F.sum("present")).alias("mean_boost"),
        (F.sum("scoring") / F.sum("frames")).alias("team_scoring_rate"))
