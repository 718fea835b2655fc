"""Data-quality checks and per-match reports over the raw telemetry feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..sources import frames as frame_source

CHECKS = ("duplicate_copies", "nan_missing", "event_time_positive", "ball_z_sentinel", "boost_out_of_range",
          "label_null", "label_mismatch")


def expected_label(team: str, window: float = preset.SCORING_WINDOW_SECONDS) -> Column:
    """1 when the team scores at the end of the segment and the frame is within the window, else 0."""
    code = preset.TEAM_CODES[team]
    hit = (F.col("team_scoring_next") == code) & (F.col("event_time") >= -window)
    return F.coalesce(hit, F.lit(False)).cast("int")


def check_flags(raw: DataFrame) -> DataFrame:
    """frame_id and one boolean per check (except duplicate_copies) for each raw row."""
    flagged = raw.withColumn("_nan", frame_source.any_nan(raw))
    clean = frame_source.nan_to_null(flagged)
    lo, hi = preset.BOOST_RANGE
    boost_bad = F.lit(False)
    for c in preset.PLAYER_BOOSTS:
        boost_bad = boost_bad | F.coalesce(~F.col(c).between(lo, hi), F.lit(False))
    label_null = F.lit(False)
    mismatch = F.lit(False)
    for team, label in preset.TEAM_LABEL.items():
        label_null = label_null | F.col(label).isNull()
        mismatch = mismatch | F.coalesce(F.col(label) != expected_label(team), F.lit(False))
    return clean.select(
        preset.FRAME_KEY,
        F.col("_nan").alias("nan_missing"),
        F.coalesce(F.col("event_time") > 0, F.lit(False)).alias("event_time_positive"),
        F.coalesce(F.col("ball_pos_z") < 0, F.lit(False)).alias("ball_z_sentinel"),
        boost_bad.alias("boost_out_of_range"),
        label_null.alias("label_null"),
        mismatch.alias("label_mismatch"))


def quality_counts(raw: DataFrame) -> DataFrame:
    """Seven rows (check, frames). Copies are equal rows, so each frame counts once.

    One aggregate by frame_id (map-side combined), then one global sum.
    """
    flags = check_flags(raw)
    names = CHECKS[1:]
    per_frame = flags.groupBy(preset.FRAME_KEY).agg(F.count(F.lit(1)).alias("_copies"),
                                                    *[F.max(F.col(c).cast("int")).alias(c) for c in names])
    totals = per_frame.agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_frames"),
                           *[F.sum(c).alias(c) for c in names])
    arr = F.array(F.struct(F.lit("duplicate_copies").alias("check"),
                           (F.col("_rows") - F.col("_frames")).cast("long").alias("frames")),
                  *[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("frames"))
                    for c in names])
    return totals.select(F.explode(arr).alias("s")).select("s.check", F.col("s.frames").cast("long").alias("frames"))


def label_inconsistencies(frames: DataFrame) -> DataFrame:
    """Frame and team rows whose stored label is NULL or differs from the segment outcome."""
    arr = F.array(*[F.struct(F.lit(team).alias("team"), F.col(label).alias("stored_label"),
                             expected_label(team).alias("expected_label"))
                    for team, label in preset.TEAM_LABEL.items()])
    long = frames.select(preset.FRAME_KEY, F.explode(arr).alias("s")).select(preset.FRAME_KEY, "s.*")
    return long.where(F.col("stored_label").isNull() | (F.col("stored_label") != F.col("expected_label")))


def slot_missing(slot: int) -> Column:
    cols = [F.col(f"p{slot}_{f}").isNull() for f in preset.PLAYER_FIELDS]
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def missing_players(frames: DataFrame) -> DataFrame:
    """Per slot: frames, frames with the slot wholly missing, and frames with its team absent."""
    team_absent = {}
    for team, slots in preset.TEAM_SLOTS.items():
        e = slot_missing(slots[0])
        for k in slots[1:]:
            e = e & slot_missing(k)
        team_absent[team] = e
    aggs = [F.count(F.lit(1)).alias("_n")]
    for k in preset.SLOTS:
        aggs.append(F.count_if(slot_missing(k)).alias(f"m{k}"))
    for team in preset.TEAM_SLOTS:
        aggs.append(F.count_if(team_absent[team]).alias(f"a{team}"))
    wide = frames.agg(*aggs)
    team_of = {k: t for t, slots in preset.TEAM_SLOTS.items() for k in slots}
    arr = F.array(*[F.struct(F.lit(k).alias("slot"), F.lit(team_of[k]).alias("team"), F.col("_n").alias("frames"),
                             F.col(f"m{k}").alias("missing_frames"),
                             F.col(f"a{team_of[k]}").alias("team_absent_frames")) for k in preset.SLOTS])
    return wide.select(F.explode(arr).alias("s")).select(
        "s.slot", "s.team", "s.frames", "s.missing_frames",
        F.try_divide("s.missing_frames", "s.frames").alias("missing_share"), "s.team_absent_frames")


def match_summary(frames: DataFrame) -> DataFrame:
    """Per match: frames, segments, time span, positives per team and mean ball speed."""
    from .features import ball_speed
    g = frames.withColumn("_speed", ball_speed()).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count_distinct("event_id").alias("segments"),
        F.min("frame_ts").alias("first_ts"), F.max("frame_ts").alias("last_ts"),
        F.count_if(F.col(preset.LABEL_A) == 1).alias("team_A_positives"),
        F.count_if(F.col(preset.LABEL_B) == 1).alias("team_B_positives"),
        F.avg("_speed").alias("mean_ball_speed"))
    span = seconds_between(F.col("first_ts"), F.col("last_ts"))
    return g.select("match_id", "frames", "segments", "first_ts", "last_ts", span.alias("span_seconds"),
                    "team_A_positives", "team_B_positives", "mean_ball_speed")


def outcome_counts(frames: DataFrame) -> DataFrame:
    """Goals per team per match from how segments end; two partial-then-final aggregates."""
    seg = frames.groupBy("match_id", "event_id").agg(
        F.max(F.coalesce(F.col("team_scoring_next") == 0, F.lit(False)).cast("int")).alias("_a"),
        F.max(F.coalesce(F.col("team_scoring_next") == 1, F.lit(False)).cast("int")).alias("_b"),
        F.count("team_scoring_next").alias("_known"))
    return seg.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("_a").cast("long").alias("team_A_goals"),
        F.sum("_b").cast("long").alias("team_B_goals"), F.count_if(F.col("_known") == 0).alias("no_goal_segments"))


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, whatever the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, from exact microsecond counts of the zone-less values."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def late_arrivals(frames: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    lag = seconds_between(F.col("frame_ts"), F.col("arrived_at"))
    return (frames.withColumn("_lag", lag).groupBy(F.to_date("frame_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("frames"), F.count_if(F.col("_lag") > late_seconds).alias("late_frames"),
                 F.max("_lag").alias("max_lag_seconds"))
            .select("day", "frames", "late_frames", (F.col("late_frames") / F.col("frames")).alias("late_share"),
                    "max_lag_seconds"))


def recording_gaps(frames: DataFrame, gap_seconds: float = 5.0, bucket_seconds: int = 300) -> DataFrame:
    """Consecutive distinct frame_ts of a match more than ``gap_seconds`` apart.

    A match can hold a large share of all frames, so the ordered scan is not
    one window per match: timestamps are cut into ``bucket_seconds`` buckets,
    the window runs per (match, bucket), and each bucket's first timestamp
    takes its predecessor from the last one of the previous non-empty bucket
    (a small table with one row per match and bucket).
    """
    ts = frames.select("match_id", "frame_ts").distinct()
    ts = ts.withColumn("_s", _micros(F.col("frame_ts")))
    ts = ts.withColumn("_b", F.floor(F.col("_s") / (bucket_seconds * 1_000_000)))
    w = Window.partitionBy("match_id", "_b").orderBy("_s")
    ts = ts.withColumn("_prev", F.lag("frame_ts").over(w))
    ends = ts.groupBy("match_id", "_b").agg(F.max_by("frame_ts", "_s").alias("_last"))
    ends = ends.withColumn("_before", F.lag("_last").over(Window.partitionBy("match_id").orderBy("_b")))
    ts = ts.join(ends.select("match_id", "_b", "_before"), on=["match_id", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    gap = seconds_between(prev, F.col("frame_ts"))
    return (ts.withColumn("_gap", gap).where(F.col("_gap") > gap_seconds)
            .select("match_id", prev.alias("gap_start"), F.col("frame_ts").alias("gap_end"),
                    F.col("_gap").alias("gap_seconds")))
