"""Reading telemetry frames: NaN as NULL, repeated deliveries collapsed, validation.

The raw table arrives with re-delivered copies of whole rows, NaN written for
missing values by some recorders, sentinel values and glitched labels. The
functions here turn it into the clean frame table that every analysis starts
from, and set the rejected frames aside with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from .. import preset
from ..session import checkpointed


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, keeping column order."""
    doubles = set(double_columns(df))
    return df.select(
        *[
            F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in doubles else F.col(c)
            for c in df.columns
        ]
    )


def any_nan(df: DataFrame) -> Column:
    """True when any floating-point column of the row holds NaN."""
    flags = [F.isnan(F.col(c)) for c in double_columns(df)]
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(f, F.lit(False))
    return out


def distinct_frames(df: DataFrame, key: str = preset.FRAME_KEY) -> DataFrame:
    """One row per frame. Rows sharing the key are copies, so any one will do.

    This is a hash aggregation on the key with map-side combining; the key is
    near-unique, so there is no skew.
    """
    return df.dropDuplicates([key])


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw frames, one row per frame_id, NaN read as NULL."""
    return distinct_frames(nan_to_null(read_table(spark, data_dir, "game_frames")))


def rejection_reason(
    boost_columns=preset.PLAYER_BOOSTS,
    labels=preset.LABELS,
    boost_range=preset.BOOST_RANGE,
) -> Column:
    """The first validation rule a frame breaks, or NULL for a valid frame.

    Rules in order: ``event_time`` (<= 0), ``ball_z`` (ball_pos_z >= 0),
    ``boost`` (each player boost NULL or inside the range) and ``label``
    (both labels 0 or 1). A NULL value breaks a rule that compares it.
    """
    lo, hi = boost_range
    time_ok = F.coalesce(F.col("event_time") <= 0, F.lit(False))
    ball_ok = F.coalesce(F.col("ball_pos_z") >= 0, F.lit(False))
    boost_ok = F.lit(True)
    for c in boost_columns:
        boost_ok = boost_ok & (F.col(c).isNull() | F.col(c).between(lo, hi))
    label_ok = F.lit(True)
    for c in labels:
        label_ok = label_ok & F.coalesce(F.col(c).isin(0, 1), F.lit(False))
    return (
        F.when(~time_ok, F.lit("event_time"))
        .when(~ball_ok, F.lit("ball_z"))
        .when(~boost_ok, F.lit("boost"))
        .when(~label_ok, F.lit("label"))
    )


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct, NaN-free frames into (valid, quarantine with ``reason``)."""
    tagged = df.withColumn("reason", rejection_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def valid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of the valid frames: one per frame_id, NaN as NULL, labels 0 or 1.

    Copies are equal rows, so validating before collapsing them gives the
    same frames and keeps invalid rows out of the de-duplication shuffle.
    """
    raw = nan_to_null(read_table(spark, data_dir, "game_frames"))
    return distinct_frames(raw.where(rejection_reason().isNull()))


def frame_view(df: DataFrame) -> DataFrame:
    """The columns that frame-level results report."""
    return df.select(*preset.FRAME_COLUMNS)


def write_clean_frames(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the clean frame table and the quarantine table under ``out_dir``.

    Both keep every game_frames column; the quarantine adds ``reason``.
    Returns the two paths.
    """
    valid, quarantine = split_valid(checkpointed(frames(spark, data_dir)))
    paths = {"frames": f"{out_dir}/frames", "quarantine": f"{out_dir}/quarantine"}
    valid.write.mode(mode).parquet(paths["frames"])
    quarantine.write.mode(mode).parquet(paths["quarantine"])
    return paths
