"""Frame-level features: the nine derived columns and the model projection.

Every function here is a projection: no shuffle, one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions import geometry as G


def ball_speed(vel=preset.BALL_VEL) -> Column:
    return G.vector_norm(vel)


def goal_distance(goal, pos=preset.BALL_POS) -> Column:
    return G.distance_to_point(pos, goal)


def player_position(slot: int) -> list[str]:
    return [f"p{slot}_pos_x", f"p{slot}_pos_y", f"p{slot}_pos_z"]


def player_ball_distance(slot: int, pos=preset.BALL_POS) -> Column:
    return G.pairwise_distance(pos, player_position(slot))


def team_min_distance(slots, pos=preset.BALL_POS) -> Column:
    return G.nearest_distance(pos, [player_position(k) for k in slots])


def team_mean(slots, field: str) -> Column:
    return G.row_mean([f"p{k}_{field}" for k in slots])


def derived_feature_columns() -> dict[str, Column]:
    """The nine derived features keyed by name, in model order."""
    a, b = preset.TEAM_SLOTS["A"], preset.TEAM_SLOTS["B"]
    return {
        "ball_speed": ball_speed(),
        "dist_to_goal_A": goal_distance(preset.GOAL_A),
        "dist_to_goal_B": goal_distance(preset.GOAL_B),
        "team_A_avg_boost": team_mean(a, "boost"),
        "team_B_avg_boost": team_mean(b, "boost"),
        "team_A_avg_y": team_mean(a, "pos_y"),
        "team_B_avg_y": team_mean(b, "pos_y"),
        "team_A_min_dist": team_min_distance(a),
        "team_B_min_dist": team_min_distance(b),
    }


def engineer_features(df: DataFrame) -> DataFrame:
    """Add the nine derived features to every frame (one projection)."""
    return df.withColumns(derived_feature_columns())


def model_inputs(df: DataFrame, label: str = preset.TARGET, key: str = preset.FRAME_KEY,
                 inputs=preset.MODEL_INPUTS, keep=()) -> DataFrame:
    """Project frames to key, columns to keep, the ordered model inputs and ``label``.

    Derived features are computed when absent; helper columns are dropped.
    """
    derived = {k: v for k, v in derived_feature_columns().items() if k not in df.columns and k in inputs}
    if derived:
        df = df.withColumns(derived)
    return df.select(key, *keep, *[F.col(c).cast("double").alias(c) for c in inputs],
                     F.col(label).cast("int").alias("label"))


def filter_by_label(df: DataFrame, label: str = preset.TARGET, value: int = 1) -> DataFrame:
    """Frames whose label equals ``value``; NULL labels never match."""
    return df.where(F.col(label) == F.lit(value))


def recode_label(label: str, names=None) -> Column:
    """Map label codes to class names; any other value, NULL included, gives NULL."""
    names = names or preset.CLASS_NAMES
    expr = None
    for code, name in names.items():
        expr = (F.when(F.col(label) == code, F.lit(name)) if expr is None
                else expr.when(F.col(label) == code, F.lit(name)))
    return expr
