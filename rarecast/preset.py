"""Names and constants of the car-soccer telemetry tables.

Everything game-specific lives here so that the operators stay generic: they
take column names and constants as parameters, with these as defaults.
"""

from __future__ import annotations

# Goal points in field units: goal A's line is y = +102.5, goal B's y = -102.5.
GOAL_A = (0.0, 102.5, 0.0)
GOAL_B = (0.0, -102.5, 0.0)

# Player slots of each team; slot k owns the p{k}_ columns.
TEAM_SLOTS = {"A": (0, 1, 2), "B": (3, 4, 5)}
TEAM_CODES = {"A": 0, "B": 1}
SLOTS = (0, 1, 2, 3, 4, 5)
PLAYER_FIELDS = ("pos_x", "pos_y", "pos_z", "vel_x", "vel_y", "vel_z", "boost")

BALL_POS = ("ball_pos_x", "ball_pos_y", "ball_pos_z")
BALL_VEL = ("ball_vel_x", "ball_vel_y", "ball_vel_z")

LABEL_A = "team_A_scoring_within_10sec"
LABEL_B = "team_B_scoring_within_10sec"
LABELS = (LABEL_A, LABEL_B)
TEAM_LABEL = {"A": LABEL_A, "B": LABEL_B}
TARGET = LABEL_A

# Display names of the label classes.
CLASS_NAMES = {0: "No Score", 1: "Score"}

# A label is 1 when the team scores at the end of the segment and the frame
# lies at most this many seconds before the segment ended.
SCORING_WINDOW_SECONDS = 10.0

# Valid boost range; 255 is a recorder sentinel.
BOOST_RANGE = (0.0, 100.0)

# The nine derived features, in model order.
DERIVED_FEATURES = (
    "ball_speed",
    "dist_to_goal_A",
    "dist_to_goal_B",
    "team_A_avg_boost",
    "team_B_avg_boost",
    "team_A_avg_y",
    "team_B_avg_y",
    "team_A_min_dist",
    "team_B_min_dist",
)

PLAYER_BOOSTS = tuple(f"p{k}_boost" for k in SLOTS)
BOOST_TIMERS = tuple(f"boost{k}_timer" for k in SLOTS)

# The 28 model inputs, in order: ball position and velocity, derived
# features, event_time, player boosts, boost pad timers.
MODEL_INPUTS = BALL_POS + BALL_VEL + DERIVED_FEATURES + ("event_time",) + PLAYER_BOOSTS + BOOST_TIMERS

# Columns of a frame as most frame-level results report it.
FRAME_COLUMNS = (
    "frame_id",
    "match_id",
    "event_id",
    "event_time",
    "frame_ts",
    "arrived_at",
    "ball_pos_z",
) + PLAYER_BOOSTS + ("player_scoring_next", "team_scoring_next", LABEL_A, LABEL_B)

FRAME_KEY = "frame_id"

# The 61 fields of a recorder CSV export, in header order.
CSV_FIELDS = (
    ("game_num", "event_id", "event_time")
    + BALL_POS
    + BALL_VEL
    + tuple(f"p{k}_{f}" for k in SLOTS for f in PLAYER_FIELDS)
    + BOOST_TIMERS
    + ("player_scoring_next", "team_scoring_next", LABEL_A, LABEL_B)
)

# Model settings of the end-to-end run.
SAMPLE_SIZE = 150_000
SEED = 42
TEST_SHARE = 0.2
CV_FOLDS = 5
TREE_MAX_DEPTH = 8
TREE_MIN_SPLIT = 50
TREE_MIN_LEAF = 20
LOGISTIC_C = 0.1
LOGISTIC_MAX_ITER = 1000
