"""Player ratings from the results of team matches.

Each player has a strength. A team is as strong as its players together, and
the difference of both teams' strengths sets the chance to win. Ratings are the
strengths that explain the results best, drawn towards 0 by a penalty that
keeps players with few matches near the middle.

The best ratings are found in rounds of conjugate gradients. Players may be far
more than fit into one process, so ratings stay a table: every round carries
them over the seats to the matches, and the surprise of each result back to the
players. Only a few sums reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

#: Multiples of a cautious step at which the slope is looked up.
STEPS = (0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 10.0)


def _chance(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _zero_crossing(at: list[float], slopes: list[float]) -> float:
    """Where rising slopes cross 0, between two of the places looked at; the last place if they don't."""
    over = next((i for i, slope in enumerate(slopes) if slope > 0), None)
    if not over:
        return at[-1]
    return float(np.interp(0, slopes[over - 1:over + 1], at[over - 1:over + 1]))


def _with_gradient(players: DataFrame, seats: DataFrame, matches: DataFrame) -> DataFrame:
    surprise = matches.select("match_id", (_chance(F.col("margin")) - F.col("result")).alias("surprise"))
    pull = seats.join(surprise, "match_id").groupBy("player_key").agg(F.sum(F.col("side") * F.col("surprise")).alias("pull"))
    return players.join(pull, "player_key").withColumn("gradient", F.col("rating") + F.col("pull")).drop("pull")


def rate_players(seats: DataFrame, tolerance: float = 1e-4, most_rounds: int = 1000) -> DataFrame:
    """player_key, matches and rating, each rating within ``tolerance`` of the best one.

    ``seats`` has one row per player and seat: match_id, player_key, side (1
    for one team, -1 for the other) and result (1 if the first team won, 0 if
    it lost, 0.5 for a draw), the same on all rows of a match. The ratings r
    minimise the log-loss of 1 / (1 + exp(-(sum of side * r))) over the
    matches plus half the sum of r squared. Because of that penalty, no rating
    is further from the best one than the length of the gradient.
    """
    seats = checkpointed(seats.groupBy("match_id", "player_key").agg(F.sum("side").alias("side"), F.max("result").alias("result")))
    matches = seats.groupBy("match_id").agg(F.max("result").alias("result"), F.lit(0.0).alias("margin"))
    scale = 1 + F.sum(F.col("side") * F.col("side")) / 4
    players = seats.groupBy("player_key").agg(F.count(F.lit(1)).alias("matches"), scale.alias("scale")).withColumns(
        {"rating": F.lit(0.0), "direction": F.lit(0.0), "last": F.lit(0.0)})
    players = checkpointed(_with_gradient(players, seats, matches))
    before = math.inf
    gradient, last, direction, rating = (F.col(c) for c in ("gradient", "last", "direction", "rating"))
    downhill = -gradient / F.col("scale")
    for _ in range(most_rounds):
        products = {"length": gradient * gradient, "now": -gradient * downhill, "mixed": -last * downhill,
                    "rating_new": rating * downhill, "rating_old": rating * direction, "gradient_old": gradient * direction,
                    "new_new": downhill * downhill, "new_old": downhill * direction, "old_old": direction * direction}
        s = players.agg(*[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in products.items()]).first()
        if math.sqrt(s.length) <= tolerance:
            return players.select("player_key", "matches", "rating")
        kept = max(0.0, (s.now - s.mixed) / before)
        if s.gradient_old * kept >= s.now:  # not downhill: begin anew
            kept = 0.0
        before = s.now
        players = players.withColumn("direction", downhill + kept * direction)

        change = seats.join(players.select("player_key", "direction"), "player_key").groupBy("match_id").agg(
            F.sum(F.col("side") * direction).alias("change"))
        matches = checkpointed(matches.select("match_id", "result", "margin").join(change, "match_id"))
        # The slope along the direction rises; a curvature of 1/4 per match is the most there can be.
        along, square = s.rating_new + kept * s.rating_old, s.new_new + 2 * kept * s.new_old + kept * kept * s.old_old
        curvature = matches.agg(F.sum(F.col("change") * F.col("change"))).first()[0] / 4 + square
        at = [step * (s.now - kept * s.gradient_old) / curvature for step in STEPS]
        slope = lambda step: F.sum((_chance(F.col("margin") + step * F.col("change")) - F.col("result")) * F.col("change"))
        slopes = matches.agg(*[slope(step) for step in at]).first()
        step = _zero_crossing(at, [s_ + along + a * square for s_, a in zip(slopes, at, strict=True)])

        matches = matches.withColumn("margin", F.col("margin") + step * F.col("change"))
        moved = players.select("player_key", "matches", "scale", (rating + step * direction).alias("rating"), "direction", gradient.alias("last"))
        players = checkpointed(_with_gradient(moved, seats, matches))
    raise RuntimeError(f"ratings have not settled within {most_rounds} rounds")
