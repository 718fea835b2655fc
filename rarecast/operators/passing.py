"""The network of passes between players, and who is central to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .possession import SEGMENT, distinct_touches, slot_team


def passes(touches: DataFrame, seats: DataFrame) -> DataFrame:
    """How often each player passed to each other one: giver, taker and passes.

    A pass is two successive touches of a play segment by different slots of
    one team. ``seats`` names the player_key of each match_id and slot. Passes
    from or to a slot without a player, or between two slots of one player,
    are left out. Passes are added up per match before they meet the seats.
    """
    order = Window.partitionBy(*SEGMENT).orderBy("touched_at", "touch_id")
    played = distinct_touches(touches).select("match_id", F.lag("slot").over(order).alias("from_slot"), F.col("slot").alias("to_slot"))
    between = (F.col("from_slot") != F.col("to_slot")) & (slot_team(F.col("from_slot")) == slot_team(F.col("to_slot")))
    per_match = played.where(between).groupBy("match_id", "from_slot", "to_slot").agg(F.count(F.lit(1)).alias("passes"))
    for end, role in (("from_slot", "giver"), ("to_slot", "taker")):
        per_match = per_match.join(seats.select("match_id", F.col("slot").alias(end), F.col("player_key").alias(role)), ["match_id", end])
    return per_match.where("giver != taker").groupBy("giver", "taker").agg(F.sum("passes").alias("passes"))


def centrality(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-8, most_rounds: int = 1000) -> DataFrame:
    """player_key, passes_made, passes_received and centrality of every player in the network.

    Centrality is where the ball is found if, again and again, it is passed on
    as its holder usually does with a chance of ``follow``, and otherwise, or if
    the holder never passes, goes to any player. It adds up to 1. Rounds end
    when no player's value changes by more than ``tolerance`` of itself.
    """
    made = links.groupBy(F.col("giver").alias("player_key")).agg(F.sum("passes").alias("passes_made"))
    received = links.groupBy(F.col("taker").alias("player_key")).agg(F.sum("passes").alias("passes_received"))
    players = made.join(received, "player_key", "full").fillna(0)
    shares = checkpointed(links.join(made, links.giver == made.player_key).select("giver", "taker", (F.col("passes") / F.col("passes_made")).alias("share")))
    players = checkpointed(players)
    n = players.count()
    ranked = players.withColumn("centrality", F.lit(1.0 / max(n, 1)))
    stuck = F.coalesce(F.sum(F.when(F.col("passes_made") == 0, F.col("centrality"))), F.lit(0.0)).alias("stuck")
    held = ranked.agg(stuck).first().stuck
    for _ in range(most_rounds):
        given = shares.join(ranked.select(F.col("player_key").alias("giver"), "centrality"), "giver").groupBy(
            F.col("taker").alias("player_key")).agg(F.sum(F.col("share") * F.col("centrality")).alias("given"))
        value = F.lit((1 - follow + follow * held) / max(n, 1)) + follow * F.coalesce("given", F.lit(0.0))
        ranked = checkpointed(ranked.withColumnRenamed("centrality", "last").join(given, "player_key", "left").select(
            *players.columns, value.alias("centrality"), "last"))
        now = ranked.agg(stuck, F.max(F.abs(F.col("centrality") - F.col("last")) / F.col("centrality")).alias("change")).first()
        held, ranked = now.stuck, ranked.drop("last")
        if (now.change or 0) <= tolerance:
            return ranked
    raise RuntimeError(f"centralities have not settled within {most_rounds} rounds")
