"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Rows and virtual nodes are hashed to the places of a ring. A row belongs to the
first node clockwise of its place. No shard takes more than its share: rows that
find it full go on clockwise, to the next node whose shard has room. So the
shards are balanced exactly, while a change of the table or of the number of
shards moves few rows, since most keep the node they had.

Only the number of rows at each place decides who overflows. These numbers, one
per place at most, are dealt out on the driver; the rows themselves are then
ranked within their places, all over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 16
NODES_PER_SHARD = 256
DEAL_SCHEMA = "`ring.place` int, `ring.first` bigint, `ring.end` bigint, `ring.shard` int, `ring.base` bigint"


def virtual_nodes(shards: int, per_shard: int = NODES_PER_SHARD, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Places of all virtual nodes in ring order, and the shard of each; a shard's places don't depend on the others."""
    places = np.concatenate([np.random.default_rng([seed, shard]).integers(0, 1 << PLACE_BITS, per_shard) for shard in range(shards)])
    owners = np.repeat(np.arange(shards), per_shard)
    order = np.lexsort((owners, places))
    return places[order], owners[order]


def deal_places(rows_at: dict[int, int], shards: int, slack: float = 0.0, per_shard: int = NODES_PER_SHARD) -> list[tuple[int, int, int, int, int]]:
    """Which shard takes which rows of each place: (place, first rank, end rank, shard, slot of the first).

    All places call at their first node, then those with rows left at their
    next one, and so on. A lap of the ring passes every shard, and together
    they have room for all rows, so no row is left after it.
    """
    nodes, owners = virtual_nodes(shards, per_shard)
    most = math.floor(sum(rows_at.values()) * (1 + slack))
    room = [(most + shards - 1 - shard) // shards for shard in range(shards)]
    held = [0] * shards
    waiting = [(place, int(np.searchsorted(nodes, place)), 0, n) for place, n in sorted(rows_at.items())]
    dealt = []
    while waiting:
        passed_on = []
        for place, node, first, end in waiting:
            shard = int(owners[node % len(nodes)])
            taken = min(end - first, room[shard] - held[shard])
            if taken:
                dealt.append((place, first, first + taken, shard, held[shard]))
                held[shard] += taken
            if first + taken < end:
                passed_on.append((place, node + 1, first + taken, end))
        waiting = passed_on
    return dealt


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``ring``, a struct of shard (from 0) and slot (from 0, without gaps within a shard), to every row.

    With no slack, the shards' row counts differ by one at most. With a slack
    of 0.1, a shard may hold a tenth more than its share, and fewer rows move
    when the table changes. An existing column ``ring`` is replaced.

    ``keys`` name the columns that tell rows apart. Rows that agree in all of
    them, nulls included, share a place, where their other columns order them;
    a place is ranked by one task, so name more columns if one key is very
    common. Equal rows get slots of their own. An empty table stays empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    rows = rows.drop("ring")
    position = F.xxhash64(*(F.col(f"`{key}`") for key in keys))
    place = F.shiftrightunsigned(position, 64 - PLACE_BITS).cast("int")
    counts = {r.place: r.n for r in rows.groupBy(place.alias("place")).agg(F.count("*").alias("n")).collect()}
    dealt = F.broadcast(rows.sparkSession.createDataFrame(deal_places(counts, shards, slack), DEAL_SCHEMA))

    hashable = [F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    order = Window.partitionBy(place).orderBy(position, F.xxhash64(*hashable))
    ranked = rows.select("*", place.alias("ring.at"), (F.row_number().over(order) - 1).alias("ring.rank"))
    at, rank = F.col("`ring.at`"), F.col("`ring.rank`")
    here = (at == F.col("`ring.place`")) & (rank >= F.col("`ring.first`")) & (rank < F.col("`ring.end`"))
    slot = F.col("`ring.base`") + rank - F.col("`ring.first`")
    ring = F.struct(F.col("`ring.shard`").alias("shard"), slot.alias("slot"))
    return ranked.join(dealt, here).select(*(F.col(f"`{name}`") for name in rows.columns), ring.alias("ring"))
