"""Near-duplicate detection by SimHash fingerprints.

Fingerprints are compared exactly, in tiles: exclusive-or and bit counts over
two runs of fingerprints at once. Runs are sorted by population count, and a
pair of tiles whose counts differ by more than the radius is skipped, since
each differing bit changes the count by one at most.

To spread the tiles over tasks, the 64 bits are cut into two more blocks than
the radius. Two fingerprints within the radius agree on at least two of those
blocks, so each pair of blocks is one way to deal the fingerprints into groups,
and every link shows up in a group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.components import connected_components
from rarecast.llm.scratch import checkpointed

TILE = 2048
SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; no words give 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(itertools.accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :], strict=False)], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 8192 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(df: DataFrame, text: str = "text", output: str = "fingerprint", shingle_words: int = 3) -> DataFrame:
    """Add each whole text's fingerprint as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case; a null
    text has none. A column already named like the output is replaced.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t.as_py() or "", shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return df.withColumn(output, hashed(F.col(text)))


def local_groups(prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the place of one member of its linked group, the same for all members."""
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    group, rest = np.full(len(prints), -1), np.arange(len(prints))
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        group[root] = root
        while len(front):
            rows, front = front[:tile], front[tile:]
            low, high = np.searchsorted(ones[rest], [ones[rows].min() - radius, ones[rows].max() + radius + 1])
            near = [np.zeros(low, bool)]
            for at in range(low, high, tile):
                columns = rest[at : min(at + tile, high)]
                near.append((np.bitwise_count(prints[rows][:, None] ^ prints[columns]) <= radius).any(axis=0))
            near = np.concatenate([*near, np.zeros(len(rest) - high, bool)])
            group[rest[near]] = root
            front, rest = np.concatenate([front, rest[near]]), rest[~near]
    out = np.empty(len(prints), np.int64)
    out[order] = order[group]
    return out


def _links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if not parts:
            return
        way, part, prints, node = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((part, way))
        way, part, prints, node = way[order], part[order], prints[order].view(np.uint64), node[order]
        new = np.flatnonzero(np.r_[True, (way[1:] != way[:-1]) | (part[1:] != part[:-1])])
        sizes = np.diff(np.r_[new, len(way)])
        for start, size in zip(new[sizes > 1], sizes[sizes > 1], strict=True):
            nodes = node[start : start + size]
            roots = nodes[local_groups(prints[start : start + size], radius)]
            if (nodes != roots).any():
                yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    return links


def near_duplicates(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Which documents are linked by fingerprints that differ in at most ``radius`` bits, directly or over others.

    ``prints`` has doc_id and fingerprint (see :func:`add_fingerprint`); rows
    with a null in either are left out. Returns doc_id, fingerprint and
    component_id, the smallest doc_id that the document can reach, its own
    included. Equal fingerprints are linked and compared only once, so groups
    of copies cost no more than one document.
    """
    prints = checkpointed(prints.select(F.col("doc_id").cast("bigint"), "fingerprint").dropna())
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    width = -(-64 // (radius + 2))
    blocks = [F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << min(width, 64 - at)) - 1) for at in range(0, 64, width)]
    ways = [F.struct(F.lit(i).alias("way"), F.shiftleft(a, width).bitwiseOR(b).alias("part")) for i, (a, b) in enumerate(itertools.combinations(blocks, 2))]
    dealt = classes.select(F.explode(F.array(*ways)).alias("w"), "fingerprint", "node").select("w.way", "w.part", F.col("fingerprint").alias("print"), "node")
    links = dealt.repartition("way", "part").mapInArrow(_links(radius), "a bigint, b bigint")
    linked = connected_components(links)
    smallest = classes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(smallest, "fingerprint").select("doc_id", "fingerprint", "component_id")
