"""Exact top-k search by inner product over integer vectors.

Each task takes one block of rows and one block of queries. It turns the rows
into postings, one list of (row, weight) for each component, and answers a
query term by term: each of the query's non-zero components adds its weighted
postings into a dense array of scores. The best k are then picked by partition
selection, and the blocks' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
BLOCK_QUERIES = 2048
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def _postings(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each component: the rows where it is not zero, and its values there."""
    lengths = np.asarray(vectors.value_lengths())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms, weights = np.arange(len(rows)) - starts, np.asarray(vectors.flatten())
    return [(rows[at], weights[at]) for term in range(lengths.max(initial=0)) for at in [np.flatnonzero((terms == term) & (weights != 0))]]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows for each query within one block."""
    ids = rows["id"].to_numpy()
    postings = _postings(rows["vector"].combine_chunks())
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, vector in zip(queries["id"].to_pylist(), queries["vector"].to_pylist(), strict=True):
        scores = np.zeros(len(ids), np.int64)
        for weight, (at, weights) in zip(vector, postings, strict=False):
            if weight:
                scores[at] += weight * weights
        others = np.flatnonzero(ids != query_id)
        top = others[best(scores[others], ids[others], k)]
        found.append((np.full(len(top), query_id, np.int64), ids[top], scores[top]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Each query's k rows with the highest inner products, ranked from 1, ties to smaller ids.

    Both tables have ``id`` and ``vector``, an array of integers; a shorter
    vector counts as ending in zeros. A row is never an answer to a query with
    its own id. Rows with a null id or vector, or a null in the vector, take no
    part. The result has query_id, rank, vec_id and score. A query without any
    other row has no result rows.

    Every row meets every query, so the work grows with both counts. It is cut
    into blocks of bounded size, whose number grows instead.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    queries, rows = (df.where(whole).select(F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")) for df in (queries, rows))
    n_row_blocks = rows.count() // block_rows + 1
    n_query_blocks = queries.count() // block_queries + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    queries = queries.withColumn("query_block", block(n_query_blocks)).withColumn("row_block", every(n_row_blocks))
    rows = rows.withColumn("row_block", block(n_row_blocks)).withColumn("query_block", every(n_query_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return search_block(left, right, k)

    keys = ["query_block", "row_block"]
    hits = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, HIT_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
