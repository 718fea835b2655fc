"""Ranked lexical search: the best documents for each query text, exactly, by presence masks.

Documents are read in blocks, each a small inverted index of the queries' terms.
For a query, the bitmaps of its terms give every document of a block a mask: which
of the terms it holds. Documents are grouped by their mask. What a mask can
score at most is the sum of its terms' highest contributions in the block, so
the masks are scored from the highest such sum downwards, until no other mask
can reach the k-th best document found so far.

Scores are those of BM25 (k1 = 1, b = 0.75) in whole numbers:

    weight(term)  = floor(1000 ln((2 N + 2) / (2 df + 1)))
    m(document)   = 25 + 75 n N div L
    score         = sum over the query's terms of weight * (1e9 tf div (1000 tf + 8 m))

with N documents that hold a term, L terms in all of them, n terms in the
document, tf of them equal to the term, and df documents that hold it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters, digits and everything beyond ASCII form terms; A-Z count as a-z.
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
PIECE_BYTES = 1 << 20
BLOCK_DOCUMENTS = 2048
BLOCK_ITEMS = 1024
HIT_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def split_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size unless a single term is longer."""
    data = (text or "").encode("utf-8", "replace").translate(TO_TERMS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(text: str | None) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for terms in split_terms(text):
        counts.update(terms)
    return counts


class Statistics(NamedTuple):
    """Documents with a term, terms in all of them, and the number of documents that hold each query term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))


class Block(NamedTuple):
    """The inverted index of some documents: for each term, the places of documents in ``ids`` and what the term adds to their scores."""

    ids: np.ndarray
    postings: dict[bytes, tuple[np.ndarray, np.ndarray]]


def index_block(ids: list[int], texts: list[str | None], wanted: dict[bytes, int], statistics: Statistics) -> Block:
    """Index the wanted terms of these documents."""
    found: dict[bytes, tuple[list[int], list[int]]] = {}
    lengths = np.zeros(len(ids), np.int64)
    for place, text in enumerate(texts):
        counts = count_terms(text)
        lengths[place] = counts.total()
        for term in counts.keys() & wanted.keys():
            places, times = found.setdefault(term, ([], []))
            places.append(place)
            times.append(counts[term])
    m = 25 + 75 * lengths * statistics.documents // max(statistics.terms, 1)
    postings = {}
    for term, (places, times) in found.items():
        at, tf = np.array(places), np.array(times, np.int64)
        postings[term] = at, wanted[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[at]))
    return Block(np.array(ids, np.int64), postings)


def search_block(block: Block, query: dict[bytes, int], k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores, of ``floor`` or more, of the k best documents of a block, ties to smaller ids.

    ``query`` has each term's number of occurrences in the query text.
    """
    held = [(block.postings[term], times) for term, times in query.items() if term in block.postings]
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not held:
        return ids, scores
    present = np.zeros((len(held), len(block.ids)), bool)
    added = np.zeros((len(held), len(block.ids)), np.int64)
    for row, ((at, adds), times) in enumerate(held):
        present[row, at] = True
        added[row, at] = times * adds
    masks = np.ascontiguousarray(np.packbits(present, axis=0).T)
    _, first, mask_of = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
    highest = added.max(axis=1) @ present[:, first]
    by_mask = np.argsort(-highest[mask_of], kind="stable")
    bounds = highest[mask_of][by_mask]
    start = 0
    while start < len(by_mask) and bounds[start] >= floor:
        end = int(np.searchsorted(-bounds, -bounds[min(start + 4 * k, len(bounds)) - 1], "right"))
        group = by_mask[start:end]
        ids, scores = np.concatenate([ids, block.ids[group]]), np.concatenate([scores, added[:, group].sum(axis=0)])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        if len(ids) == k:
            floor = max(floor, int(scores[-1]))
        start = end
    return ids[scores >= floor], scores[scores >= floor]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            part = batch.slice(start, BLOCK_DOCUMENTS)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def corpus_statistics(docs: DataFrame, terms: set[bytes]) -> Statistics:
    """Count the documents, their terms and the documents with each of the given terms, in one pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = length = 0
        holding: Counter[bytes] = Counter()
        for _, texts in _blocks(batches):
            for text in texts:
                counts = count_terms(text)
                documents += bool(counts)
                length += counts.total()
                holding.update(counts.keys() & terms)
        rows = [(None, documents, length), *((term, n, 0) for term, n in holding.items())]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["term", "documents", "length"])

    counted = docs.mapInArrow(count, "term binary, documents bigint, length bigint")
    totals = {r.term and bytes(r.term): r for r in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect()}
    whole = totals.pop(None, None)
    return Statistics(whole.documents if whole else 0, whole.length if whole else 0, {term: r.documents for term, r in totals.items()})


def _search_items(docs: DataFrame, items: dict[int, Counter[bytes]], k: int) -> DataFrame:
    """The k best documents that each task finds for each of these items."""
    terms = set().union(*items.values())
    statistics = corpus_statistics(docs, terms)
    weights = {term: statistics.weight(term) for term in terms}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}
        for ids, texts in _blocks(batches):
            block = index_block(ids, texts, weights, statistics)
            for item, query in items.items():
                old_ids, old_scores = best[item]
                new_ids, new_scores = search_block(block, query, k, int(old_scores[-1]) if len(old_scores) == k else 1)
                if len(new_ids):
                    both_ids, both_scores = np.concatenate([old_ids, new_ids]), np.concatenate([old_scores, new_scores])
                    top = np.lexsort((both_ids, -both_scores))[:k]
                    best[item] = both_ids[top], both_scores[top]
        for item, (ids, scores) in best.items():
            yield pa.record_batch([np.full(len(ids), item, np.int64), ids, scores], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, HIT_SCHEMA)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Equal scores rank by ascending doc_id. A null text has no terms.
    Rows without an id take no part; each row of a repeated doc_id is a
    document of its own, and the texts of a repeated item_id are one query, equal
    ones counting once. Items that match nothing have no rows.

    The items are taken in blocks of about ``block_items``; every block reads
    all documents twice, for their statistics and for the search. Only terms
    of one block's items are held by a task, and only k results per item and
    task are shuffled.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    n_blocks = items.count() // block_items + 1
    hits = docs.sparkSession.createDataFrame([], HIT_SCHEMA)
    for block in range(n_blocks):
        queries: dict[int, Counter[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toLocalIterator():
            queries.setdefault(row.item_id, Counter()).update(count_terms(row.text))
        if any(queries.values()):
            hits = hits.union(_search_items(docs, queries, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
