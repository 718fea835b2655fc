"""Shards, spelling variants and ranked search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rarecast.llm import hash_ring, ranked_search, spelling


def shards_of(df, keys, shards, slack=0.0):
    return {r[keys[0]]: r.ring.shard for r in hash_ring.assign_shards(df, keys, shards, slack).collect()}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    found = hash_ring.assign_shards(spark.range(10_007).repartition(5), ["id"], 24).collect()
    slots: dict[int, list[int]] = {}
    for row in found:
        slots.setdefault(row.ring.shard, []).append(row.ring.slot)
    assert len({row.id for row in found}) == 10_007 and len(slots) == 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {416, 417}


def test_few_rows_move(spark):
    rows = spark.range(20_000)
    before, again = shards_of(rows, ["id"], 24), shards_of(rows.repartition(7), ["id"], 24)
    assert before == again
    grown, fewer = shards_of(rows, ["id"], 25), shards_of(rows.where("id % 100 > 0"), ["id"], 24)
    assert np.mean([before[i] != grown[i] for i in before]) < 0.15
    assert np.mean([before[i] != fewer[i] for i in fewer]) < 0.05


def test_every_place_deals_all_its_rows():
    rows_at = {0: 5, 9: 100_000, 70: 1, 65_535: 777}
    for slack in (0.0, 0.25):
        dealt = hash_ring.deal_places(rows_at, 7, slack)
        for place, n in rows_at.items():
            ranks = sorted((first, end) for at, first, end, _, _ in dealt if at == place)
            assert ranks[0][0] == 0 and ranks[-1][1] == n and all(a[1] == b[0] for a, b in zip(ranks, ranks[1:], strict=False))
        held = Counter()
        for _, first, end, shard, base in dealt:
            assert base == held[shard]
            held[shard] += end - first
        assert max(held.values()) <= math.ceil(sum(rows_at.values()) * (1 + slack) / 7)


def test_shards_of_odd_rows(spark):
    rows = [(None, None, 1), (None, "", 1), (1, "x" * 100_000, 2), (1, "x" * 100_000, 2), (2, None, None)]
    df = spark.createDataFrame(rows, "id int, text string, ring int")
    found = hash_ring.assign_shards(df, ["id"], 2).collect()
    assert sorted((r.ring.shard, r.ring.slot) for r in found) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert hash_ring.assign_shards(df.limit(0), ["id"], 2).count() == 0
    with pytest.raises(ValueError):
        hash_ring.assign_shards(df, ["id"], 0)


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point makes the words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: sorted((v for v in counts if is_near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= times * counts[w] else None for w, vs in near.items()}
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return out


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(400)} | {"aaaaaaaa", "aaaaaaa", "😀a", "a"}
    counts = {word: int(10 ** rng.uniform(0, 4)) for word in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n int").repartition(6)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == variants_by_hand(counts, 5)


def test_variants_of_odd_rows(spark):
    long = "x" * 5000
    rows = [(None, 9, "a"), ("", 9, "a"), ("word", 1, None), ("word", 1, None), ("words", 10, "b"), (long, 1, None), (long + "y", 7, None)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n bigint, form string"))
    assert {(r.word, r.form, r.n, r.n_near) for r in found.collect()} == {("word", "words", 2, 1), ("words", None, 10, 1), (long, long + "y", 1, 1), (long + "y", None, 7, 1)}
    assert spelling.group_variants(found.select("word", "n").limit(0)).count() == 0


def test_letter_runs(spark):
    df = spark.createDataFrame([("Élan ÉLAN's x2yz Öäß_abc",), (None,)], "text string")
    assert [r[0] for r in df.select(spelling.letter_runs(df.text, 2)).collect()] == [["Élan", "Élan", "yz", "Öäß", "abc"], []]


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranking_by_hand(docs, items, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, tf in counts:
            m, score = 25 + 75 * tf.total() * n_docs // max(length, 1), 0
            for term in terms_of(text):
                df = sum(term in c for _, c in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf[term] // (1000 * tf[term] + 8 * m))
            scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return found


def test_ranking_matches_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 40)
    rng = random.Random(5)
    words = ["The", "thé", "of", "x1", "日本", "a", "b", "c", "d", "E", "f", "g"]
    text = lambda most: " -\n".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, most)))
    docs = [(i, text(30)) for i in range(300)] + [(300, None), (301, ""), (302, "b " * 5000), (303, "zz"), (304, "zz")]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "zz unknown"), (22, "?!")]
    docs_df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, item_id int").repartition(3)
    items_df = spark.createDataFrame(items * 2, "item_id int, text string")
    expected = ranking_by_hand(docs, items, 4)
    for block_items in (5, 1000):
        found = ranked_search.rank_documents(docs_df, items_df, 4, block_items).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert ranked_search.rank_documents(docs_df.limit(0), items_df).count() == 0
    assert ranked_search.rank_documents(docs_df, items_df.limit(0)).count() == 0


def test_masks_are_scored_until_none_can_win():
    """Whatever the block holds, the best k equal those of scoring every document."""
    rng = np.random.default_rng(1)
    for k in (1, 3, 50):
        postings = {bytes([t]): (at, rng.integers(1, 9, len(at))) for t in range(70) for at in [np.flatnonzero(rng.random(500) < rng.random())]}
        block = ranked_search.Block(rng.permutation(500), postings)
        query = {bytes([t]): int(n) for t, n in enumerate(rng.integers(1, 3, 80))}
        total = np.zeros(500, np.int64)
        for term, (at, adds) in postings.items():
            total[at] += query[term] * adds
        best = np.lexsort((block.ids, -total))[:k]
        ids, scores = ranked_search.search_block(block, query, k)
        assert ids.tolist() == block.ids[best].tolist() and scores.tolist() == total[best].tolist()
