"""Near duplicates, repeated passages and exact search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from rarecast.llm import exact_search, simhash, suffix_dedup
from rarecast.llm.components import connected_components


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (52, 51), (60, 60), (None, 1)]
    found = dict(connected_components(spark.createDataFrame(links, "a int, b int")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50, 52: 50}


def test_local_groups_match_all_pairs():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for b, c in rng.integers(0, 63, (6, 2))] + [base]))
    groups = simhash.local_groups(prints, radius=2, tile=7)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    label = np.arange(len(prints))
    for _ in range(len(prints)):
        label = np.where(near, label, len(prints)).min(axis=1)
    assert all((groups[i] == groups[j]) == (label[i] == label[j]) for i in range(len(prints)) for j in range(len(prints)))


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(1, None), (2, ""), (3, long), (4, long.upper()), (5, "one two"), (5, "one two"), (None, long)]
    df = spark.createDataFrame([(*row, "x") for row in rows], "doc_id int, text string, component_id string")
    found = simhash.near_duplicates(simhash.add_fingerprint(df)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (5, 5)]
    assert simhash.near_duplicates(simhash.add_fingerprint(df.limit(0))).count() == 0


def repeats_by_brute_force(texts: list[bytes]) -> list[bytes]:
    seen, kept = set(), []
    for text in texts:
        gone = set()
        for at in range(len(text) - suffix_dedup.LENGTH + 1):
            string = text[at : at + suffix_dedup.LENGTH]
            gone.update(range(at, at + len(string)) if string in seen else ())
            seen.add(string)
        kept.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return kept


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, periodic = prose(60), "ab" * 150
    texts = [prose(80), prose(20) + shared, shared + prose(10), periodic, periodic[1:260], None, "", shared[:99], prose(30) + shared[5:] + prose(9), "z" * 101]
    rows = [(i, text, b"x") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, kept binary").repartition(3)
    found = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(df).collect()}
    assert found == dict(enumerate(repeats_by_brute_force([(t or "").encode() for t in texts])))
    assert suffix_dedup.remove_repeats(df.limit(0)).count() == 0


def test_stretches_around_a_common_passage_are_not_sorted_together(spark, monkeypatch):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n)).encode()
    common = prose(150)
    texts = [prose(120) + common + prose(1) + b"x" * (i % 3) + prose(120) for i in range(60)]
    rows = [(b"%03d" % 0, text, i, 0) for i, text in sorted(enumerate(texts), key=lambda pair: pair[1])]
    batch = pa.record_batch(dict(zip(["anchor", "text", "doc_id", "start"], zip(*rows, strict=True), strict=True)))
    sizes, sort = [0], suffix_dedup.repeats
    monkeypatch.setattr(suffix_dedup, "repeats", lambda texts, *places: sizes.append(sum(map(len, texts))) or sort(texts, *places))
    found = pa.Table.from_batches(suffix_dedup._compare(iter([batch]), together=2000)).sort_by([(c, "ascending") for c in ("digest", "doc_id", "start")])
    assert max(sizes) <= 4000
    expected = repeats_by_brute_force(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text binary")
    for spans in (pa.Table.from_batches(suffix_dedup._later(iter(found.to_batches()))).to_pylist(), [r.asDict() for r in suffix_dedup.repeated_spans(df, together=2000).collect()]):
        assert [suffix_dedup._cut(text, [s for s in spans if s["doc_id"] == i])["kept"] for i, text in enumerate(texts)] == expected


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 20):
        data = rng.integers(97, 97 + letters, 700).astype(np.uint8)
        text, order = data.tobytes(), suffix_dedup.sort_suffixes(data)
        assert sorted(order) == list(range(len(data)))
        assert all(text[a : a + 100] <= text[b : b + 100] for a, b in zip(order, order[1:], strict=False))


def test_search_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (120, 5))
    vectors[40:90] = vectors[40]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (None, [1]), (500, None), (501, [1, None])], "id int, vector array<int>")
    found = exact_search.top_k(df.where("id % 7 = 0"), df, 4, block_rows=31, block_queries=5).collect()
    expected = []
    for q in range(0, 120, 7):
        others = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(120) if i != q)[:4]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(others, 1)]
    assert sorted(map(tuple, found)) == expected
    assert exact_search.top_k(df.limit(0), df).count() == 0
