"""Language identification and language-model scores on held-out rows."""

from __future__ import annotations

import random

import numpy as np

from rarecast.llm import language_id, masked_lm

SAMPLES = {  # made-up sentences of frequent words
    "en": "the of and to in that is was for with this from they have not",
    "de": "der die und das ist nicht mit für auf ein sich von werden über",
    "fr": "le la les des est pas avec pour une dans être sont où déjà",
    "es": "el los las que no con para una por está según también más año",
    "xx": "zz qq xyx qyq zqz",
}


def sentences(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(seed * 1000 + i, " ".join(rng.choices(SAMPLES[lang].split(), k=12)), lang) for i in range(n) for lang in SAMPLES]


def test_languages_of_held_out_texts(spark):
    rows = [(i, text, lang) for i, (_, text, lang) in enumerate(sentences(1, 40))]
    train = spark.createDataFrame([*rows, (900, None, "en"), (901, "no label", None), (902, "123", "fr")], "doc_id int, text string, lang string")
    model = language_id.fit_languages(train, sample_rows=150)
    test = spark.createDataFrame([*sentences(2, 20), (1, None, "und"), (2, "", "und"), (3, "12 !", "und")], "doc_id int, text string, lang string")
    found = language_id.add_language(test, model).collect()
    assert sum(r.language.lang == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.language.score <= 1 for r in found) and all(r.language.lang == "und" for r in found if r.lang == "und")
    untrained = language_id.fit_languages(train.limit(0))
    assert untrained.predict("any text") == ("und", 0.0)


def packed(*tokens: int) -> bytearray:
    return bytearray(np.array(tokens, "<u4").tobytes())


def test_model_prefers_text_in_order(spark):
    rng = random.Random(5)
    story = lambda: [t for a, b in zip(*(rng.choices([1, 2, 3, 4], k=30) for _ in range(2)), strict=True) for t in (a, 10, b, 11, 12)]
    rows = [(i, packed(*story()), "x") for i in range(300)] + [(900, None, "x"), (901, packed(), "x")]
    docs = spark.createDataFrame(rows, "doc_id int, token_ids binary, lm string")
    network = masked_lm.fit_network(docs, 20, rounds=3, masked=2)
    texts = [story() for _ in range(20)]
    shuffled = [rng.sample(t, len(t)) for t in texts]
    assert all(a > b for a, b in zip(network.scores([np.array(t) for t in texts]), network.scores([np.array(t) for t in shuffled]), strict=True))
    scored = {r.doc_id: r.lm for r in masked_lm.add_score(docs, network).collect()}
    assert tuple(scored[900]) == tuple(scored[901]) == (0, 0.0) and scored[0].n_tokens == 150
    assert masked_lm.add_score(docs.limit(0), network).count() == 0


def chance_by_hand(network: masked_lm.WindowNetwork, text: list[int], at: int) -> np.ndarray:
    """Probabilities of all tokens at one place, node by node."""
    padded = [network.edge] * 2 + text + [network.edge] * 2
    hidden = sum(network.embed[padded[at + 2 + offset]] * network.place[i] for i, offset in enumerate((-2, -1, 1, 2)))
    chances = np.ones(network.edge)
    for token in range(network.edge):
        for step in range(network.tree.starts[token], network.tree.starts[token + 1]):
            node = network.tree.nodes[step]
            chances[token] /= 1 + np.exp(-network.tree.sides[step] * (network.turn[node] @ hidden + network.tree.odds[node]))
    return chances


def test_scores_add_up_chances_of_all_tokens(spark):
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 30, n).tolist() for n in (0, 1, 2, 40, 7)]
    docs = spark.createDataFrame([(packed(*t),) for t in texts * 20], "token_ids binary")
    network = masked_lm.fit_network(docs, 33)
    assert np.abs(network.turn).max() > 0
    for text, score in zip(texts, network.scores([np.array(t, np.int64) for t in texts]), strict=True):
        chances = [chance_by_hand(network, text, at) for at in range(len(text))]
        assert all(abs(c.sum() - 1) < 1e-5 for c in chances)
        assert abs(sum(np.log(c[t]) for c, t in zip(chances, text, strict=True)) - score) < 1e-3


def test_few_documents_tell_common_from_unseen_tokens(spark):
    docs = spark.createDataFrame([(packed(*[1, 2, 3] * 5),)] * 4, "token_ids binary")
    network = masked_lm.fit_network(docs, 1000)
    common, unseen = network.scores([np.array([1, 2, 3]), np.array([7, 8, 9])])
    assert common > unseen + 5
    untrained = masked_lm.fit_network(docs.limit(0), 1000).scores([np.array([1]), np.array([999])])
    assert np.allclose(untrained, np.log(1 / 1000), atol=0.1)


def test_long_texts_score_like_their_parts(monkeypatch):
    rng = np.random.default_rng(2)
    network = masked_lm.WindowNetwork.of_counts(np.arange(50))
    text = rng.integers(0, 50, 10_000)
    whole = network.scores([text])[0]
    monkeypatch.setattr(masked_lm, "PART", 7)
    assert abs(network.scores([text[:3], text])[1] - whole) < 1e-2
