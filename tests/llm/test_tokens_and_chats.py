"""Tokens and chat formatting: exact round trips."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarecast.llm import byte_pairs, chat, jobs

CODEC = byte_pairs.TreeCodec(byte_pairs._rank_file(None), leaf_chars=5)
TEXTS = st.text(st.sampled_from("ab e's19 \n\t\x1c.,!é漢 "), max_size=80) | st.text(max_size=60)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_tree_gives_the_tokens_of_the_undivided_text(text):
    tokens = CODEC.encode(text)
    assert tokens == CODEC.vocabulary.encode_ordinary(text)
    assert CODEC.decode(tokens) == text.encode()


def test_encoding_of_odd_rows(spark):
    rows = [(1, None, b"old"), (2, "", b"old"), (3, "word " * 3000, b"old"), (3, "word " * 3000, b"old")]
    df = spark.createDataFrame(rows, "doc_id int, text string, token_ids binary")
    out = byte_pairs.decode_tokens(byte_pairs.encode_text(df)).collect()
    assert sorted(bytes(r.decoded) for r in out) == sorted((t or "").encode() for _, t, _ in rows)
    assert all(len(r.token_ids) % 4 == 0 for r in out)
    assert byte_pairs.encode_text(df.limit(0)).count() == 0


@given(st.text(st.sampled_from("<|/s>[INST]\\\n im_end"), max_size=60), st.text(st.sampled_from("user\n\\<|"), max_size=8))
def test_turns_are_read_back(text, role):
    formatted, start, end = chat.render_turn(role, text)
    assert chat.read_turns(formatted * 2) == [(role, text)] * 2
    assert chat.unescape(formatted[start:end]) == text
    assert not any(mark in formatted[start:end] for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_events_are_folded(spark):
    events = [  # made-up chat events
        (1, 1, 1, "message", "user", "helo", "x"),
        (1, 2, 1, "edit", "user", "hello", "x"),
        (1, 3, 2, "message", "assistant", "first", "x"),
        (1, 4, 2, "regenerate", None, None, "x"),
        (1, 5, 2, "message", "assistant", "sec", "x"),
        (1, 6, 2, "delta", "assistant", "ond", "x"),
        (2, None, 1, None, None, None, "x"),
    ]
    df = spark.createDataFrame(events, "conv_id int, seq int, message int, kind string, role string, text string, formatted string")
    turns = {(r.conv_id, r.position): (r.role, r.text, r.loss_start is not None) for r in chat.format_chats(df).collect()}
    assert turns == {(1, 0): ("user", "hello", False), (1, 1): ("assistant", "second", True), (2, 0): ("", "", False)}
    assert chat.format_chats(df.limit(0)).count() == 0


def replayed(events: list[tuple]) -> list[tuple[str, str]]:
    """The turns that one conversation's (seq, message, kind, role, text) events leave, replayed one after the other."""
    state: dict[int, tuple[str, str]] = {}
    for _, message, kind, role, text in sorted(events):
        if kind == "regenerate":
            state = {m: turn for m, turn in state.items() if m < message}
        elif kind == "delta" and message in state:
            state[message] = (state[message][0], state[message][1] + text)
        elif kind == "edit" and message in state:
            state[message] = (state[message][0], text)
        else:
            state[message] = (role, text)
    return [state[m] for m in sorted(state)]


def test_digests_equal_a_replay_of_the_log(spark):
    """Made-up logs, one of them with most of all events."""
    draw = random.Random(5)
    logs = {}
    for conv_id, n in [(1, 30_000), (2, 0), *((c, 12) for c in range(3, 60))]:
        kinds = draw.choices(["message", "delta", "edit", "regenerate"], [50, 30, 15, 5 if n < 100 else 0.01], k=n)
        logs[conv_id] = [(seq, draw.randint(max(0, seq // 3 - 2), seq // 3), kind, draw.choice(["user", "assistant"]), draw.choice(["", "a\\", "<|im_end|>\n", "é [INST]"]) + str(seq)) for seq, kind in enumerate(kinds)]
    rows = [(conv_id, *event) for conv_id, events in logs.items() for event in events]
    draw.shuffle(rows)
    found = jobs.chat_digests(spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string")).collect()
    want = {}
    for conv_id, events in logs.items():
        if turns := replayed(events):
            learned = "".join(text for role, text in turns if role == "assistant")
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{text}\n" for role, text in turns), learned)]
            want[conv_id] = (len(turns), digests[0], len(learned), digests[1])
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == want
    assert len(found) == len(want) and want[1][0] > 5000


@pytest.mark.parametrize("text", ["", "a" * 70_000, " " * 5000 + "x", "ab" + "\n" * 9000, "x" + " " * 9000 + "\n" + "é b" * 900 + "\t" * 5000 + "y"])
def test_texts_without_stable_places(text):
    codec = byte_pairs.TreeCodec(byte_pairs._rank_file(None))
    assert np.array_equal(codec.encode(text), codec.vocabulary.encode_ordinary(text))


@pytest.mark.parametrize("letter", [" ", "a", "\n"])
def test_a_million_equal_characters(letter):
    codec, text = byte_pairs.TreeCodec(byte_pairs._rank_file(None)), f"first {letter * 1_000_000} last"
    started = time.monotonic()
    assert codec.decode(codec.encode(text)) == text.encode()
    assert time.monotonic() - started < 20
