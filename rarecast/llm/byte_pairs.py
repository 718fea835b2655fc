"""Byte-level BPE encoding and decoding of whole texts.

A text is encoded as a tree: each half on its own, then the two token lists are
joined. Only tokens near the cut can differ from those of the undivided text,
so a join re-encodes a window around it. The window grows outwards to the next
place where a non-space is followed by white space. No match of the split
pattern spans such a place, whatever surrounds it, so every token outside the
window is final. Where there is no such place, the window is the whole text, and
its halves need not be encoded. Very long runs of white space are encoded apart:
all but the last of their characters are always one match, which the pattern
would find by trying every length.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts are cut before bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
STABLE = r"\P{White_Space}(?=\p{White_Space})"
STABLE_AFTER = regex.compile(STABLE)
STABLE_BEFORE = regex.compile("(?r)" + STABLE)
LONG_SPACE = regex.compile(r"\p{White_Space}{4096,}")


class TreeCodec:
    """Encodes and decodes texts with the merge ranks of one vocabulary."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.leaf_chars = leaf_chars
        self.vocabulary = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.one_match = tiktoken.Encoding("one match", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = [0] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.n_bytes[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self._encode_window(text[start:end])
        cut = (start + end) // 2
        before, after = STABLE_BEFORE.search(text, start, cut + 1), STABLE_AFTER.search(text, cut, end)
        if not before and not after:
            return self._encode_window(text[start:end])
        left, right = self._encode(text, start, cut), self._encode(text, cut, end)
        window_start = before.end() if before else start
        if window_start == cut:
            return left + right
        window_end = after.end() if after else end
        kept = len(left) - self._n_tokens(reversed(left), text[window_start:cut])
        skipped = self._n_tokens(right, text[cut:window_end])
        return left[:kept] + self._encode_window(text[window_start:window_end]) + right[skipped:]

    def _encode_window(self, text: str) -> list[int]:
        tokens, done = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) > LEAF_CHARS else ():
            end = run.end() - (run.end() < len(text))
            tokens += self.vocabulary.encode_ordinary(text[done : run.start()]) + self.one_match.encode_ordinary(text[run.start() : end])
            done = end
        return tokens + self.vocabulary.encode_ordinary(text[done:])

    def _n_tokens(self, tokens, text: str) -> int:
        """How many of the first tokens make up the text."""
        rest, n = len(text.encode()), 0
        for token in tokens:
            if rest <= 0:
                break
            rest -= self.n_bytes[token]
            n += 1
        return n

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= LEAF_TOKENS:
            return self.vocabulary.decode_bytes(tokens)
        cut = len(tokens) // 2
        return self.decode(tokens[:cut]) + self.decode(tokens[cut:])


@functools.lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> TreeCodec:
    return TreeCodec(rank_file)


def _rank_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return ranks.read()


def vocabulary_size(ranks: str | None = None) -> int:
    """One more than the highest token id of a rank file."""
    return 1 + max(int(line.split()[1]) for line in _rank_file(ranks).splitlines())


def encode_text(df: DataFrame, text: str = "text", output: str = "token_ids", ranks: str | None = None) -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of the vocabulary's rank file; by default the
    50,000-token one in the folder TOKENIZER_DIR. The file is read once, here,
    and sent along with the tasks. A null text counts as empty and gives no
    tokens. A column already named like the output is replaced.
    """
    rank_file = _rank_file(ranks)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        return pa.array((np.array(codec.encode(t.as_py() or ""), "<u4").tobytes() for t in texts), pa.binary())

    return df.withColumn(output, encode(F.col(text)))


def decode_tokens(df: DataFrame, tokens: str = "token_ids", output: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Add the bytes that each row's packed token ids stand for; null ids give no bytes.

    Bytes rather than a string, since any run of tokens may be decoded, also one that ends inside a character.
    """
    rank_file = _rank_file(ranks)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        return pa.array((codec.decode(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed), pa.binary())

    return df.withColumn(output, decode(F.col(tokens)))
