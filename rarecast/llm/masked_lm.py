"""Document scores from a masked language model (pseudo-likelihood) over token ids.

The model predicts each token from the tokens on both of its sides. A document's
score is the sum of the log-probabilities of all its tokens, so text that reads
like the rest of the corpus scores high and shuffled or foreign text low.

The vocabulary is that of the tokenizer, so the model has one size for any
corpus. Its tokens are the leaves of a binary tree in which frequent tokens
stand near the root (a Huffman tree of their counts). A token's probability is
the product of the chances to turn its way at each node, given the tokens
around it, so the probabilities of all tokens add up to one. Untrained, each
node splits its chances as the corpus counts do, with one more of each token.

Training goes over all documents: every task trains a copy on its part, and the
copies are averaged after each round. A round masks every eighth place, other
ones each time, and learns to predict these from all places around them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2
OFFSETS = [*range(-WINDOW, 0), *range(1, WINDOW + 1)]
WIDTH = 16
PART = 4096  # places scored together
STEP = 1024  # places learned from together
MASKED = 8  # one place in so many is learned from in a round
JOINED = 1 << 20  # tokens of texts that are put together
PIECE = 1 << 16  # weights per row on their way to the average
COPY_COLUMNS = ["piece", "seen", "weights"]
COPY_SCHEMA = "piece bigint, seen bigint, weights binary"


@dataclass
class TokenTree:
    """For each token the nodes on its way from the root and the side it takes there, and each node's log-odds by the counts."""

    starts: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    odds: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> TokenTree:
        """``counts`` has the corpus count of every token, two or more, with 0 for those never seen."""
        n = len(counts)
        heap = [(int(count) + 1, token) for token, count in enumerate(counts)]
        heapq.heapify(heap)
        parent, side, odds = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int8), np.zeros(n - 1, np.float32)
        for node in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], side[[left, right]], odds[node - n] = node, (1, -1), np.log(a / b)
            heapq.heappush(heap, (a + b, node))
        ways, at, owner = [], np.arange(n), np.arange(n)  # one entry for each step of each token
        while len(inside := np.flatnonzero(at < 2 * n - 2)):  # one step up for all tokens below the root
            at, owner = at[inside], owner[inside]
            ways.append((owner, parent[at] - n, side[at]))
            at = parent[at]
        owner, nodes, sides = (np.concatenate(c) for c in zip(*ways, strict=True))
        order = np.argsort(owner, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
        return cls(starts, nodes[order].astype(np.int32), sides[order].astype(np.float32), odds)

    def ways(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nodes and sides of all steps to these tokens, one token after another, and the number of steps to each."""
        first = self.starts[tokens]
        lengths = self.starts[tokens + 1] - first
        ends = np.cumsum(lengths)
        step = np.arange(ends[-1]) + np.repeat(first - ends + lengths, lengths)
        return self.nodes.take(step), self.sides.take(step), lengths


def _add_rows(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, change: np.ndarray, rate: float) -> None:
    """Take an AdaGrad step in the given rows, whose changes are added up first."""
    order = np.argsort(rows, kind="stable")
    rows = rows.take(order)
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    rows, change = rows[first], np.add.reduceat(change.take(order, axis=0), first, axis=0)
    squares[rows] += change**2
    weights[rows] += rate * change / np.sqrt(squares[rows])


@dataclass
class WindowNetwork:
    """A token tree, and weights that tell the chances at its nodes from the tokens around a place."""

    tree: TokenTree
    embed: np.ndarray  # one row per token, and one for the edge of a text
    place: np.ndarray  # how much each neighbour's place counts
    turn: np.ndarray  # one row per node

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> WindowNetwork:
        rng = np.random.default_rng(0)
        embed = rng.normal(0, 0.3, (len(counts) + 1, WIDTH)).astype(np.float32)
        place = rng.normal(0, 1, (len(OFFSETS), WIDTH)).astype(np.float32)
        return cls(TokenTree.of_counts(counts), embed, place, np.zeros((len(counts) - 1, WIDTH), np.float32))

    @property
    def edge(self) -> int:
        return len(self.embed) - 1

    def joined(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens with edges around each, and where each text starts."""
        starts = WINDOW + np.cumsum([0, *(len(t) + WINDOW for t in texts)])
        tokens = np.full(starts[-1], self.edge, np.int64)
        for start, text in zip(starts, texts, strict=False):
            tokens[start : start + len(text)] = text
        return tokens, starts[:-1]

    def log_chances(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the tokens at these places, given those around."""
        hidden = sum(self.embed.take(tokens[at + offset], axis=0) * self.place[i] for i, offset in enumerate(OFFSETS))
        nodes, sides, lengths = self.tree.ways(tokens[at])
        against = -sides * (np.einsum("ij,ij->i", self.turn.take(nodes, axis=0), np.repeat(hidden, lengths, axis=0)) + self.tree.odds.take(nodes))
        return -np.add.reduceat(np.log(1 + np.exp(np.minimum(against, 80))), np.cumsum(lengths) - lengths)

    def scores(self, texts: list[np.ndarray]) -> list[float]:
        """The sum of the log-probabilities of each text's tokens."""
        tokens, starts = self.joined(texts)
        at = np.flatnonzero(tokens != self.edge)
        so_far = np.zeros(len(at) + 1)
        for i in range(0, len(at), PART):
            so_far[i + 1 : i + PART + 1] = self.log_chances(tokens, at[i : i + PART])
        so_far = np.cumsum(so_far)
        ends = np.cumsum([0, *map(len, texts)])
        return (so_far[ends[1:]] - so_far[ends[:-1]]).tolist()

    def train(self, batches: Iterator[list[np.ndarray]], shift: int = 0, masked: int = MASKED, rate: float = 0.1) -> int:
        """Learn from one in ``masked`` places of all texts; returns how many places that were."""
        seen, squares = 0, [np.full_like(w, 1e-4) for w in (self.embed, self.place, self.turn)]
        for texts in batches:
            tokens, _ = self.joined(texts)
            places = np.flatnonzero(tokens != self.edge)[shift % masked :: masked]
            for i in range(0, len(places), STEP):
                at = places[i : i + STEP]
                around = [self.embed.take(tokens[at + offset], axis=0) for offset in OFFSETS]
                hidden = sum(a * p for a, p in zip(around, self.place, strict=True))
                nodes, sides, lengths = self.tree.ways(tokens[at])
                turn, from_here = self.turn.take(nodes, axis=0), np.repeat(hidden, lengths, axis=0)
                logit = sides * (np.einsum("ij,ij->i", turn, from_here) + self.tree.odds.take(nodes))
                missing = (sides / (1 + np.exp(np.clip(logit, -80, 80))))[:, None]
                back = np.add.reduceat(missing * turn, np.cumsum(lengths) - lengths, axis=0)
                slopes = np.stack([(back * a).sum(axis=0) for a in around])
                neighbours = np.concatenate([tokens[at + offset] for offset in OFFSETS])
                _add_rows(self.turn, squares[2], nodes, missing * from_here, rate)
                _add_rows(self.embed, squares[0], neighbours, np.concatenate([back * p for p in self.place]), rate)
                _add_rows(self.place, squares[1], np.arange(len(OFFSETS)), slopes, rate)
                seen += len(at)
        return seen

    def flat(self) -> np.ndarray:
        return np.concatenate([self.embed.ravel(), self.place.ravel(), self.turn.ravel()])

    def with_flat(self, flat: np.ndarray) -> WindowNetwork:
        shapes = [w.shape for w in (self.embed, self.place, self.turn)]
        parts = np.split(flat.astype(np.float32), np.cumsum([self.embed.size, self.place.size]))
        embed, place, turn = (part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        return replace(self, embed=embed, place=place, turn=turn)


def _texts(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """Token ids of a batch's texts, a bounded number of tokens at a time unless one text has more."""
    texts, size = [], 0
    for packed in column:
        texts.append(np.frombuffer(packed.as_py() or b"", "<u4"))
        size += len(texts[-1])
        if size >= JOINED:
            yield texts
            texts, size = [], 0
    yield texts


def count_tokens(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each token id occurs in all texts; ``encoded`` has their packed ids as its only column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py() or b"", "<u4"), minlength=vocabulary)
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], ["token", "n"])

    found = encoded.mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary, np.int64)
    counts[found["token"].to_numpy()] = found["n"].to_numpy()
    return counts


def _average(copies: DataFrame) -> np.ndarray | None:
    """The mean of all copies' weights, by the places they have seen; added up piece by piece as they stream in."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = sums.setdefault(row["piece"], [0, 0])
                total[0] += row["seen"]
                total[1] = total[1] + np.frombuffer(row["weights"], np.float32) * np.float64(row["seen"])
        for piece, (seen, total) in sums.items():
            yield pa.record_batch([[piece], [seen], [(total / seen).astype(np.float32).tobytes()]], COPY_COLUMNS)

    pieces = sorted(copies.repartition("piece").mapInArrow(add_up, COPY_SCHEMA).collect(), key=lambda r: r.piece)
    return np.concatenate([np.frombuffer(r.weights, np.float32) for r in pieces]) if pieces else None


def fit_network(encoded: DataFrame, vocabulary: int, tokens: str = "token_ids", rounds: int = 1, masked: int = MASKED) -> WindowNetwork:
    """Count the tokens of all texts and train on all of them.

    ``tokens`` holds packed token ids below ``vocabulary``; null ones are
    passed over. The texts are read once for the counts and once per round, so
    pass a stored table. What comes back to the driver, and goes to the tasks,
    is the counts and one set of weights, whose size depends on the vocabulary
    alone. With no texts, all tokens are about equally likely.
    """
    encoded = encoded.select(tokens)
    network = WindowNetwork.of_counts(count_tokens(encoded, vocabulary))
    for shift in range(rounds):

        def trained(batches: Iterator[pa.RecordBatch], start: WindowNetwork = network, shift: int = shift) -> Iterator[pa.RecordBatch]:
            copy = start.with_flat(start.flat())
            seen = copy.train((texts for batch in batches for texts in _texts(batch.column(0))), shift, masked)
            flat = copy.flat()
            for piece, at in enumerate(range(0, len(flat) if seen else 0, PIECE)):
                yield pa.record_batch([[piece], [seen], [flat[at : at + PIECE].tobytes()]], COPY_COLUMNS)

        weights = _average(encoded.mapInArrow(trained, COPY_SCHEMA))
        network = network if weights is None else network.with_flat(weights)
    return network


def add_score(df: DataFrame, network: WindowNetwork, tokens: str = "token_ids", output: str = "lm") -> DataFrame:
    """Add each whole text's pseudo-likelihood: a struct of ``n_tokens`` and ``log_likelihood``.

    Null or no token ids give 0 tokens and log-likelihood 0. A column already named like the output is replaced.
    """

    @F.arrow_udf("struct<n_tokens: bigint, log_likelihood: double>")
    def scored(packed: pa.Array) -> pa.Array:
        found = [(len(text), total) for texts in _texts(packed) for text, total in zip(texts, network.scores(texts), strict=True)]
        n_tokens, totals = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(n_tokens, pa.int64()), pa.array(totals, pa.float64())], ["n_tokens", "log_likelihood"])

    return df.withColumn(output, scored(F.col(tokens)))
