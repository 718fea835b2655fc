"""Language identification in two steps: the family first, then the language.

Texts are counted as hashed character pairs and triples (of UTF-8 bytes). One
linear support vector machine per pair of families votes for the family, and
one per pair of languages in it for the language. Each machine so only has to
separate two things, and closely related languages get one of their own.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.columns import draw_keys

#: Families of language codes; any other label is a family by itself.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indo-aryan": "bn gu hi mr ne pa ur",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
FEATURES = 4096
LETTER = regex.compile(r"\p{L}")
PART = 1 << 20


def features(text: str) -> np.ndarray:
    """Square roots of the text's n-gram counts, scaled to length one."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), PART):  # bounds the memory of very long texts
        a = data[at : at + PART + 2]
        pairs = a[:-1] * 257 + a[1:] * 7919
        triples = pairs[:-1] * 31 + a[2:] * 104729 + 1
        for grams in (pairs[:PART], triples[:PART]):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine for labels -1 and 1; both classes count the same."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    weights = mean = np.zeros(x.shape[1], np.float32)
    for step in range(1, steps + 1):
        wrong = y * (x @ weights) < 1
        slope = penalty * weights - (share * y * wrong) @ x
        weights = weights - slope / (penalty * (step + 20))
        mean = mean + (weights - mean) * 2 / (step + 1)
    return mean


@dataclass
class Votes:
    """One machine for each pair of labels."""

    labels: list[str]
    machines: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Votes:
        labels = sorted(set(y))
        machines = []
        for a, b in itertools.combinations(labels, 2):
            of_pair = (y == a) | (y == b)
            machines.append(fit_machine(x[of_pair], np.where(y[of_pair] == a, 1, -1).astype(np.float32)))
        return cls(labels, np.array(machines, np.float32).reshape(-1, x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The label with the most votes, ties to the larger sum of margins, and how sure the vote is, from 0 to 1."""
        sure = 1 / (1 + np.exp(-4 * np.clip(self.machines @ x, -8, 8)))
        votes = np.zeros((len(self.labels), 2))
        least = np.ones(len(self.labels))
        for (a, b), p in zip(itertools.combinations(range(len(self.labels)), 2), sure, strict=True):
            votes[a if p >= 0.5 else b, 0] += 1
            votes[a, 1] += p
            votes[b, 1] += 1 - p
            least[a], least[b] = min(least[a], p), min(least[b], 1 - p)
        winner = max(range(len(self.labels)), key=lambda i: tuple(votes[i]))
        return self.labels[winner], float(least[winner])


@dataclass
class LanguageModel:
    families: Votes
    languages: dict[str, Votes]

    @classmethod
    def fit(cls, x: np.ndarray, lang: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY.get(code, code) for code in lang], object)
        return cls(Votes.fit(x, family), {f: Votes.fit(x[family == f], lang[family == f]) for f in set(family)})

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families.labels or not LETTER.search(text):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = self.families.predict(x)
        language, within = self.languages[family].predict(x)
        return language, sure * within


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_rows: int = 3000) -> LanguageModel:
    """Fit the machines on at most ``sample_rows`` labelled texts, as many of each language where there are enough.

    Texts and labels are all that is learned from; ``key`` only picks the
    sample, by its hash, so the same table gives the same model. Keys must not
    repeat. Rows with a null key or label, or a text without letters, are left out. With no rows left, the
    model finds every text undetermined.
    """
    labelled = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    evenly = (F.xxhash64(F.lit("sample"), "key") / 2.0**64 + 0.5) * F.col("size")
    sample = known.join(draw_keys(known.select("key", "lang").join(sizes, "lang"), "key", sample_rows, evenly), "key", "left_semi")

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array((features(t.as_py()).tobytes() for t in texts), pa.binary())

    rows = sample.select("key", "lang", counted("text").alias("x")).toArrow().sort_by([("key", "ascending"), ("lang", "ascending")])
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return LanguageModel.fit(x, np.array(rows["lang"].to_pylist(), object))


def add_language(df: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """Add each whole text's predicted language: a struct of ``lang`` and ``score``, from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0. A column
    already named like the output is replaced.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return df.withColumn(output, predicted(F.col(text)))


def in_fold(key: str | Column, fold: int, folds: int = 4) -> Column:
    """Whether a row's key, as text, falls into a fold by its CRC-32."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key) % folds == fold
