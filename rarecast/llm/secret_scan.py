"""Secrets in texts: fixed patterns for known kinds, and a character model for random strings.

Keys and tokens without a telling prefix look like noise. Two Markov models, one
of random strings and one of ordinary words and identifiers, say how likely each
character follows the one before. A long string that the first explains far
better than the second is reported as ``random``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.columns import draw_keys, let, number_array

#: Kind, pattern, the group that a length is asked of, and that length.
PATTERNS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
KINDS = (*(kind for kind, *_ in PATTERNS), RANDOM)
#: Strings that the character models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
FIRST, SIZE = 43, 80  # the codes of + to z


def _block_size(items: Column) -> Column:
    """Items are looked up in blocks, as many as each has items: a long list then costs little more than a short one."""
    return F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")


def _in_blocks(items: Column) -> Column:
    size = _block_size(items)
    return F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(items) / size), F.lit(1)).cast("int") - 1), lambda b: F.slice(items, b * size + 1, size))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _block_sums(sizes: Column) -> Column:
    """The sum of all sizes before each block."""
    return let(F.transform(_in_blocks(sizes), _total), lambda sums: F.transform(sums, lambda _, b: _total(F.slice(sums, F.lit(1), b))))


def _sum_before(summed: Column, i: Column) -> Column:
    size = _block_size(summed["sizes"])
    block = F.floor(i / size).cast("int")
    return F.get(summed["sums"], block) + _total(F.slice(summed["sizes"], block * size + 1, i - block * size))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Places of the pattern's matches, left to right without overlap, whose group is long enough."""

    def placed(summed: Column) -> Column:
        def place(x: Column, i: Column) -> Column:
            start = _sum_before(summed, i) + x["gap"]
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.char_length(x["match"])).alias("end"), F.lit(kind).alias("kind"),
                            x["match"].alias("found"), x["held"].alias("held"))

        kept = F.filter(F.transform(summed["parts"], place), lambda s: s["held"] >= least)
        return F.transform(kept, lambda s: F.struct(*(s[name].alias(name) for name in ("start", "rank", "end", "kind", "found"))))

    regex = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"), F.regexp_extract_all(text, regex, F.lit(group)).alias("held"))
    parts = F.transform(F.filter(parts, lambda x: x["match"].isNotNull()), lambda x: F.struct(
        F.char_length(x["gap"]).alias("gap"), x["match"].alias("match"), F.char_length(x["held"]).alias("held"), (F.char_length(x["gap"]) + F.char_length(x["match"])).alias("size")))
    summed = let(parts, lambda p: let(F.struct(p["size"].alias("sizes"), _block_sums(p["size"]).alias("sums"), p.alias("parts")), placed))
    return F.when(text.rlike(pattern), summed.cast(SPANS)).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def _codes(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST)


def _steps(string: Column) -> Column:
    """One number for each pair of adjacent characters."""
    return let(_codes(string), lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * SIZE + b))


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio, random over ordinary, of each pair of adjacent characters."""

    ratios: tuple[float, ...]

    def score(self, string: Column) -> Column:
        """Mean log-likelihood ratio per character step; above 0 the string looks random."""
        ratios = number_array(list(self.ratios))
        steps = _steps(string)
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.get(ratios, step)) / F.greatest(F.char_length(string) - 1, F.lit(1))


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit both character models on labelled strings: ``string`` and ``is_random``.

    Characters outside + to z are passed over. Every step counts once more than
    it was seen, so a model without samples finds all steps equally likely.
    """
    steps = samples.where(F.length("string") > 1).select("is_random", F.explode(_steps(F.regexp_replace("string", r"[^+-z]", ""))).alias("step"))
    counts = {(row["is_random"], row["step"]): row["count"] for row in steps.where(F.col("step").between(0, SIZE * SIZE - 1)).groupBy("is_random", "step").count().collect()}
    logs = {}
    for label in (True, False):
        for first in range(SIZE):
            seen = [counts.get((label, first * SIZE + second), 0) + 0.5 for second in range(SIZE)]
            logs.update({(label, first * SIZE + second): math.log(n / sum(seen)) for second, n in enumerate(seen)})
    return RandomnessModel(tuple(round(logs[True, step] - logs[False, step], 4) for step in range(SIZE * SIZE)))


def known_secrets(text: Column) -> Column:
    """Spans that the fixed patterns find, sorted by start, then kind as listed; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(text, *pattern) for pattern in PATTERNS)))


def labelled_samples(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Strings to learn from: secrets of known kinds as random ones, words of other texts as ordinary ones.

    Each kind of sample comes from at most ``sample_rows`` documents, picked by the hash of their key.
    """
    any_known = F.coalesce(F.greatest(*(F.col(text).rlike(pattern) for _, pattern, *_ in PATTERNS)), F.lit(False))
    secrets = docs.where(any_known).select(key, known_secrets(F.col(text))["found"].alias("found"))
    secrets = secrets.orderBy(F.xxhash64(key), key).limit(sample_rows).select(F.explode("found").alias("string"))
    secrets = secrets.select(F.regexp_extract("string", r"[A-Za-z0-9+/_.=-]+$", 0).alias("string"), F.lit(True).alias("is_random"))
    words = F.split(F.when(any_known, "").otherwise(F.col(text)), r"[^A-Za-z0-9+/_=-]+")
    words = docs.select(key, text).join(draw_keys(docs, key, sample_rows), key, "left_semi").select(F.explode(words).alias("string"))
    return secrets.union(words.where(F.length("string") >= 4).withColumn("is_random", F.lit(False)))


def find_secrets(df: DataFrame, model: RandomnessModel, text: str = "text", output: str = "secrets", least_score: float = 1.0) -> DataFrame:
    """Add the spans of secrets in each whole text: an array of start, end (exclusive, in code points), kind and the string found.

    Spans are sorted by start, then kind: assign, access, hex, random. Those of
    the fixed patterns are always all there; a random string is added where its
    mean score is at least ``least_score`` and it doesn't overlap one of them. A
    null text has no secrets. A column already named like the output is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def added(known: Column) -> Column:
        candidates = _spans(whole, RANDOM, CANDIDATE, 0, 1)
        blocks = F.transform(_in_blocks(known), lambda b: F.struct(F.array_min(b["start"]).alias("start"), F.array_max(b["end"]).alias("end"), b.alias("spans")))
        meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
        free = lambda blocks: F.filter(candidates, lambda c: ~F.coalesce(F.exists(blocks, lambda b: meet(b, c) & F.exists(b["spans"], lambda k: meet(k, c))), F.lit(False)))
        return F.array_sort(F.concat(known, F.filter(let(blocks, free), lambda c: model.score(c["found"]) >= least_score)))

    return df.withColumn(output, let(known_secrets(F.col(text)), added))


def redact(text: Column, secrets: Column, mark: str = "[REDACTED]") -> Column:
    """The text with each secret replaced by the mark, overlapping ones by a single mark.

    The text is cut into one piece for each block of secrets, so that a text full of them is not copied for every one.
    """

    def cut(piece: Column, spans: Column, offset: Column) -> Column:
        def add(done: Column, span: Column) -> Column:
            start = span["start"] - offset
            before = F.substring(piece, done["at"] + 1, F.greatest(start - done["at"], F.lit(0)))
            out = F.when(start >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"])
            return F.struct(F.greatest(done["at"], span["end"] - offset).alias("at"), out.alias("out"))

        return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, lambda done: done["out"])

    def pieces(cuts: Column) -> Column:
        def clean(spans: Column, i: Column) -> Column:
            """From the end of all earlier secrets to the end of this block's."""
            offset = F.coalesce(F.array_max(F.slice(cuts["ends"], F.lit(1), i)), F.lit(0))
            return let(offset, lambda at: let(F.substring(text, at + 1, F.greatest(F.get(cuts["ends"], i) - at, F.lit(0))), lambda piece: cut(piece, spans, at)))

        rest = F.substring(text, F.array_max(cuts["ends"]) + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(cuts["blocks"], clean), ""), rest)

    blocks = let(_in_blocks(secrets), lambda b: F.struct(b.alias("blocks"), F.transform(b, lambda spans: F.array_max(spans["end"])).alias("ends")))
    return F.when(F.size(secrets) > 0, let(blocks, pieces)).otherwise(text)
