"""Exact-size stratified sampling, splitting and fold assignment.

Sizes follow fixed quotas rather than coin flips, so a draw has exactly the
requested size and class ratio under any partitioning: class c gets
floor(m * N_c / N) rows and the leftover rows go to the largest remainders,
the smaller class first on ties. Rows are taken in a seeded hash order
(``ordering.seeded_rank``), computed without a single-task window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordering

# Classes of a stratifying label are few; more than this is a mistake.
MAX_CLASSES = 1000


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class value, brought to the driver (one number per class)."""
    rows = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    return {r[label]: r["count"] for r in rows}


def share_ceil(share: float, n: int) -> int:
    """ceil(share x n) in exact arithmetic on the share as written (0.2, not 0.2000...01)."""
    return math.ceil(Fraction(str(share)) * n)


def _sort_key(v):
    return (v is None, v)


def proportional_quotas(counts: Mapping, m: int) -> dict:
    """Largest-remainder quotas: m rows spread over classes by their share."""
    total = sum(counts.values())
    if m > total:
        raise ValueError(f"cannot draw {m} rows from {total}")
    if total == 0:
        return {c: 0 for c in counts}
    base = {c: (m * n) // total for c, n in counts.items()}
    left = m - sum(base.values())
    order = sorted(counts, key=lambda c: (-((m * counts[c]) % total), _sort_key(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def _per_class(label: str, values: Mapping, default=None) -> Column:
    expr = None
    for c, v in values.items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def stratified_sample(df: DataFrame, label: str, key: str, n: int, seed: int = 42,
                      salt: str = "sample", counts: Mapping | None = None) -> DataFrame:
    """Exactly ``n`` rows keeping the class ratio of ``label``; fails if n exceeds the rows.

    ``counts`` (rows per class) may be passed when already known.
    """
    counts = counts or class_counts(df, label)
    quotas = proportional_quotas(counts, n)
    quota = _per_class(label, quotas, 0)
    ranked = ordering.seeded_rank(df, key, seed, salt, by=[label], rank_col="_rank", rows=max(counts.values(), default=0), most=quota)
    return ranked.where(F.col("_rank") <= quota).drop("_rank")


def sample_per_class(df: DataFrame, label: str, key: str, quotas: Mapping, seed: int = 42,
                     salt: str = "per_class") -> DataFrame:
    """Up to quotas[c] rows of each class c, each once; a class gives all it has if smaller."""
    quota = _per_class(label, dict(quotas), 0)
    ranked = ordering.seeded_rank(df, key, seed, salt, by=[label], rank_col="_rank", most=quota)
    return ranked.where(F.col("_rank") <= quota).drop("_rank")


def split_sizes(counts: Mapping, test_share: float) -> tuple[dict, int]:
    """Training quotas per class and the test size of a stratified split."""
    total = sum(counts.values())
    test = share_ceil(test_share, total)
    return proportional_quotas(counts, total - test), test


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42,
                     salt: str = "split", split_col: str = "split", counts: Mapping | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exact sizes, same class ratio on both sides."""
    counts = counts or class_counts(df, label)
    train_quotas, _ = split_sizes(counts, test_share)
    ranked = ordering.seeded_rank(df, key, seed, salt, by=[label], rank_col="_rank", rows=max(counts.values(), default=0))
    side = F.when(F.col("_rank") <= _per_class(label, train_quotas, 0), F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn(split_col, side).drop("_rank")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     salt: str = "folds", fold_col: str = "fold", counts: Mapping | None = None) -> DataFrame:
    """Add ``fold`` (1..k), class-balanced: folds differ by at most one row overall and per class.

    Ranks within each class are dealt round-robin, each class starting where
    the previous one stopped.
    """
    counts = counts or class_counts(df, label)
    offsets, run = {}, 0
    for c in sorted(counts, key=_sort_key):
        offsets[c] = run
        run += counts[c]
    ranked = ordering.seeded_rank(df, key, seed, salt, by=[label], rank_col="_rank", rows=max(counts.values(), default=0))
    fold = F.pmod(_per_class(label, offsets, 0) + F.col("_rank") - 1, F.lit(k)) + 1
    return ranked.withColumn(fold_col, fold.cast("int")).drop("_rank")


def grouped_split(df: DataFrame, group: str, test_share: float = 0.2, seed: int = 42,
                  salt: str = "group_split", split_col: str = "split",
                  max_broadcast_groups: int = 5_000_000) -> DataFrame:
    """Split by whole groups: ceil(share x groups) groups, in seeded order, go to test.

    The group table is broadcast when its size is within the bound (a hot
    group then causes no skew); beyond it the join is a shuffle that adaptive
    execution splits on skew.
    """
    groups = df.select(group).distinct()
    m = groups.count()
    n_test = share_ceil(test_share, m)
    ranked = ordering.seeded_rank(groups, group, seed, salt, rank_col="_rank", rows=m)
    sides = ranked.select(group, F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))
                          .alias(split_col))
    if m <= max_broadcast_groups:
        sides = F.broadcast(sides)
    return df.join(sides, on=group, how="inner")


def draw_or_all(df: DataFrame, label: str, key: str, n: int, seed: int = 42,
                counts: Mapping | None = None) -> tuple[DataFrame, dict]:
    """A stratified sample of ``n`` rows, or every row when there are no more; with its class counts."""
    counts = dict(counts or class_counts(df, label))
    if n >= sum(counts.values()):
        return df, counts
    return stratified_sample(df, label, key, n, seed, counts=counts), proportional_quotas(counts, n)

