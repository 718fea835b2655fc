"""Exact and approximate quantiles per group, without holding a group in one task.

The exact method narrows down where each wanted rank lies. A stretch of values
is cut into equal-width buckets, one aggregate counts the rows in each and
notes their smallest and largest value, and the bucket holding the rank is the
next stretch. It ends when a stretch holds a single value. Each pass returns
one row per wanted rank, and no task ever holds more than the bucket counts,
however many distinct values there are and however far out the largest lies.

Quantiles interpolate linearly between sorted values at the 0-based position
(n - 1) p, like ``percentile`` and NumPy's default.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Equal-width buckets per stretch of values; fewer where every task has buckets of its own for many columns.
BUCKETS = 1 << 14
COLUMN_BUCKETS = 1 << 10


def unpivot_values(df: DataFrame, columns: Sequence[str], name: str = "feature", value: str = "value",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per input row and column, (name, value) with NULLs dropped."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return (df.select(*keep, F.explode(arr).alias("_s")).select(*keep, f"_s.{name}", f"_s.{value}")
            .where(F.col(value).isNotNull()))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    buckets: int = BUCKETS) -> DataFrame:
    """(by..., p, value) with exact interpolated quantiles of ``value``.

    Rows with a missing group or value are left out, and so are groups without
    a value. Infinite values raise an error. The input is read once per pass,
    about log(distinct values) / log(buckets) times, so pass a stored table.
    The number of groups must be modest, which holds for features and classes.
    """
    by = list(by)
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).dropna()
    groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()
    if any(math.isinf(g["hi"] - g["lo"]) or math.isinf(g["hi"]) for g in groups):
        raise ValueError(f"infinite values in {value}")
    keys = StructType([df.schema[c] for c in by])
    names = [tuple(g[c] for c in by) for g in groups]
    # Wanted (group, 0-based rank) -> the stretch it lies in: smallest and largest value, rows before it.
    places = {(i, rank): (g["lo"], g["hi"], 0) for i, g in enumerate(groups) for p in probs
              for rank in (math.floor((g["n"] - 1) * p), math.ceil((g["n"] - 1) * p))}
    while wide := {wanted: place for wanted, place in places.items() if place[0] < place[1]}:
        places |= _narrowed(rows, keys, names, wide, buckets)

    def quantile(i: int, p: float) -> float:
        at = (groups[i]["n"] - 1) * p
        low, high = places[i, math.floor(at)][0], places[i, math.ceil(at)][0]
        return low + (at - math.floor(at)) * (high - low)

    found = [(*name, float(p), quantile(i, p)) for i, name in enumerate(names) for p in probs]
    return df.sparkSession.createDataFrame(found, StructType([*keys.fields]).add("p", "double").add(value, "double"))


def _narrowed(rows: DataFrame, keys: StructType, names: list[tuple], wide: dict, buckets: int) -> dict:
    """For each wanted rank, the bucket of its stretch that holds it, as a new stretch."""
    stretches = _stretches(wide)
    schema = StructType([*keys.fields]).add("_id", "integer").add("_lo", "double").add("_hi", "double")
    # One row per stretch: no more than there are wanted ranks.
    table = F.broadcast(rows.sparkSession.createDataFrame([(*names[i], at, lo, hi) for at, (i, lo, hi, _) in enumerate(stretches)], schema))
    share = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    bucket = F.least(F.floor(share * buckets), F.lit(buckets - 1)).alias("_bucket")
    counts = rows.join(table, keys.names).where(F.col("_v").between(F.col("_lo"), F.col("_hi"))).groupBy("_id", bucket).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    return _holding(counts, stretches)


def _stretches(wide: dict) -> dict:
    """The wanted ranks of each (group, smallest value, largest value, rows before)."""
    stretches = defaultdict(list)
    for (i, rank), place in wide.items():
        stretches[i, *place].append(rank)
    return stretches


def _holding(counts: DataFrame, stretches: dict) -> dict:
    """The bucket that holds each wanted rank, from the rows per bucket of each stretch."""
    schema = "_id int, _before bigint, _ranks array<bigint>"
    table = F.broadcast(counts.sparkSession.createDataFrame([(at, before, ranks) for at, ((*_, before), ranks) in enumerate(stretches.items())], schema))
    so_far = F.sum("n").over(Window.partitionBy("_id").orderBy("_bucket"))
    counts = counts.withColumn("start", so_far - F.col("n")).join(table, "_id")
    start = F.col("_before") + F.col("start")
    found = counts.select("_id", F.explode("_ranks").alias("rank"), "lo", "hi", start.alias("start"), "n").where(
        (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("n")))
    groups = [i for i, *_ in stretches]
    return {(groups[r["_id"]], r["rank"]): (r["lo"], r["hi"], r["start"]) for r in found.collect()}


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], buckets: int = COLUMN_BUCKETS) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of several columns at once, the values in the order of ``probs``.

    Missing values are left out; a column without any has None. Infinite values
    raise an error. Each task counts its rows into the buckets of all columns
    and sends only the counts, so no row is copied or shuffled. The input is
    read once per pass, so pass a stored table.
    """
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"_{i}") for i, c in enumerate(columns)])
    ends = values.agg(*[F.struct(F.count(c), F.min(c), F.max(c)).alias(c) for c in values.columns]).first()
    ends = {i: tuple(ends[f"_{i}"]) for i in range(len(columns)) if ends[f"_{i}"][0]}
    if any(math.isinf(hi - lo) or math.isinf(hi) for _, lo, hi in ends.values()):
        raise ValueError("infinite values")
    places = {(i, rank): (lo, hi, 0) for i, (n, lo, hi) in ends.items() for p in probs
              for rank in (math.floor((n - 1) * p), math.ceil((n - 1) * p))}
    while wide := {wanted: place for wanted, place in places.items() if place[0] < place[1]}:
        stretches = _stretches(wide)
        places |= _holding(_column_counts(values, [s[:3] for s in stretches], buckets), stretches)

    def quantile(i: int, p: float) -> float | None:
        if i not in ends:
            return None
        at = (ends[i][0] - 1) * p
        low, high = places[i, math.floor(at)][0], places[i, math.ceil(at)][0]
        return low + (at - math.floor(at)) * (high - low)

    return {c: [quantile(i, p) for p in probs] for i, c in enumerate(columns)}


def _column_counts(values: DataFrame, stretches: list[tuple[int, float, float]], buckets: int) -> DataFrame:
    """Rows, smallest and largest value per bucket of each (column, smallest value, largest value)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((len(stretches), buckets), np.int64)
        low, high = np.full(n.shape, np.inf), np.full(n.shape, -np.inf)
        for batch in batches:
            for at, (column, lo, hi) in enumerate(stretches):
                own = batch.column(column).to_numpy(zero_copy_only=False)
                own = own[(own >= lo) & (own <= hi)]
                bucket = np.minimum((own - lo) / (hi - lo) * buckets, buckets - 1).astype(np.int64)
                n[at] += np.bincount(bucket, minlength=buckets)
                np.minimum.at(low[at], bucket, own)
                np.maximum.at(high[at], bucket, own)
        ids, filled = np.nonzero(n)
        yield pa.record_batch([ids.astype(np.int32), filled, n[ids, filled], low[ids, filled], high[ids, filled]], ["_id", "_bucket", "n", "lo", "hi"])

    counts = values.mapInArrow(count, "_id int, _bucket bigint, n bigint, lo double, hi double")
    return counts.groupBy("_id", "_bucket").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def approximate_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                          accuracy: int = 10_000) -> DataFrame:
    """(by..., p, value) from Greenwald-Khanna summaries; rank error at most n / accuracy.

    One partial-then-final aggregate with a bounded summary per group.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    agg = (df.where(F.col(value).isNotNull()).groupBy(*by)
           .agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q")))
    return agg.select(*by, F.posexplode("_q").alias("_i", value)).select(
        *by, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), value)
