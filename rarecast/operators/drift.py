"""How far the distribution of each column has moved from one period to the next.

The measure is the greatest difference between two cumulative shares (the
Kolmogorov-Smirnov distance), exact for any number of values. Equal values are
counted first, so a value that most rows share is one row. The counts are then
cut into ranges of similar size, and each range is followed in order by one
task. It notes how far the difference falls and rises from where the range
starts; adding up the ranges before it gives the true height. So no task needs
more than its own range, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .quantiles import unpivot_values


def share_steps(totals: np.ndarray) -> np.ndarray:
    """What one value of period k (row) adds to the difference of each period m (column).

    The difference is the share of m's values so far, less the same share of all values before m.
    """
    earlier = np.cumsum(totals) - totals
    own = np.diag(1 / np.maximum(totals, 1))
    return own - np.triu(np.ones((len(totals), len(totals))), 1) / np.maximum(earlier, 1)


def _range_differences(counts: DataFrame, steps: dict[str, np.ndarray]) -> DataFrame:
    """Per range of values, feature and period: the lowest, highest and last difference since the range's start."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature, rows = None, []
        for batch in batches:
            names = np.asarray(batch.column("feature").to_pylist(), dtype=object)
            values, periods, n = (batch.column(c).to_numpy() for c in ("value", "period", "n"))
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if names[start] != feature:
                    feature, last, now = names[start], None, np.zeros(len(steps[names[start]]))
                    rows.append([feature, values[start], now, now, now])
                own = values[start:end]
                sums = np.vstack([now, now + np.cumsum(n[start:end, None] * steps[feature][periods[start:end]], axis=0)])
                # Between rows of one value the difference means nothing: look only where a new value begins.
                before = sums[:-1][np.concatenate([[own[0] != last], own[1:] != own[:-1]])]
                now, last = sums[-1], own[-1]
                _, _, low, high, _ = rows[-1]
                rows[-1][2:] = np.vstack([low, before]).min(axis=0), np.vstack([high, before]).max(axis=0), now
        for name, first, low, high, end in rows:
            size = len(end)
            yield pa.record_batch([pa.array([name] * size), pa.array([first] * size), pa.array(range(size), pa.int32()),
                                   np.minimum(low, end), np.maximum(high, end), end], ["feature", "first", "period", "low", "high", "end"])

    ranges = counts.repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")
    return ranges.mapInArrow(follow, "feature string, first double, period int, low double, high double, end double")


def distribution_drift(df: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """Each period but the first against all rows of the periods before it, per column.

    Returns the period, feature, n and earlier_n (values that are not NULL),
    null_share and earlier_null_share, and drift: 0 for equal distributions, 1
    for values that don't overlap, NULL without values on either side. Rows
    without a period are left out.
    """
    spark = df.sparkSession
    df = checkpointed(df.where(F.col(period).isNotNull()).select(period, *columns))
    # One row per period, so a short table.
    sizes = df.groupBy(period).agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in columns]).orderBy(period).collect()
    totals = {c: np.array([s[c] for s in sizes], np.int64) for c in columns}
    frames = np.array([s["_rows"] for s in sizes], np.int64)

    numbers = spark.createDataFrame([(s[period], at) for at, s in enumerate(sizes)], df.select(period, F.lit(0).alias("_period")).schema)
    values = unpivot_values(df.join(F.broadcast(numbers), period), columns, keep=["_period"])
    counts = checkpointed(values.groupBy("feature", "value", F.col("_period").alias("period")).agg(F.count(F.lit(1)).alias("n")))
    ranges = _range_differences(counts, {c: share_steps(n) for c, n in totals.items()})
    reached = F.sum("end").over(Window.partitionBy("feature", "period").orderBy("first")) - F.col("end")
    # Twelve digits: the order in which shares are added up moves only later ones.
    drift = ranges.withColumn("_start", reached).groupBy("feature", "period").agg(
        F.round(F.max(F.greatest(F.abs(F.col("_start") + F.col("low")), F.abs(F.col("_start") + F.col("high")))), 12).alias("_drift"))

    rows = [(s[period], at, c, int(totals[c][at]), int(totals[c][:at].sum()), int(frames[at]), int(frames[:at].sum()))
            for at, s in enumerate(sizes) if at for c in columns]
    schema = f"`{period}` {df.schema[period].dataType.simpleString()}, period_ int, feature string, n bigint, earlier_n bigint, rows bigint, earlier_rows bigint"
    report = spark.createDataFrame(rows, schema).join(drift.withColumnRenamed("period", "period_"), ["feature", "period_"], "left")
    return report.select(
        period, "feature", "n", "earlier_n", (1 - F.col("n") / F.col("rows")).alias("null_share"),
        (1 - F.col("earlier_n") / F.col("earlier_rows")).alias("earlier_null_share"),
        F.when((F.col("n") > 0) & (F.col("earlier_n") > 0), F.col("_drift")).alias("drift"))
