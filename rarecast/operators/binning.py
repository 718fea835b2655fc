"""Equal-width, right-closed bins over the observed range, and rates per bin.

The range is one global aggregate (two numbers per value column), brought to
the driver and folded into the bin expression as literals. Assigning bins is
then a projection, and the rate per bin is a partial-then-final hash
aggregate whose output has at most k rows per group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BinSpec:
    """Edges of k equal-width bins: bin b covers (lo_b, hi_b]."""

    low: float
    high: float
    k: int
    first_low: float

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.k


def bin_spec(vmin: float | None, vmax: float | None, k: int) -> BinSpec | None:
    """Bins over [vmin, vmax]; the first lower edge is lowered by 0.1% of the range.

    A constant column is widened by 0.1% of its absolute value each way (0.001
    at zero), without the lowering. Returns None when there are no values.
    """
    if vmin is None or vmax is None:
        return None
    vmin, vmax = float(vmin), float(vmax)
    if vmax == vmin:
        pad = 0.001 * abs(vmin) if vmin != 0 else 0.001
        return BinSpec(vmin - pad, vmax + pad, k, vmin - pad)
    rng = vmax - vmin
    return BinSpec(vmin, vmax, k, vmin - 0.001 * rng)


def bin_index(value: Column, spec: BinSpec) -> Column:
    """0-based right-closed bin, clamped to 0..k-1; NULL for NULL values."""
    raw = F.ceil((value - F.lit(spec.low)) / F.lit(spec.width)) - 1
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(spec.k - 1)).cast("int")
    return F.when(value.isNotNull(), clamped)


def bin_low(b: Column, spec: BinSpec) -> Column:
    return F.when(b == 0, F.lit(spec.first_low)).otherwise(F.lit(spec.low) + b * F.lit(spec.width))


def bin_high(b: Column, spec: BinSpec) -> Column:
    return F.lit(spec.low) + (b + 1) * F.lit(spec.width)


def value_ranges(df: DataFrame, columns: dict[str, Column]) -> dict[str, tuple]:
    """min and max of several expressions in one aggregate pass."""
    aggs = []
    for name, expr in columns.items():
        aggs += [F.min(expr).alias(f"{name}__min"), F.max(expr).alias(f"{name}__max")]
    row = df.agg(*aggs).first()
    return {name: (row[f"{name}__min"], row[f"{name}__max"]) for name in columns}


def equal_width_bins(df: DataFrame, value: Column, k: int, keep=("frame_id",)) -> DataFrame:
    """Every row of ``df`` with ``value``, ``bin``, ``lo``, ``hi`` and ``mid``."""
    out = df.select(*keep, value.alias("value"))
    spec = bin_spec(*value_ranges(out, {"value": F.col("value")})["value"], k)
    if spec is None:
        nul = F.lit(None)
        return out.select(*keep, "value", nul.cast("int").alias("bin"), nul.cast("double").alias("lo"),
                          nul.cast("double").alias("hi"), nul.cast("double").alias("mid"))
    b = bin_index(F.col("value"), spec)
    out = out.withColumn("bin", b)
    lo, hi = bin_low(F.col("bin"), spec), bin_high(F.col("bin"), spec)
    return out.select(*keep, "value", "bin", F.when(F.col("bin").isNotNull(), lo).alias("lo"),
                      F.when(F.col("bin").isNotNull(), hi).alias("hi"),
                      F.when(F.col("bin").isNotNull(), (lo + hi) / 2).alias("mid"))


def binned_rates(df: DataFrame, series: dict[str, tuple[Column, Column]], k: int,
                 group_name: str = "group", shared_range: bool = False) -> DataFrame:
    """Positive rate per bin for several (value, label) series.

    By default each series bins its own value over the rows where its label is
    present; with ``shared_range`` every series uses the range of its value
    over all rows. One aggregate pass finds every range, one projection bins
    every series, and one hash aggregate counts. Only rows with a label are
    counted, and empty bins are left out; without any value there are no rows.
    Output: group, bin, lo, hi, mid, frames, positive_rate.
    """
    ranges = value_ranges(df, {name: (value if shared_range else F.when(label.isNotNull(), value))
                               for name, (value, label) in series.items()})
    parts = []
    for name, (value, label) in series.items():
        spec = bin_spec(*ranges[name], k)
        if spec is None:
            continue
        parts.append((name, spec, value, label))
    if not parts:
        schema = f"{group_name} string, bin int, lo double, hi double, mid double, frames bigint, positive_rate double"
        return df.sparkSession.createDataFrame([], schema)
    # One row per input row and series, built with a single explode of structs.
    structs = [
        F.struct(F.lit(name).alias("g"), bin_index(F.when(label.isNotNull(), value), spec).alias("bin"),
                 label.cast("double").alias("y"))
        for name, spec, value, label in parts
    ]
    long = df.select(F.explode(F.array(*structs)).alias("s")).select("s.*").where(F.col("bin").isNotNull())
    counts = long.groupBy("g", "bin").agg(F.count(F.lit(1)).alias("frames"), F.avg("y").alias("positive_rate"))
    edges = []
    for name, spec, _, _ in parts:
        edges.append(F.when(F.col("g") == name, F.struct(bin_low(F.col("bin"), spec).alias("lo"),
                                                          bin_high(F.col("bin"), spec).alias("hi"))))
    edge = F.coalesce(*edges) if len(edges) > 1 else edges[0]
    return (counts.withColumn("e", edge)
            .select(F.col("g").alias(group_name), "bin", F.col("e.lo").alias("lo"), F.col("e.hi").alias("hi"),
                    ((F.col("e.lo") + F.col("e.hi")) / 2).alias("mid"), "frames", "positive_rate"))


def fixed_width_bin(value: Column, width: float) -> Column:
    """Bin of a fixed width anchored at 0: floor(value / width)."""
    return F.floor(value / F.lit(float(width))).cast("int")

