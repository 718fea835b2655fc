"""Distribution profiles: class counts, hexagonal cells, kernel densities, boxes, correlations.

Each profile is a grouped aggregate over the frames. Where a profile needs
per-group parameters (extents, bandwidths, quartiles) they are computed
first as a small aggregate and broadcast back; the row data never gathers
in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import quantiles


def class_distribution(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """(label_column, class, frames, percent) for every non-NULL class of each label.

    percent divides by every frame, NULL labels included.
    """
    arr = F.array(*[F.struct(F.lit(c).alias("label_column"), F.col(c).cast("int").alias("class")) for c in labels])
    long = df.select(F.explode(arr).alias("s")).select("s.*")
    counts = long.groupBy("label_column", "class").agg(F.count(F.lit(1)).alias("frames"))
    # One row per class and label: a tiny window for the totals.
    total = F.sum("frames").over(Window.partitionBy("label_column"))
    return (counts.withColumn("percent", 100.0 * F.col("frames") / total)
            .where(F.col("class").isNotNull()).select("label_column", "class", "frames", "percent"))


def column_mean(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.lit(column).alias("column"), F.avg(column).alias("mean"), F.count(column).alias("n"))


def hexbin_counts(df: DataFrame, x: str, y: str, by: str, gridsize: int = 40) -> DataFrame:
    """Counts of (x, y) in a hexagonal grid per group; each group uses its own extent.

    ny = int(gridsize / sqrt(3)). Points are scaled to grid units; the centre
    is the nearer of the two candidate lattices (rounding half to even), the
    first only when strictly nearer in the hexagonal metric. A coordinate that is
    the same throughout a class has scale 1.
    Output: by, col, row (doubled centre coordinates), center_x, center_y, frames.
    """
    nx = gridsize
    ny = int(nx / math.sqrt(3))
    pts = df.select(F.col(by).alias("class"), F.col(x).alias("_x"), F.col(y).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull() & F.col("class").isNotNull())
    ext = pts.groupBy("class").agg(F.min("_x").alias("_x0"), F.max("_x").alias("_x1"),
                                   F.min("_y").alias("_y0"), F.max("_y").alias("_y1"))
    pad = (F.col("_x1") - F.col("_x0")) * 1e-9
    ext = ext.select("class", (F.col("_x0") - pad).alias("_xmin"), (F.col("_x1") + pad).alias("_xmax"),
                     F.col("_y0").alias("_ymin"), F.col("_y1").alias("_ymax"))
    ext = ext.withColumn("_sx", (F.col("_xmax") - F.col("_xmin")) / nx).withColumn(
        "_sy", (F.col("_ymax") - F.col("_ymin")) / ny)
    for scale in ("_sx", "_sy"):
        ext = ext.withColumn(scale, F.when(F.col(scale) > 0, F.col(scale)).otherwise(1.0))
    # One row per class: bounded.
    p = pts.join(F.broadcast(ext), on="class")
    u = (F.col("_x") - F.col("_xmin")) / F.col("_sx")
    v = (F.col("_y") - F.col("_ymin")) / F.col("_sy")
    p = p.withColumn("_u", u).withColumn("_v", v)
    au, av = F.bround(F.col("_u"), 0), F.bround(F.col("_v"), 0)
    bu, bv = F.floor(F.col("_u")) + 0.5, F.floor(F.col("_v")) + 0.5
    da = (F.col("_u") - au) ** 2 + 3 * (F.col("_v") - av) ** 2
    db = (F.col("_u") - bu) ** 2 + 3 * (F.col("_v") - bv) ** 2
    pick_a = da < db
    p = p.withColumn("_cu", F.when(pick_a, au).otherwise(bu)).withColumn("_cv", F.when(pick_a, av).otherwise(bv))
    cells = p.groupBy("class", "_cu", "_cv", "_xmin", "_ymin", "_sx", "_sy").agg(F.count(F.lit(1)).alias("frames"))
    return cells.select("class", (2 * F.col("_cu")).cast("int").alias("col"), (2 * F.col("_cv")).cast("int").alias("row"),
                        (F.col("_xmin") + F.col("_cu") * F.col("_sx")).alias("center_x"),
                        (F.col("_ymin") + F.col("_cv") * F.col("_sy")).alias("center_y"), "frames")


# ---------------------------------------------------------------- kernel density

KDE_SCHEMA = "variable string, class int, point int, partial double"


def _kde_partials(params: dict, grid_points: int):
    """mapInPandas body: per-partition kernel sums on each group's grid."""
    def run(batches):
        for pdf in batches:
            out = []
            for (var, cls), g in pdf.groupby(["variable", "class"], sort=False):
                key = (var, int(cls))
                if key not in params:
                    continue
                lo, hi, h = params[key]
                grid = np.linspace(lo, hi, grid_points)
                acc = np.zeros(grid_points)
                xs, ws = g["x"].to_numpy(float), g["w"].to_numpy(float)
                for i in range(0, len(xs), 2048):
                    d = (grid[:, None] - xs[None, i:i + 2048]) / h
                    acc += np.exp(-0.5 * d * d) @ ws[i:i + 2048]
                out.append(pd.DataFrame({"variable": var, "class": int(cls), "point": np.arange(grid_points),
                                         "partial": acc}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def kde_parameters(long: DataFrame) -> dict:
    """Per (variable, class): grid ends and Scott bandwidth; classes without spread are left out."""
    stats = long.groupBy("variable", "class").agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    params = {}
    for r in stats:
        if r["n"] < 2 or not r["s"] or r["s"] <= 0:
            continue
        rng = r["hi"] - r["lo"]
        h = r["s"] * r["n"] ** (-0.2)
        params[(r["variable"], int(r["class"]))] = (r["lo"] - rng / 2, r["hi"] + rng / 2, h, r["n"])
    return params


def _density(points: DataFrame, params: dict, grid_points: int) -> DataFrame:
    spark = points.sparkSession
    slim = {k: v[:3] for k, v in params.items()}
    partial = points.mapInPandas(_kde_partials(slim, grid_points), KDE_SCHEMA)
    sums = partial.groupBy("variable", "class", "point").agg(F.sum("partial").alias("_s"))
    rows = [(var, cls, lo, hi, h, n) for (var, cls), (lo, hi, h, n) in params.items()]
    meta = spark.createDataFrame(rows, "variable string, class int, _lo double, _hi double, _h double, _n long")
    step = (F.col("_hi") - F.col("_lo")) / (grid_points - 1)
    x = F.when(F.col("point") == grid_points - 1, F.col("_hi")).otherwise(F.col("_lo") + F.col("point") * step)
    dens = F.col("_s") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    # One row per (variable, class): bounded.
    return sums.join(F.broadcast(meta), on=["variable", "class"]).select(
        "variable", "class", "point", x.alias("x"), dens.alias("density"))


def long_values(df: DataFrame, variables: dict[str, Column], by: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(name).alias("variable"), expr.cast("double").alias("x"))
                    for name, expr in variables.items()])
    return (df.select(F.col(by).cast("int").alias("class"), F.explode(arr).alias("s"))
            .select(F.col("s.variable").alias("variable"), "class", F.col("s.x").alias("x"))
            .where(F.col("x").isNotNull() & F.col("class").isNotNull()))


def kernel_density(df: DataFrame, variables: dict[str, Column], by: str, grid_points: int = 1000) -> DataFrame:
    """Exact Gaussian KDE per variable and class on a grid of ``grid_points``.

    Equal values are counted first, so ties cost one kernel; the kernel sums
    run in NumPy inside each task and are added up by a final aggregate.
    Output: variable, class, point, x, density.
    """
    long = long_values(df, variables, by)
    params = kde_parameters(long)
    points = long.groupBy("variable", "class", "x").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _density(points, params, grid_points)


def approximate_kernel_density(df: DataFrame, variables: dict[str, Column], by: str, grid_points: int = 1000,
                               bins_per_bandwidth: int = 64) -> DataFrame:
    """KDE from linearly binned values: each value splits its weight between the two nearest bin centres.

    With bin width d = h / bins_per_bandwidth, every density differs from
    the exact one by at most d^2 / (8 h^3 sqrt(2 pi)), i.e. about
    1 / (8 x 64^2 x sqrt(2 pi) x h): far below 1% of any peak density.
    The kernel sums then cost (range / d) points per group, whatever the rows.
    """
    long = long_values(df, variables, by)
    params = kde_parameters(long)
    spark = df.sparkSession
    rows = [(var, cls, lo, h / bins_per_bandwidth) for (var, cls), (lo, hi, h, n) in params.items()]
    meta = spark.createDataFrame(rows, "variable string, class int, _a double, _d double")
    t = (F.col("x") - F.col("_a")) / F.col("_d")
    j = F.floor(t)
    f = t - j
    parts = F.array(F.struct(j.alias("j"), (1 - f).alias("w")), F.struct((j + 1).alias("j"), f.alias("w")))
    binned = (long.join(F.broadcast(meta), on=["variable", "class"])
              .select("variable", "class", "_a", "_d", F.explode(parts).alias("p"))
              .groupBy("variable", "class", "_a", "_d", F.col("p.j").alias("j")).agg(F.sum("p.w").alias("w")))
    points = binned.select("variable", "class", (F.col("_a") + F.col("j") * F.col("_d")).alias("x"), "w")
    return _density(points, params, grid_points)


# ---------------------------------------------------------------- boxes

def box_stats(values: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """n, quartiles (linear interpolation) and whiskers per group.

    whisker_low is the smallest value >= q1 - 1.5 iqr, but at most q1;
    whisker_high the largest value <= q3 + 1.5 iqr, but at least q3.
    """
    by = list(by)
    vals = values.where(F.col(value).isNotNull())
    q = quantiles.exact_quantiles(vals, by, value, [0.25, 0.5, 0.75])
    quart = q.groupBy(*by).agg(*[F.max(F.when(F.col("p") == p, F.col(value))).alias(n)
                                 for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("_flo", F.col("q1") - 1.5 * iqr).withColumn("_fhi", F.col("q3") + 1.5 * iqr)
    # One row per group: bounded.
    j = vals.join(F.broadcast(fences), on=by)
    w = j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col(value) >= F.col("_flo"), F.col(value))).alias("_wl"),
        F.max(F.when(F.col(value) <= F.col("_fhi"), F.col(value))).alias("_wh"))
    return fences.join(w, on=by).select(
        *by, "n", "q1", "median", "q3", F.least("_wl", "q1").alias("whisker_low"),
        F.greatest("_wh", "q3").alias("whisker_high"))


def box_outliers(values: DataFrame, stats: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Rows of ``values`` beyond their group's whiskers."""
    fences = stats.select(*by, "whisker_low", "whisker_high")
    return (values.join(F.broadcast(fences), on=list(by))
            .where((F.col(value) < F.col("whisker_low")) | (F.col(value) > F.col("whisker_high")))
            .drop("whisker_low", "whisker_high"))


# ---------------------------------------------------------------- features

def feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """n, nulls, min, max, mean, sample stddev (NULL if n < 2) and quartiles per feature."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in features:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"),
                             (F.col("_rows") - F.col(f"{c}__n")).alias("nulls"),
                             F.col(f"{c}__min").cast("double").alias("min"),
                             F.col(f"{c}__max").cast("double").alias("max"),
                             F.col(f"{c}__mean").alias("mean"),
                             F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev")) for c in features])
    stats = wide.select(F.explode(arr).alias("s")).select("s.*")
    quartiles = [(c, *found) for c, found in quantiles.column_quantiles(df, features, [0.25, 0.5, 0.75]).items()]
    quart = df.sparkSession.createDataFrame(quartiles, "feature string, q1 double, median double, q3 double")
    return stats.join(quart, on="feature", how="left").select(
        "feature", "n", "nulls", "min", "max", "mean", "stddev", "q1", "median", "q3")


MOMENT_SCHEMA = "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double"


def _moments(columns: list[str], shift: list[float]):
    """mapInPandas body: pairwise-complete moment sums of every column pair (i <= j) per batch."""
    k = len(columns)
    iu, ju = np.triu_indices(k)

    def run(batches):
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan) - np.asarray(shift)
            m = (~np.isnan(x)).astype(float)
            z = np.where(m > 0, x, 0.0)
            n = m.T @ m
            s = z.T @ m          # s[i, j]: sum of column i over rows where j is present
            q = (z * z).T @ m
            p = z.T @ z
            yield pd.DataFrame({"i": iu, "j": ju, "n": n[iu, ju], "sa": s[iu, ju], "sb": s[ju, iu],
                                "saa": q[iu, ju], "sbb": q[ju, iu], "sab": p[iu, ju]})
    return run


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(a, b, n, correlation) for every pair a <= b over rows where both are non-NULL.

    Each task reduces its rows to moment sums per pair with NumPy matrix
    products; Spark adds the partial sums (one small shuffle) and forms the
    Pearson coefficient. Columns are shifted by their means first, which
    leaves correlations unchanged and keeps the sums well conditioned. The
    coefficient is NULL when n < 2 or either column has no spread there.
    """
    cols = list(columns)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    slim = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    parts = slim.mapInPandas(_moments(cols, shift), MOMENT_SCHEMA)
    sums = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    va = F.col("n") * F.col("saa") - F.col("sa") * F.col("sa")
    vb = F.col("n") * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = F.col("n") * F.col("sab") - F.col("sa") * F.col("sb")
    spread = (va > 1e-12 * F.col("n") * F.col("saa")) & (vb > 1e-12 * F.col("n") * F.col("sbb"))
    names = F.lit(cols)
    r = F.when((F.col("n") >= 2) & spread, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    return sums.select(F.element_at(names, F.col("i") + 1).alias("a"), F.element_at(names, F.col("j") + 1).alias("b"),
                       F.col("n").cast("long").alias("n"), r.alias("correlation"))


def label_correlation(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(feature, n, correlation) with the label; NULL when n < 2 or either side has no spread."""
    pairs = pairwise_correlations(df.withColumn("_label", F.col(label).cast("double")), [*features, "_label"])
    return pairs.where(F.col("b") == "_label").where(F.col("a") != "_label").select(
        F.col("a").alias("feature"), "n", "correlation")


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, n, correlation) for every ordered pair, diagonal included."""
    pairs = pairwise_correlations(df, features)
    mirrored = pairs.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n",
                                                            "correlation")
    return pairs.unionByName(mirrored).select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "n",
                                              "correlation")
