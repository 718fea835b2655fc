"""Model preparation: median imputation, population-deviation scaling, class weights.

Each fit is one distributed aggregate whose result (one or two numbers per
column) comes back to the driver; applying it is a projection with literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import quantiles
from .sampling import class_counts


@dataclass
class MedianImputer:
    """Fills NULLs of each column with the column's exact median over the fit rows."""

    medians: dict

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MedianImputer:
        medians = {c: median for c, (median,) in quantiles.column_quantiles(df, columns, [0.5]).items()}
        missing = [c for c in columns if medians[c] is None]
        if missing:
            raise ValueError(f"no values to take a median of in: {', '.join(missing)}")
        return cls({c: float(medians[c]) for c in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in self.medians.items()})

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, v) for c, v in self.medians.items()], "feature string, median double")


@dataclass
class PopulationScaler:
    """z = (x - mean) / scale with the population deviation; scale 1 for a constant column."""

    means: dict
    scales: dict

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> PopulationScaler:
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
        row = df.agg(*aggs).first()
        means = {c: float(row[f"{c}__m"]) for c in columns}
        scales = {}
        for c in columns:
            s = row[f"{c}__s"]
            scales[c] = 1.0 if s is None or s == 0 else float(s)
        return cls(means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c]) for c in self.means})

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, self.means[c], self.scales[c]) for c in self.means],
                                     "feature string, mean double, scale double")


def balanced_class_weights(counts: Mapping) -> dict:
    """weight_c = N / (K x N_c): every class carries the same total weight."""
    total, k = sum(counts.values()), len(counts)
    return {c: total / (k * n) for c, n in counts.items() if n}


def balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Add the class-balancing weight of each row's label."""
    weights = balanced_class_weights(class_counts(df, label))
    expr = None
    for c, w in weights.items():
        expr = (F.when(F.col(label) == c, F.lit(w)) if expr is None else expr.when(F.col(label) == c, F.lit(w)))
    return df.withColumn(weight_col, expr)
