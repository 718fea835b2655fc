"""Chances of several outcomes that exclude each other, fitted without class weights.

A softmax regression gives them. How far it may move away from the outcomes'
plain shares is chosen on groups of rows that the trial fits have not seen:
rows of one group are alike, so a fit that looks good on rows of its own groups
can be worse than the shares on new ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .models import assemble

#: Penalties tried on the squared coefficients. The last one leaves little but the shares.
PENALTIES = (0.0003, 0.003, 0.03, 0.3, 10.0)


@dataclass
class OutcomeModel:
    """A softmax regression over the outcomes that had rows, or the only one of them."""

    inputs: list[str]
    outcomes: list[str]
    regression: LogisticRegressionModel | None

    def chances(self, df: DataFrame, names: Sequence[str], prefix: str = "prob_") -> DataFrame:
        """Add each named outcome's chance; one that had no rows gets 0, and together they are 1."""
        if self.regression is None:
            return df.withColumns({prefix + name: F.lit(float(name in self.outcomes)) for name in names})
        scored = self.regression.transform(assemble(df, self.inputs)).withColumn("_chances", vector_to_array("probability"))
        found = {name: F.col("_chances")[at] for at, name in enumerate(self.outcomes)}
        return scored.select(*df.columns, *[found.get(name, F.lit(0.0)).alias(prefix + name) for name in names])


def _regression(penalty: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="_features", labelCol="_y", family="multinomial", regParam=penalty, standardization=False, maxIter=100)


def _best_penalty(data: DataFrame, outcomes: int, penalties: Sequence[float]) -> float:
    """The penalty with the smallest mean -ln(chance of what happened) on the rows held out."""
    seen, unseen = data.where("not _held_out"), data.where("_held_out")
    if seen.select("_y").distinct().count() < outcomes or unseen.isEmpty():
        return max(penalties)
    happened = vector_to_array("probability")[F.col("_y").cast("int")]
    losses = {p: _regression(p).fit(seen).transform(unseen).agg(F.avg(-F.ln(happened))).first()[0] for p in penalties}
    return min(losses, key=losses.get)


def fit_outcomes(df: DataFrame, inputs: Sequence[str], outcome: str, held_out: Column, penalties: Sequence[float] = PENALTIES) -> OutcomeModel:
    """Fit the chances of the outcome from scaled inputs without NULLs.

    Rows without an outcome are left out. ``held_out`` marks the groups of rows
    on which the penalty is chosen; the model then learns from all rows.
    """
    df = df.where(F.col(outcome).isNotNull())
    outcomes = sorted(r[0] for r in df.select(outcome).distinct().collect())
    if not outcomes:
        raise ValueError("no row has an outcome to learn from")
    if len(outcomes) == 1:
        return OutcomeModel(list(inputs), outcomes, None)
    number = F.array_position(F.array(*map(F.lit, outcomes)), F.col(outcome)) - 1
    data = assemble(df.select(*inputs, number.cast("double").alias("_y"), held_out.alias("_held_out")), inputs)
    data = checkpointed(data.select("_features", "_y", "_held_out"))
    return OutcomeModel(list(inputs), outcomes, _regression(_best_penalty(data, len(outcomes), penalties)).fit(data))
