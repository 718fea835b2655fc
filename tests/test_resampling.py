"""Bootstrap by match and exchanged inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.operators import metrics
from rarecast.operators.models import LogisticModel, Node, TreeModel
from rarecast.operators.prep import PopulationScaler
from rarecast.plans import modeling

SCORES = "model string, match_id bigint, label int, probability double, prediction int"


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """The share of pairs that the scores put in the right order, ties counting half."""
    positive, negative = scores[labels == 1][:, None], scores[labels == 0]
    return float(((positive > negative) + (positive == negative) / 2).mean())


def drawn_scores(rng: np.random.Generator, matches: int) -> list[tuple]:
    """Made-up scores of matches that are easy or hard as a whole."""
    rows = []
    for match in range(matches):
        ease = rng.normal(0.8, 0.5)
        for label in rng.integers(0, 2, 20):
            p = float(1 / (1 + np.exp(-rng.normal((2 * label - 1) * ease))))
            rows.append(("m", match, int(label), p, int(p > 0.5)))
    return rows


def test_scores_with_one_input_from_elsewhere(spark):
    """Trees are walked in batches, and a changed input only moves the log-odds; both equal scoring the changed row."""
    nodes = [Node(0, None, 0, "a", 0.5, 9, 9.0, 0.4, 1, 2), Node(1, 0, 1, None, None, 4, 4.0, 0.1),
             Node(2, 0, 1, "b", 2.0, 5, 5.0, 0.6, 3, 4), Node(3, 2, 2, None, None, 2, 2.0, 0.3), Node(4, 2, 2, None, None, 3, 3.0, 0.9)]
    scaler = PopulationScaler({"a": 0.2, "b": 1.0}, {"a": 2.0, "b": 0.5})
    fitted = modeling.Fitted(TreeModel(["a", "b"], nodes), scaler, LogisticModel(["a", "b"], 0.1, {"a": 1.5, "b": -0.7}))
    rows = spark.createDataFrame([(0.5, 3.0, 2.0), (0.6, 2.0, 2.1), (0.7, 2.5, 1.0), (None, 2.5, 2.0)], "a double, b double, c double")
    tree = rows.select(fitted.tree.probability(), fitted.tree.probability({"b": F.col("c")}), fitted.tree.leaf_id())
    assert [tuple(r) for r in tree.collect()] == [(0.1, 0.1, 1), (0.3, 0.9, 3), (0.9, 0.3, 4), (0.9, 0.3, 4)]
    assert "ArrowEvalPython" in tree._jdf.queryExecution().executedPlan().toString()

    known = rows.dropna().withColumn("margin", modeling.logistic_margin(fitted))
    moved = [r[0] for r in known.select(modeling.changed_logistic_probability(fitted, "margin", "b", F.col("c"))).collect()]
    assert moved == pytest.approx([r[0] for r in known.withColumn("b", F.col("c")).select(modeling.logistic_probability(fitted)).collect()], rel=1e-12)
