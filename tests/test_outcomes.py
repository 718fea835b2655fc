"""Chances of several outcomes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.operators import outcomes
from rarecast.sources import frames

NAMES = ("A", "B", "none")


def test_chances_follow_the_softmax(spark):
    """Made-up rows whose true chances are known: the model finds them; one outcome never happens."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=6000)
    true = 1 / (1 + np.exp(-(1.5 * x - 1)))
    rows = [(int(i), float(v), "A" if rng.random() < p else "none") for i, (v, p) in enumerate(zip(x, true))]
    df = spark.createDataFrame([*rows, (-1, 0.0, None)], "id int, x double, outcome string").repartition(4)
    model = outcomes.fit_outcomes(df, ["x"], "outcome", F.col("id") % 5 == 0)
    found = model.chances(df, NAMES).toPandas().set_index("id")
    assert len(found) == 6001 and (found.prob_B == 0).all()
    assert (found.prob_A + found.prob_none).sub(1).abs().max() < 1e-9
    assert np.abs(found.prob_A.loc[range(6000)].to_numpy() - true).max() < 0.06


def test_noise_leaves_the_shares(spark):
    """Inputs that differ by group but say nothing about new groups must not move the chances much."""
    rng = np.random.default_rng(6)
    rows = [(g, *map(float, rng.normal(size=8)), NAMES[rng.choice(3, p=[0.2, 0.2, 0.6])]) for g in range(30)]
    inputs = [f"x{i}" for i in range(8)]
    df = spark.createDataFrame([r for r in rows for _ in range(20)], "g int, " + ", ".join(f"{c} double" for c in inputs) + ", outcome string")
    found = outcomes.fit_outcomes(df, inputs, "outcome", F.col("g") % 5 == 0).chances(df, NAMES).toPandas()
    shares = df.toPandas().outcome.value_counts(normalize=True)
    assert all(np.abs(found[f"prob_{n}"] - shares.get(n, 0)).max() < 0.1 for n in NAMES)


def test_single_and_missing_outcomes(spark):
    df = spark.createDataFrame([(1.0, "B"), (2.0, "B")], "x double, outcome string")
    row = outcomes.fit_outcomes(df, ["x"], "outcome", F.lit(False)).chances(df, NAMES).first()
    assert (row.prob_A, row.prob_B, row.prob_none) == (0, 1, 0)
    with pytest.raises(ValueError):
        outcomes.fit_outcomes(df.where("x > 5"), ["x"], "outcome", F.lit(False))
