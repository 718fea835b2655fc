"""Class-weighted decision tree and L2 logistic regression on MLlib.

Tree. A weighted Gini tree for a 0/1 label picks the same splits as a
weighted variance (regression) tree, since for two classes Gini = 2 x
variance. MLlib's regression tree is used because its classifier merges
sibling leaves that predict the same class, which changes probabilities.
Each leaf's regression prediction is the weighted positive share, i.e. the
class probability. MLlib has no "rows needed to split" rule, so the fitted
node table is cut below every node with fewer rows than that. The node
table is small (at most 2^(depth+1) - 1 nodes); scoring walks it with NumPy,
a batch of rows at a time and one step per level.

Logistic regression. Minimising C x sum(w x logloss) + 0.5 x |beta|^2 with
a free intercept is MLlib's objective (1 / sum(w)) x sum(w x logloss) +
regParam / 2 x |beta|^2 scaled by C x sum(w), with regParam = 1 / (C x
sum(w)); standardisation inside MLlib is off, inputs come pre-scaled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..session import scratch_path


@dataclass
class Node:
    node_id: int
    parent_id: int | None
    depth: int
    feature: str | None
    threshold: float | None
    rows: int
    weight: float
    probability: float
    left: int | None = None
    right: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def gini(self) -> float:
        p = self.probability
        return 2.0 * p * (1.0 - p)


NODE_SCHEMA = ("node_id int, parent_id int, depth int, is_leaf boolean, feature string, threshold double, "
               "rows bigint, weight double, positive_probability double")


@dataclass
class TreeModel:
    """A fitted tree as its node table, numbered depth-first from 0 at the root."""

    features: list[str]
    nodes: list[Node] = field(default_factory=list)

    def truncated(self, max_depth: int) -> TreeModel:
        """The same tree cut to ``max_depth``: the tree a fit with that depth grows."""
        keep: list[Node] = []
        renumber: dict[int, int] = {}

        def visit(nid: int, parent: int | None) -> int:
            n = self.nodes[nid]
            new_id = len(keep)
            renumber[nid] = new_id
            leaf = n.is_leaf or n.depth >= max_depth
            keep.append(Node(new_id, parent, n.depth, None if leaf else n.feature, None if leaf else n.threshold,
                             n.rows, n.weight, n.probability))
            if not leaf:
                keep[new_id].left = visit(n.left, new_id)
                keep[new_id].right = visit(n.right, new_id)
            return new_id

        visit(0, None)
        return TreeModel(self.features, keep)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(n.node_id, n.parent_id, n.depth, n.is_leaf, n.feature, n.threshold, n.rows, n.weight,
                 n.probability) for n in self.nodes]
        return spark.createDataFrame(rows, NODE_SCHEMA)

    def leaf_id(self, replaced: Mapping[str, Column] | None = None) -> Column:
        """Node id of the leaf a row reaches; rows go left when value <= threshold.

        ``replaced`` names features that are read from elsewhere.
        """
        return self._walk("int", range(len(self.nodes)), replaced)

    def probability(self, replaced: Mapping[str, Column] | None = None) -> Column:
        """Positive probability of the leaf a row reaches."""
        return self._walk("double", [float(n.probability) for n in self.nodes], replaced)

    def _walk(self, kind: str, results: Sequence[float], replaced: Mapping[str, Column] | None) -> Column:
        """The result of the leaf each row reaches. A batch of rows takes each level of the tree in one step."""
        used = sorted({n.feature for n in self.nodes if not n.is_leaf})
        if not used:
            return F.lit(results[0]).cast(kind)
        feature = np.array([0 if n.is_leaf else used.index(n.feature) for n in self.nodes])
        threshold = np.array([0.0 if n.is_leaf else n.threshold for n in self.nodes])
        left = np.array([n.node_id if n.is_leaf else n.left for n in self.nodes])
        right = np.array([n.node_id if n.is_leaf else n.right for n in self.nodes])
        depth, of_leaf = max(n.depth for n in self.nodes), np.array(results)

        @F.arrow_udf(kind)
        def walk(*columns: pa.Array) -> pa.Array:
            values = np.stack([c.to_numpy(zero_copy_only=False) for c in columns])
            rows, node = np.arange(values.shape[1]), np.zeros(values.shape[1], np.int64)
            for _ in range(depth):
                node = np.where(values[feature[node], rows] <= threshold[node], left[node], right[node])
            return pa.array(of_leaf[node])

        return walk(*[(replaced or {}).get(f, F.col(f)).cast("double") for f in used])

    def importances(self) -> dict[str, float]:
        """Each feature's share of the total weighted Gini decrease; unused features get 0."""
        dec = {f: 0.0 for f in self.features}
        for n in self.nodes:
            if not n.is_leaf:
                left, right = self.nodes[n.left], self.nodes[n.right]
                dec[n.feature] += n.weight * n.gini - left.weight * left.gini - right.weight * right.gini
        total = sum(dec.values())
        return {f: (v / total if total > 0 else 0.0) for f, v in dec.items()}


def assemble(df: DataFrame, features: Sequence[str], out: str = "_features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class BalancedTree:
    """Estimator for the class-weighted Gini tree with the usual stopping rules.

    ``max_bins`` bounds the candidate thresholds MLlib tries per feature. Up to
    65,536 rows, features with fewer distinct values are split at their
    midpoints; beyond that, MLlib takes the thresholds from a sample of rows.
    """

    features: Sequence[str] = preset.MODEL_INPUTS
    max_depth: int = preset.TREE_MAX_DEPTH
    min_split: int = preset.TREE_MIN_SPLIT
    min_leaf: int = preset.TREE_MIN_LEAF
    max_bins: int = 256
    seed: int = preset.SEED

    def fit(self, df: DataFrame, label: str = "label", weight: str = "weight") -> TreeModel:
        spark = df.sparkSession
        data = assemble(df.select(*self.features, F.col(label).cast("double").alias("_y"), weight), self.features)
        est = DecisionTreeRegressor(featuresCol="_features", labelCol="_y", weightCol=weight,
                                    maxDepth=self.max_depth, minInstancesPerNode=self.min_leaf,
                                    maxBins=self.max_bins, seed=self.seed, maxMemoryInMB=512)
        model = est.fit(data)
        path = scratch_path(spark, "tree")
        model.write().save(path)
        # The saved node table is bounded by 2^(maxDepth+1) - 1 rows.
        raw = {r["id"]: r for r in spark.read.parquet(f"{path}/data").collect()}
        return self._from_raw(raw)

    def _from_raw(self, raw: dict) -> TreeModel:
        nodes: list[Node] = []
        features = list(self.features)

        def visit(rid: int, parent: int | None, depth: int) -> int:
            r = raw[rid]
            stats = r["impurityStats"]
            w = float(stats[0])
            prob = float(stats[1]) / w if w > 0 else 0.0
            nid = len(nodes)
            split = r["leftChild"] >= 0 and r["rawCount"] >= self.min_split
            nodes.append(Node(nid, parent, depth, features[r["split"]["featureIndex"]] if split else None,
                              float(r["split"]["leftCategoriesOrThreshold"][0]) if split else None,
                              int(r["rawCount"]), w, prob))
            if split:
                nodes[nid].left = visit(r["leftChild"], nid, depth + 1)
                nodes[nid].right = visit(r["rightChild"], nid, depth + 1)
            return nid

        root = min(raw)
        visit(root, None, 0)
        return TreeModel(features, nodes)


@dataclass
class LogisticModel:
    features: list[str]
    intercept: float
    coefficients: dict[str, float]

    def margin(self) -> Column:
        m = F.lit(self.intercept)
        for f in self.features:
            m = m + F.lit(self.coefficients[f]) * F.col(f)
        return m

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept)] + [(f, self.coefficients[f]) for f in self.features]
        return spark.createDataFrame(rows, "term string, coefficient double")


@dataclass
class BalancedLogistic:
    """Estimator for class-weighted L2 logistic regression with inverse strength C."""

    features: Sequence[str] = preset.MODEL_INPUTS
    c: float = preset.LOGISTIC_C
    max_iter: int = preset.LOGISTIC_MAX_ITER
    tol: float = 1e-10

    def fit(self, df: DataFrame, label: str = "label", weight: str = "weight") -> LogisticModel:
        total_weight = df.agg(F.sum(weight)).first()[0]
        data = assemble(df.select(*self.features, F.col(label).cast("double").alias("_y"), weight), self.features)
        est = LogisticRegression(featuresCol="_features", labelCol="_y", weightCol=weight,
                                 regParam=1.0 / (self.c * total_weight), elasticNetParam=0.0,
                                 standardization=False, fitIntercept=True, maxIter=self.max_iter, tol=self.tol,
                                 family="binomial")
        model = est.fit(data)
        coefs = model.coefficients.toArray().tolist()
        return LogisticModel(list(self.features), float(model.intercept),
                             {f: float(v) for f, v in zip(self.features, coefs, strict=True)})


def with_prediction(df: DataFrame, probability: Column, prob_col: str = "probability",
                    pred_col: str = "prediction") -> DataFrame:
    """Add the positive probability and the class (1 when the probability exceeds 0.5)."""
    return df.withColumn(prob_col, probability).withColumn(pred_col, (F.col(prob_col) > 0.5).cast("int"))
