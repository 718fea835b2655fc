"""The modelling run: sample, features, imputation, split, fits and scores.

``prepare`` builds the one table every modelling result starts from and
stores it by column in the shared checkpoint folder, so the dozen fits that
follow reread it rather than its lineage, and counting labels reads labels only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import features, sampling
from ..operators.models import BalancedLogistic, BalancedTree, LogisticModel, TreeModel
from ..operators.prep import MedianImputer, PopulationScaler, balanced_weights
from ..session import stored
from ..sources import frames as frame_source

INPUTS = list(preset.MODEL_INPUTS)


def labelled_inputs(spark: SparkSession, data_dir: str, target: str = preset.TARGET) -> DataFrame:
    """frame_id, the 28 model inputs (NULLs kept) and label, over the valid frames."""
    return features.model_inputs(frame_source.valid_frames(spark, data_dir), label=target)


def fit_partitions(spark: SparkSession, rows: int, small: int = 8_000, large: int = 1_000_000) -> int:
    """Partitions for a table that many fits will read.

    Small tables get about ``small`` rows per partition (each MLlib iteration
    is one job, so idle tasks only add scheduling); large ones at least the
    session's parallelism and at most about ``large`` rows per partition.
    """
    by_small = max(1, -(-rows // small))
    by_large = max(spark.sparkContext.defaultParallelism, -(-rows // large))
    return min(by_small, by_large)


@dataclass
class Prepared:
    """frame_id, imputed inputs, label, split and fold, with the fitted medians."""

    table: DataFrame
    imputer: MedianImputer
    rows: int
    inputs: list[str]


def prepare_frames(frames: DataFrame, sample_size: int | None = preset.SAMPLE_SIZE, seed: int = preset.SEED,
                   target: str = preset.TARGET, test_share: float = preset.TEST_SHARE, k: int | None = preset.CV_FOLDS,
                   medians_from: str = "sample", inputs: Sequence[str] = INPUTS) -> Prepared:
    """Sample valid frames (all if fewer), impute, then mark the split and the folds.

    ``medians_from`` is 'sample' (medians over the whole sample) or 'train'
    (over the training rows only); ``k=None`` skips the folds. The marked
    table is hash-partitioned on frame_id (``fit_partitions``) and
    stored once; every fit reads that table.
    """
    spark, inputs = frames.sparkSession, list(inputs)
    unknown = set(inputs) - set(frames.columns) - set(preset.DERIVED_FEATURES)
    if unknown:
        raise ValueError(f"unknown model inputs: {sorted(unknown)}")
    # Counting, drawing and marking read a few columns of this table again and again.
    df = stored(features.model_inputs(frames, label=target, inputs=inputs), "model_inputs")
    counts = sampling.class_counts(df, "label")
    if sample_size is not None:
        df, counts = sampling.draw_or_all(df, "label", preset.FRAME_KEY, sample_size, seed, counts=counts)
    marked = sampling.stratified_split(df, "label", preset.FRAME_KEY, test_share, seed, counts=counts)
    if k:
        marked = sampling.stratified_folds(marked, "label", preset.FRAME_KEY, k, seed, counts=counts)
    rows = int(sum(counts.values()))
    marked = stored(marked.repartition(fit_partitions(spark, rows), preset.FRAME_KEY), "marked_inputs")
    fit_rows = marked.where(F.col("split") == "train") if medians_from == "train" else marked
    imputer = MedianImputer.fit(fit_rows, inputs)
    return Prepared(imputer.transform(marked), imputer, rows, inputs)


def prepare(spark: SparkSession, data_dir: str, **options) -> Prepared:
    """``prepare_frames`` of the folder's valid frames."""
    return prepare_frames(frame_source.valid_frames(spark, data_dir), **options)


@dataclass
class Fitted:
    tree: TreeModel
    scaler: PopulationScaler
    logistic: LogisticModel


def fit_models(prepared: Prepared, tree: BalancedTree | None = None,
               logistic: BalancedLogistic | None = None) -> Fitted:
    """Fit both models on the training rows: the tree unscaled, the logistic model on z-scores."""
    train = prepared.table.where(F.col("split") == "train")
    tree_model = (tree or BalancedTree(prepared.inputs)).fit(balanced_weights(train, "label"))
    scaler = PopulationScaler.fit(train, prepared.inputs)
    logit = (logistic or BalancedLogistic(prepared.inputs)).fit(balanced_weights(scaler.transform(train), "label"))
    return Fitted(tree_model, scaler, logit)


def logistic_margin(fitted: Fitted) -> Column:
    """The logistic model's log-odds from unscaled inputs."""
    margin = F.lit(fitted.logistic.intercept)
    for c, coefficient in fitted.logistic.coefficients.items():
        scaled = (F.col(c) - F.lit(fitted.scaler.means[c])) / F.lit(fitted.scaler.scales[c])
        margin = margin + F.lit(coefficient) * scaled
    return margin


def logistic_probability(fitted: Fitted) -> Column:
    """The logistic model's probability from unscaled inputs."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logistic_margin(fitted)))


def changed_logistic_probability(fitted: Fitted, margin: str, c: str, value: Column) -> Column:
    """The logistic model's probability if input ``c`` had another value, from the column of the row's log-odds."""
    step = F.lit(fitted.logistic.coefficients[c] / fitted.scaler.scales[c]) * (value - F.col(c))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col(margin) + step)))


def score_both(df: DataFrame, fitted: Fitted) -> DataFrame:
    """Tree and logistic probability and prediction on rows holding the imputed inputs."""
    return (df.withColumn("tree_probability", fitted.tree.probability())
            .withColumn("tree_prediction", (F.col("tree_probability") > 0.5).cast("int"))
            .withColumn("logistic_probability", logistic_probability(fitted))
            .withColumn("logistic_prediction", (F.col("logistic_probability") > 0.5).cast("int")))


def holdout_scores(prepared: Prepared, fitted: Fitted, keep: Sequence[str] = ()) -> DataFrame:
    """Long table of test-row scores: model, frame_id, columns to keep, label, probability, prediction."""
    test = score_both(prepared.table.where(F.col("split") == "test"), fitted)
    tree, logit = (test.select(F.lit(model).alias("model"), "frame_id", *keep, "label", F.col(f"{name}_probability").alias("probability"),
                               F.col(f"{name}_prediction").alias("prediction"))
                   for model, name in (("decision_tree", "tree"), ("logistic_regression", "logistic")))
    return tree.unionByName(logit)


# ---------------------------------------------------------------- saved models

def save_models(spark: SparkSession, prepared: Prepared, fitted: Fitted, path: str) -> str:
    """Write the fitted medians, scaler, tree nodes and logistic terms as four small tables."""
    prepared.imputer.table(spark).write.mode("overwrite").parquet(f"{path}/medians")
    fitted.scaler.table(spark).write.mode("overwrite").parquet(f"{path}/scaler")
    tree_nodes_table(spark, fitted.tree).write.mode("overwrite").parquet(f"{path}/tree")
    fitted.logistic.table(spark).write.mode("overwrite").parquet(f"{path}/logistic")
    return path


def tree_nodes_table(spark: SparkSession, tree: TreeModel) -> DataFrame:
    rows = [(n.node_id, n.parent_id, n.depth, n.feature, n.threshold, n.rows, n.weight, n.probability, n.left, n.right)
            for n in tree.nodes]
    return spark.createDataFrame(rows, "node_id int, parent_id int, depth int, feature string, threshold double, "
                                       "rows bigint, weight double, probability double, left int, right int")


def load_models(spark: SparkSession, path: str) -> tuple[MedianImputer, Fitted]:
    """Read what ``save_models`` wrote; the tables are small (one row per input or node)."""
    from ..operators.models import Node

    medians = {r["feature"]: r["median"] for r in spark.read.parquet(f"{path}/medians").collect()}
    inputs = list(medians)
    sc = spark.read.parquet(f"{path}/scaler").collect()
    scaler = PopulationScaler({r["feature"]: r["mean"] for r in sc}, {r["feature"]: r["scale"] for r in sc})
    nodes = sorted(spark.read.parquet(f"{path}/tree").collect(), key=lambda r: r["node_id"])
    tree = TreeModel(inputs, [Node(r["node_id"], r["parent_id"], r["depth"], r["feature"], r["threshold"], r["rows"],
                                   r["weight"], r["probability"], r["left"], r["right"]) for r in nodes])
    terms = {r["term"]: r["coefficient"] for r in spark.read.parquet(f"{path}/logistic").collect()}
    logit = LogisticModel(inputs, terms["intercept"], {c: terms[c] for c in inputs})
    return MedianImputer(medians), Fitted(tree, scaler, logit)


def score_frames(frames_df: DataFrame, imputer: MedianImputer, fitted: Fitted) -> DataFrame:
    """Scores of frames from their raw columns: derive, impute with the fitted medians, apply both models."""
    inputs = imputer.transform(features.model_inputs(frames_df, inputs=list(imputer.medians)))
    return score_both(inputs, fitted).select("frame_id", "tree_probability", "tree_prediction",
                                             "logistic_probability", "logistic_prediction")
