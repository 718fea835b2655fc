"""Modelling jobs: preparation tables, the two models, their evaluation and searches.

Every job reads the tables from ``data_dir`` and returns a DataFrame. Jobs
with written results (the end-to-end comparison, batch scoring, the export)
also take an output folder; without one they write under the session's
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import metrics, sampling, validation
from ..operators.models import BalancedLogistic, BalancedTree, with_prediction
from ..operators.prep import MedianImputer, PopulationScaler, balanced_weights
from ..session import checkpointed, scratch_path
from ..sources import frames as frame_source
from . import ingest, modeling
from .modeling import INPUTS

TREE_NAME, LOGISTIC_NAME = "decision_tree", "logistic_regression"
DEPTH_GRID = (2, 4, 6, 8, 10, 12)
C_GRID = (0.01, 0.1, 1.0, 10.0)
FEATURE_SETS = {
    "all": INPUTS,
    "no_event_time": [c for c in INPUTS if c != "event_time"],
    "raw": [c for c in INPUTS if c not in preset.DERIVED_FEATURES],
}


# ---------------------------------------------------------------- preparation

def _imputed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled frames with imputed inputs, stored once and partitioned by their number."""
    df = modeling.labelled_inputs(spark, data_dir)
    df = checkpointed(df.repartition(modeling.fit_partitions(spark, df.count()), preset.FRAME_KEY))
    return MedianImputer.fit(df, INPUTS).transform(df)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed_all(spark, data_dir).select("frame_id", *INPUTS, "label")


def median_impute_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    df = checkpointed(sampling.stratified_split(modeling.labelled_inputs(spark, data_dir), "label", preset.FRAME_KEY,
                                                preset.TEST_SHARE, preset.SEED))
    imputer = MedianImputer.fit(df.where(F.col("split") == "train"), INPUTS)
    return imputer.transform(df).select("frame_id", "split", *INPUTS, "label")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _imputed_all(spark, data_dir)
    return PopulationScaler.fit(df, INPUTS).transform(df).select("frame_id", *INPUTS)


def balanced_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = modeling.labelled_inputs(spark, data_dir).select("frame_id", "label")
    return balanced_weights(df, "label")


# ---------------------------------------------------------------- tree

def _holdout_tree(spark: SparkSession, data_dir: str):
    prepared = modeling.prepare(spark, data_dir, sample_size=None, k=None)
    train = prepared.table.where(F.col("split") == "train")
    return prepared, BalancedTree(INPUTS).fit(balanced_weights(train, "label"))


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tree = _holdout_tree(spark, data_dir)
    return tree.table(spark)


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, tree = _holdout_tree(spark, data_dir)
    return with_prediction(prepared.table, tree.probability()).select("frame_id", "split", "probability", "prediction")


def tree_nodes(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Nodes of depth 0 to 3 with split, share of training rows and class shares."""
    _, tree = _holdout_tree(spark, data_dir)
    nodes = tree.table(spark)
    root_rows = tree.nodes[0].rows
    return nodes.where(F.col("depth") <= max_depth).select(
        "node_id", "depth", "feature", "threshold", (F.col("rows") / F.lit(root_rows)).alias("share"),
        (1 - F.col("positive_probability")).alias("no_score_share"), F.col("positive_probability").alias("score_share"),
        F.when(F.col("positive_probability") > 0.5, F.lit(preset.CLASS_NAMES[1]))
        .otherwise(F.lit(preset.CLASS_NAMES[0])).alias("majority"))


def _importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tree = _holdout_tree(spark, data_dir)
    return spark.createDataFrame(list(tree.importances().items()), "feature string, importance double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _importance_table(spark, data_dir)


def top_features(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most important inputs; ties by name. The limit is the report itself."""
    imp = _importance_table(spark, data_dir).orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    ranked = imp.collect()
    return spark.createDataFrame([(i + 1, r["feature"], r["importance"]) for i, r in enumerate(ranked)],
                                 "rank int, feature string, importance double")


# ---------------------------------------------------------------- logistic

def _logistic_all(spark: SparkSession, data_dir: str):
    df = _imputed_all(spark, data_dir)
    scaled = PopulationScaler.fit(df, INPUTS).transform(df)
    return scaled, BalancedLogistic(INPUTS).fit(balanced_weights(scaled, "label"))


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _logistic_all(spark, data_dir)
    return model.table(spark)


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, model = _logistic_all(spark, data_dir)
    return with_prediction(scaled, model.probability()).select("frame_id", "probability", "prediction")


# ---------------------------------------------------------------- cross-validation

def model_scorers(inputs: Sequence[str], scaler: PopulationScaler | None) -> dict[str, validation.Scorer]:
    """Both models on these inputs; without a scaler, it is fitted on each fold's training part."""
    return {TREE_NAME: validation.tree_scorer(BalancedTree(inputs)),
            LOGISTIC_NAME: validation.logistic_scorer(BalancedLogistic(inputs), scaler)}


def _cv_folds(spark: SparkSession, data_dir: str, sample_size: int | None, refit_scaler: bool = False) -> DataFrame:
    """Accuracy per model and fold over all valid frames, or a stratified sample of ``sample_size`` of them."""
    table = modeling.prepare(spark, data_dir, sample_size=sample_size).table
    scaler = None if refit_scaler else PopulationScaler.fit(table.where(F.col("split") == "train"), INPUTS)
    return validation.cross_validate(table, model_scorers(INPUTS, scaler), range(1, preset.CV_FOLDS + 1))


def feature_set_comparison(spark: SparkSession, data_dir: str, feature_sets: dict[str, Sequence[str]] | None = None,
                           metric_names: Sequence[str] = ("accuracy", "roc_auc"), seed: int = preset.SEED) -> DataFrame:
    """Mean and deviation of each metric over the folds, per list of inputs and model.

    Shows what a model loses without some inputs, such as ``event_time``, which
    is unknown during play. All lists are compared on the same folds.
    """
    feature_sets = feature_sets or FEATURE_SETS
    validation.check_metrics(metric_names)
    every_input = list(dict.fromkeys(c for inputs in feature_sets.values() for c in inputs))
    prepared = modeling.prepare(spark, data_dir, sample_size=None, seed=seed, inputs=every_input)
    scaler = PopulationScaler.fit(prepared.table.where(F.col("split") == "train"), every_input)
    scorers = {(name, model): scorer for name, inputs in feature_sets.items()
               for model, scorer in model_scorers(list(inputs), scaler).items()}
    scores = validation.held_out_scores(prepared.table, scorers, ["feature_set", "model"], range(1, preset.CV_FOLDS + 1))
    sizes = F.create_map(*[F.lit(x) for name, inputs in feature_sets.items() for x in (name, len(inputs))])
    per_fold = validation.fold_metrics(scores.checkpoint(eager=True), ["feature_set", "model", "fold"], metric_names)
    return per_fold.groupBy("feature_set", "model", "metric").agg(
        F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("std_score")).select(
        "feature_set", "model", "metric", sizes[F.col("feature_set")].alias("feature_count"),
        F.lit(prepared.rows).cast("long").alias("rows"), "mean_score", "std_score")


def cross_validate(spark: SparkSession, data_dir: str, sample_size: int | None = None) -> DataFrame:
    return _cv_folds(spark, data_dir, sample_size)


def cross_validate_refit_scaler(spark: SparkSession, data_dir: str, sample_size: int | None = None) -> DataFrame:
    return _cv_folds(spark, data_dir, sample_size, refit_scaler=True)


def cv_summary(spark: SparkSession, data_dir: str, sample_size: int | None = None) -> DataFrame:
    return validation.cv_summary(_cv_folds(spark, data_dir, sample_size))


def cv_error_rates(spark: SparkSession, data_dir: str, sample_size: int | None = None) -> DataFrame:
    return validation.cv_error_rates(_cv_folds(spark, data_dir, sample_size))


def tree_depth_search(spark: SparkSession, data_dir: str, depths=DEPTH_GRID, sample_size: int | None = None) -> DataFrame:
    """Cross-validated accuracy per maximum depth.

    Greedy growth makes the depth-d tree the depth-d cut of a deeper tree,
    so each fold is fitted once at the largest depth and cut for the rest.
    """
    prepared = modeling.prepare(spark, data_dir, sample_size=sample_size)
    table = prepared.table

    def task(fold):
        def run():
            train, test = validation.fold_parts(table, fold)
            deep = BalancedTree(INPUTS, max_depth=max(depths)).fit(balanced_weights(train, "label"))
            scored = test.select("label", *[deep.truncated(d).probability().alias(f"depth_{d}") for d in depths])
            right = [F.avg(((F.col(f"depth_{d}") > 0.5).cast("int") == F.col("label")).cast("double")) for d in depths]
            return [(int(d), fold, float(share)) for d, share in zip(depths, scored.agg(*right).first(), strict=True)]
        return run

    done = validation.run_concurrently([task(f) for f in range(1, preset.CV_FOLDS + 1)], validation.fits_at_once(prepared.rows))
    rows = [r for part in done for r in part]
    res = spark.createDataFrame(rows, "max_depth int, fold int, accuracy double")
    summary = res.groupBy("max_depth").agg(F.avg("accuracy").alias("mean_accuracy"),
                                           F.stddev_pop("accuracy").alias("std_accuracy"))
    return validation.best_by_mean(summary, "max_depth")


def logistic_c_search(spark: SparkSession, data_dir: str, grid=C_GRID) -> DataFrame:
    """Cross-validated accuracy per inverse regularisation strength C."""
    df = _imputed_all(spark, data_dir)
    scaled = PopulationScaler.fit(df, INPUTS).transform(df)
    scaled = sampling.stratified_folds(scaled, "label", preset.FRAME_KEY, preset.CV_FOLDS, preset.SEED)
    scaled = scaled.checkpoint(eager=True)

    def task(c, fold):
        def run():
            train, test = validation.fold_parts(scaled, fold)
            model = BalancedLogistic(INPUTS, c=c).fit(balanced_weights(train, "label"))
            r = metrics.accuracy(with_prediction(test, model.probability())).first()
            return (float(c), fold, float(r["accuracy"]))
        return run

    rows = validation.run_concurrently([task(c, f) for c in grid for f in range(1, preset.CV_FOLDS + 1)])
    res = spark.createDataFrame(rows, "c double, fold int, accuracy double")
    summary = res.groupBy("c").agg(F.avg("accuracy").alias("mean_accuracy"),
                                   F.stddev_pop("accuracy").alias("std_accuracy"))
    return validation.best_by_mean(summary, "c")


# ---------------------------------------------------------------- hold-out run

def _holdout(spark: SparkSession, data_dir: str):
    prepared = modeling.prepare(spark, data_dir, k=None)
    fitted = modeling.fit_models(prepared)
    return prepared, fitted, modeling.holdout_scores(prepared, fitted)


def holdout_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, scores = _holdout(spark, data_dir)
    return metrics.confusion_matrix(scores, by=["model"])


def holdout_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, scores = _holdout(spark, data_dir)
    return metrics.roc_curve(scores, score="probability", by=["model"])


def holdout_classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, scores = _holdout(spark, data_dir)
    return metrics.classification_report(scores, by=["model"])


SWEEP_THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, precision and recall of each model at thresholds 0.05 to 0.95.

    A rare positive class rarely wants the 0.5 cut: this table shows what
    each operating point costs in missed and false alarms.
    """
    _, _, scores = _holdout(spark, data_dir)
    return metrics.threshold_metrics(scores, SWEEP_THRESHOLDS, score="probability", by=["model"])


def compare_models(frames: DataFrame, out_dir: str, sample_size: int | None = preset.SAMPLE_SIZE, seed: int = preset.SEED,
                   target: str = preset.TARGET, inputs: Sequence[str] = INPUTS) -> DataFrame:
    """The end-to-end run over valid frames. Writes every result table under ``out_dir`` and returns the comparison.

    Tables written: comparison, holdout_scores, confusion_matrices, roc_curves,
    classification_reports, cv_folds, tree_nodes, feature_importance, models/.
    """
    spark = frames.sparkSession
    prepared = modeling.prepare_frames(frames, sample_size=sample_size, seed=seed, target=target, inputs=inputs)
    fitted = modeling.fit_models(prepared)
    scores = modeling.holdout_scores(prepared, fitted).checkpoint(eager=True)
    table = prepared.table
    scorers = model_scorers(prepared.inputs, fitted.scaler)
    folds = validation.cross_validate(table, scorers, range(1, preset.CV_FOLDS + 1))

    sizes = table.groupBy().agg(F.count(F.lit(1)).alias("sample_rows"),
                                F.count_if(F.col("split") == "train").alias("train_rows"),
                                F.count_if(F.col("split") == "test").alias("test_rows")).first()
    acc = metrics.accuracy(scores, by=["model"]).select("model", F.col("accuracy").alias("test_accuracy"))
    auc = metrics.roc_auc(scores, score="probability", by=["model"]).select("model", F.col("auc").alias("test_auc"))
    cv = validation.cv_summary(folds).withColumnRenamed("mean_accuracy", "cv_mean_accuracy").withColumnRenamed(
        "std_accuracy", "cv_std_accuracy")
    err = validation.cv_error_rates(folds).groupBy("model").agg(F.first("mean_error").alias("cv_mean_error"),
                                                                 F.first("std_error").alias("cv_std_error"))
    comparison = (acc.join(auc, "model").join(cv, "model").join(err, "model").select(
        "model", F.lit(target).alias("target"), F.lit(len(prepared.inputs)).alias("feature_count"),
        F.lit(sizes["sample_rows"]).cast("long").alias("sample_rows"),
        F.lit(sizes["train_rows"]).cast("long").alias("train_rows"),
        F.lit(sizes["test_rows"]).cast("long").alias("test_rows"),
        "test_accuracy", "test_auc", "cv_mean_accuracy", "cv_std_accuracy", "cv_mean_error", "cv_std_error"))

    results = {
        "comparison": comparison,
        "holdout_scores": scores,
        "confusion_matrices": metrics.confusion_matrix(scores, by=["model"]),
        "roc_curves": metrics.roc_curve(scores, score="probability", by=["model"]),
        "classification_reports": metrics.classification_report(scores, by=["model"]),
        "cv_folds": folds,
        "cv_error_rates": validation.cv_error_rates(folds),
        "tree_nodes": fitted.tree.table(spark),
        "feature_importance": spark.createDataFrame(list(fitted.tree.importances().items()),
                                                    "feature string, importance double"),
    }
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    modeling.save_models(spark, prepared, fitted, f"{out_dir}/models")
    return spark.read.parquet(f"{out_dir}/comparison")


def run_model_comparison(spark: SparkSession, data_dir: str, out_dir: str, **options) -> DataFrame:
    """``compare_models`` of the folder's valid frames."""
    return compare_models(frame_source.valid_frames(spark, data_dir), out_dir, **options)


def csv_model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The end-to-end run from raw CSV export lines, over all their valid frames.

    Besides the run's tables, the loaded frames, the rejected lines and the
    invalid frames are written under ``out_dir``, the latter two with reasons.
    """
    out_dir = out_dir or scratch_path(spark, "csv_model_comparison")
    valid = ingest.valid_csv_frames(frame_source.read_table(spark, data_dir, "frame_csv_lines"), f"{out_dir}/load")
    return compare_models(valid, out_dir, sample_size=None)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_comparison(spark, data_dir, scratch_path(spark, "model_comparison"))


def batch_score_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       models_dir: str | None = None) -> DataFrame:
    """Score every valid frame with both fitted models and write the scores.

    Models are loaded from ``models_dir`` when given, else fitted on the
    hold-out training rows and saved beside the scores.
    """
    out_dir = out_dir or scratch_path(spark, "batch_scores")
    if models_dir is None:
        prepared = modeling.prepare(spark, data_dir, k=None)
        fitted = modeling.fit_models(prepared)
        models_dir = modeling.save_models(spark, prepared, fitted, f"{out_dir}/models")
    imputer, fitted = modeling.load_models(spark, models_dir)
    scores = modeling.score_frames(frame_source.valid_frames(spark, data_dir), imputer, fitted)
    scores.write.mode("overwrite").parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")
