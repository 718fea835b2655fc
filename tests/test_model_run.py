"""The whole analysis at a small scale: samples, models and every table it writes."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from rarecast.plans import model_jobs


@pytest.fixture(scope="module")
def run(spark, sf001):
    out = tempfile.mkdtemp(prefix="rarecast-run-")
    comparison = {r.model: r for r in model_jobs.run_model_comparison(spark, sf001, out, sample_size=3000).collect()}
    return comparison, lambda name: spark.read.parquet(f"{out}/{name}").toPandas()


def test_comparison(run):
    comparison, table = run
    scores, folds = table("holdout_scores"), table("cv_folds")
    assert len(comparison) == 2
    for model, row in comparison.items():
        assert (row.sample_rows, row.train_rows, row.test_rows) == (3000, 2400, 600)
        assert row.test_auc > 0.5 and row.cv_mean_error == pytest.approx(1 - row.cv_mean_accuracy)
        own = scores[scores.model == model]
        label, score = own.label.to_numpy(), own.probability.to_numpy()
        wins = score[label == 1][:, None] - score[label == 0]
        assert row.test_auc == pytest.approx(np.mean((wins > 0) + (wins == 0) / 2))
        assert row.test_accuracy == pytest.approx((own.prediction == label).mean())
        assert row.cv_mean_accuracy == pytest.approx(folds[folds.model == model].accuracy.mean())


def test_tables(run):
    comparison, table = run
    counts = table("confusion_matrices").groupby("model").sum(numeric_only=True)
    assert (counts.filter(regex="count|frames|n$").iloc[:, 0] == 600).all()
    assert table("feature_importance").importance.sum() == pytest.approx(1)
    assert set(table("roc_curves").model) == set(table("classification_reports").model) == set(comparison)
    assert len(table("tree_nodes")) > 1


def test_cross_validation_takes_all_frames_or_a_sample(spark, sf0001):
    whole = model_jobs.cross_validate(spark, sf0001).toPandas()
    part = model_jobs.cross_validate(spark, sf0001, sample_size=500).toPandas()
    assert len(whole) == len(part) == 10
    held_out = [c for c in part.columns if c in ("rows", "test_rows", "frames")]
    for column in held_out:
        assert part.groupby("model")[column].sum().eq(500).all() and whole.groupby("model")[column].sum().gt(500).all()


def test_run_from_csv_lines(spark, sf0001):
    out = tempfile.mkdtemp(prefix="rarecast-csv-run-")
    rows = model_jobs.csv_model_comparison(spark, sf0001, out).collect()
    loaded, invalid = (spark.read.parquet(f"{out}/load/{name}") for name in ("frames", "invalid_frames"))
    assert {r.model for r in rows} == {"decision_tree", "logistic_regression"}
    for r in rows:
        assert r.sample_rows == loaded.count() - invalid.count() == r.train_rows + r.test_rows
        assert r.test_rows == -(-r.sample_rows // 5) and r.feature_count == 28
    assert invalid.where("reason IS NULL").count() == 0


def test_feature_sets_share_folds_and_metrics(spark, sf0001):
    sets = {"all": model_jobs.INPUTS, "ball": ["ball_speed", "ball_pos_y"]}
    found = {(r.feature_set, r.model, r.metric): r for r in model_jobs.feature_set_comparison(spark, sf0001, sets).collect()}
    assert len(found) == 8 and {r.feature_count for r in found.values()} == {28, 2}
    for r in model_jobs.cv_summary(spark, sf0001).collect():
        own = found["all", r.model, "accuracy"]
        assert (own.mean_score, own.std_score) == pytest.approx((r.mean_accuracy, r.std_accuracy), abs=1e-9)
    with pytest.raises(ValueError, match="unknown metrics"):
        model_jobs.feature_set_comparison(spark, sf0001, sets, ["precision"])
    with pytest.raises(ValueError, match="unknown model inputs"):
        model_jobs.feature_set_comparison(spark, sf0001, {"odd": ["no_such_column"]})
