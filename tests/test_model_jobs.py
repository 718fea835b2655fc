"""Model jobs against results recomputed by hand from the fitted terms and nodes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rarecast import preset
from rarecast.operators import quantiles
from rarecast.plans import exports, model_jobs, modeling, samples
from rarecast.sources import csv_lines

INPUTS = list(preset.MODEL_INPUTS)


@pytest.fixture(scope="module")
def nodes(spark, sf0001) -> pd.DataFrame:
    return model_jobs.tree_fit(spark, sf0001).toPandas().set_index("node_id").astype({"parent_id": "Int64"})


@pytest.fixture(scope="module")
def imputed(spark, sf0001) -> pd.DataFrame:
    return model_jobs.median_impute(spark, sf0001).toPandas().set_index("frame_id")


def leaf_probability(nodes: pd.DataFrame, row: pd.Series) -> float:
    """Walk down from the root: left where the value is at most the threshold."""
    at = 0
    while not nodes.is_leaf[at]:
        left, right = sorted(nodes.index[(nodes.parent_id == at).fillna(False)])
        at = left if row[nodes.feature[at]] <= nodes.threshold[at] else right
    return nodes.positive_probability[at]


def test_column_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    columns = {"a": [*rng.normal(size=995).tolist(), 1e12, -7.0, None, float("nan"), 0.0], "b": [3.0] * 1000, "c": np.round(rng.random(1000), 1).tolist(), "d": [None] * 1000}
    df = spark.createDataFrame(list(zip(*columns.values(), strict=True)), "a double, b double, c double, d double").repartition(4)
    probs = [0, 0.1, 0.5, 0.77, 1]
    for buckets in (2, quantiles.COLUMN_BUCKETS):
        found = quantiles.column_quantiles(df, list(columns), probs, buckets)
        for name in "abc":
            values = np.array(columns[name], float)
            np.testing.assert_allclose(found[name], np.quantile(values[~np.isnan(values)], probs), rtol=1e-12)
        assert found["d"] == [None] * 5
    with pytest.raises(ValueError):
        quantiles.column_quantiles(df.select(F.lit(float("inf")).alias("a")), ["a"], [0.5])


def test_medians_come_from_the_training_rows(spark, sf0001):
    raw = modeling.labelled_inputs(spark, sf0001).toPandas().set_index("frame_id")
    found = model_jobs.median_impute_train_only(spark, sf0001).toPandas().set_index("frame_id")
    split = samples.stratified_split(spark, sf0001).toPandas().set_index("frame_id").split
    assert found.split.to_dict() == split.to_dict()
    expected = raw[INPUTS].fillna(raw[INPUTS][split.reindex(raw.index) == "train"].median())
    pd.testing.assert_frame_equal(found[INPUTS].sort_index(), expected.sort_index())


def test_tree_predictions_follow_the_nodes(spark, sf0001, nodes, imputed):
    found = model_jobs.tree_predict(spark, sf0001).toPandas().set_index("frame_id")
    assert len(found) == len(imputed) and (found.prediction == (found.probability > 0.5)).all()
    for frame_id in found.index[::7]:
        assert found.probability[frame_id] == pytest.approx(leaf_probability(nodes, imputed.loc[frame_id]))


def test_top_nodes_describe_the_fitted_tree(spark, sf0001, nodes):
    found = model_jobs.tree_nodes(spark, sf0001).toPandas().set_index("node_id")
    top = nodes[nodes.depth <= 3]
    assert set(found.index) == set(top.index) and found.feature.fillna("").to_dict() == top.feature.fillna("").to_dict()
    np.testing.assert_allclose(found.share, (top.rows / nodes.rows[0]).reindex(found.index))
    np.testing.assert_allclose(found.score_share, top.positive_probability.reindex(found.index))
    np.testing.assert_allclose(found.score_share + found.no_score_share, 1)
    assert found.majority.tolist() == [preset.CLASS_NAMES[int(p > 0.5)] for p in found.score_share]


def test_importances_are_shares_of_the_gini_decrease(spark, sf0001, nodes):
    impurity = nodes.weight * 2 * nodes.positive_probability * (1 - nodes.positive_probability)
    decrease = dict.fromkeys(INPUTS, 0.0)
    for at in nodes.index[~nodes.is_leaf]:
        decrease[nodes.feature[at]] += impurity[at] - impurity[(nodes.parent_id == at).fillna(False)].sum()
    share = {name: value / sum(decrease.values()) for name, value in decrease.items()}
    found = {r.feature: r.importance for r in model_jobs.feature_importance(spark, sf0001).collect()}
    assert found == {name: pytest.approx(value, abs=1e-9) for name, value in share.items()}
    top = model_jobs.top_features(spark, sf0001).toPandas().sort_values("rank")
    assert top["rank"].tolist() == list(range(1, 16)) and top.feature.tolist() == sorted(found, key=lambda f: (-found[f], f))[:15]


def test_logistic_predictions_follow_the_coefficients(spark, sf0001, imputed):
    terms = {r.term: r.coefficient for r in model_jobs.logistic_fit(spark, sf0001).collect()}
    scaled = (imputed[INPUTS] - imputed[INPUTS].mean()) / imputed[INPUTS].std(ddof=0).replace(0, 1)
    expected = 1 / (1 + np.exp(-(scaled @ pd.Series({c: terms[c] for c in INPUTS}) + terms["intercept"])))
    found = model_jobs.logistic_predict(spark, sf0001).toPandas().set_index("frame_id")
    np.testing.assert_allclose(found.probability, expected.reindex(found.index), atol=1e-6)
    assert (found.prediction == (found.probability > 0.5)).all()


def test_searches_agree_with_cross_validation(spark, sf0001):
    folds = model_jobs.cross_validate(spark, sf0001).toPandas()
    means = folds.groupby("model").accuracy.mean()
    depths = model_jobs.tree_depth_search(spark, sf0001).toPandas().set_index("max_depth")
    assert depths.mean_accuracy[preset.TREE_MAX_DEPTH] == pytest.approx(means["decision_tree"])
    strengths = model_jobs.logistic_c_search(spark, sf0001).toPandas().set_index("c")
    assert strengths.mean_accuracy[preset.LOGISTIC_C] == pytest.approx(means["logistic_regression"], abs=0.01)
    for table in (depths, strengths):
        assert table.mean_accuracy[table.best].item() == table.mean_accuracy.max()

    refit = model_jobs.cross_validate_refit_scaler(spark, sf0001).toPandas()
    both = folds.merge(refit, on=["model", "fold"], suffixes=("", "_refit"))
    tree = both[both.model == "decision_tree"]
    assert len(both) == 10 and np.allclose(tree.accuracy, tree.accuracy_refit) and np.allclose(both.accuracy, both.accuracy_refit, atol=0.03)


def test_batch_scores_are_written_and_follow_the_tree(spark, sf0001, nodes, imputed, tmp_path):
    model_jobs.batch_score_frames(spark, sf0001, str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/scores").toPandas().set_index("frame_id")
    assert set(found.index) == set(imputed.index)
    for frame_id in found.index[::11]:
        assert found.tree_probability[frame_id] == pytest.approx(leaf_probability(nodes, imputed.loc[frame_id]))


def test_every_exported_table_reads_back(spark, sf0001, tmp_path):
    listing = exports.export_results(spark, sf0001, str(tmp_path)).collect()
    assert len(listing) == 16 and all(spark.read.parquet(r.path).count() == r["rows"] > 0 for r in listing if r.result != "boost_box_outliers")
    assert spark.read.parquet(f"{tmp_path}/column_mean").first()[-1] is not None


def test_from_csv_files_to_both_reports(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/frame_csv_lines.parquet").toPandas().sort_values(["file_name", "line_no"])
    for i, (_, lines) in enumerate(stored.groupby("file_name")):
        with open(tmp_path / f"export {i}.csv", "w", newline="", encoding="utf-8") as file:
            file.write("\n".join(lines.line))
    read = csv_lines.read_lines(spark, str(tmp_path)).toPandas()
    assert sorted(zip(read.line_no, read.line, strict=True)) == sorted(zip(stored.line_no, stored.line, strict=True))

    out = tmp_path / "report"
    report = {r.result: r["rows"] for r in exports.csv_exploratory_report(spark, str(tmp_path), str(out)).collect()}
    valid = spark.read.parquet(f"{out}/load/frames").count() - spark.read.parquet(f"{out}/load/invalid_frames").count()
    distribution = spark.read.parquet(f"{out}/class_distribution").toPandas()
    assert len(report) == 8 and report["column_mean"] == 1 and distribution.groupby("label_column").frames.sum().eq(valid).all()
    comparison = model_jobs.csv_model_comparison(spark, sf0001).collect()
    assert {r.sample_rows for r in comparison} == {valid}


def test_lines_of_a_large_file_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(f"line {i}" for i in range(1, 20_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = csv_lines.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 20_000 and all(r.line == f"line {r.line_no}" for r in lines)
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        csv_lines.read_lines(spark, str(tmp_path / "empty"))


def test_samples_and_splits_read_stored_inputs(spark, sf0001, monkeypatch):
    read, split = [], modeling.sampling.stratified_split
    monkeypatch.setattr(modeling.sampling, "stratified_split", lambda df, *a, **k: read.extend(df.inputFiles()) or split(df, *a, **k))
    modeling.prepare(spark, sf0001, k=None)
    assert read and not any("game_frames" in path for path in read)


def test_counting_labels_reads_labels_only(spark, sf0001):
    """The fits share one stored table, and what needs a single column of it reads no other."""
    table = modeling.prepare(spark, sf0001).table
    plan = table.where("fold <> 1").groupBy("label").count()._jdf.queryExecution().executedPlan().toString()
    assert "event_time" not in plan and "ReadSchema: struct<label:int,fold:int>" in plan


def test_depths_are_scored_in_one_pass(spark, sf0001, monkeypatch):
    def fail(*_, **__):
        raise AssertionError("the held-out frames were read once for a single depth")

    monkeypatch.setattr(model_jobs.metrics, "accuracy", fail)
    found = model_jobs.tree_depth_search(spark, sf0001, depths=(1, 2)).collect()
    assert [r.max_depth for r in found if r.best] and all(0 < r.mean_accuracy <= 1 for r in found)
