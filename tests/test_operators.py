"""Small exact cases for the operators, on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.functions import geometry as G
from rarecast.operators import binning, metrics, ordering, profile, quantiles, sampling
from rarecast.operators.models import BalancedLogistic, BalancedTree
from rarecast.operators.prep import MedianImputer, PopulationScaler, balanced_class_weights, balanced_weights


def one_col(spark, values, name="x", typ="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, {name} {typ}")


def test_norm_mean_and_nearest(spark):
    df = spark.createDataFrame([(3.0, 4.0, 12.0, 10.0, None, 20.0), (None, None, None, None, None, None)],
                               "a double, b double, c double, d double, e double, f double")
    rows = df.select(G.vector_norm(["a", "b", "c"]).alias("n"), G.row_mean(["d", "e", "f"]).alias("m"),
                     G.nearest(["a", "e", "b"]).alias("k")).collect()
    assert rows[0]["n"] == 13.0 and rows[0]["m"] == 15.0 and rows[0]["k"] == 3.0
    assert rows[1]["n"] is None and rows[1]["m"] is None and rows[1]["k"] is None


def test_nan_counts_as_missing_in_row_mean(spark):
    from rarecast.sources.frames import nan_to_null
    df = nan_to_null(spark.createDataFrame([(10.0, float("nan"), 20.0)], "a double, b double, c double"))
    assert df.select(G.row_mean(["a", "b", "c"])).first()[0] == 15.0


def labelled(spark, negatives, positives):
    rows = [(i, 0) for i in range(negatives)] + [(negatives + i, 1) for i in range(positives)]
    return spark.createDataFrame(rows, "key long, label int")


def test_quotas_and_sample_size(spark):
    assert sampling.proportional_quotas({0: 94, 1: 6}, 20) == {0: 19, 1: 1}
    df = labelled(spark, 94, 6)
    s = sampling.stratified_sample(df, "label", "key", 20, seed=42)
    counts = {r["label"]: r["count"] for r in s.groupBy("label").count().collect()}
    assert counts == {0: 19, 1: 1}
    with pytest.raises(ValueError):
        sampling.stratified_sample(df, "label", "key", 101)


def test_sample_does_not_depend_on_partitioning(spark):
    df = labelled(spark, 940, 60)
    picks = []
    for n in (1, 3, 7):
        s = sampling.stratified_sample(df.repartition(n), "label", "key", 200, seed=7)
        picks.append(sorted(r["key"] for r in s.collect()))
    assert picks[0] == picks[1] == picks[2]
    other = sorted(r["key"] for r in sampling.stratified_sample(df, "label", "key", 200, seed=8).collect())
    assert other != picks[0]


def test_folds_are_balanced(spark):
    df = sampling.stratified_folds(labelled(spark, 94, 6), "label", "key", k=5)
    sizes = {r["fold"]: r["count"] for r in df.groupBy("fold").count().collect()}
    assert set(sizes.values()) == {20}
    pos = {r["fold"]: r["count"] for r in df.where("label = 1").groupBy("fold").count().collect()}
    assert sorted(pos.values()) in ([1, 1, 1, 1, 2],) and sum(pos.values()) == 6


def test_split_sizes(spark):
    df = sampling.stratified_split(labelled(spark, 94, 6), "label", "key", 0.2)
    sides = {(r["split"], r["label"]): r["count"] for r in df.groupBy("split", "label").count().collect()}
    assert sides[("test", 0)] + sides.get(("test", 1), 0) == 20
    assert sides[("train", 0)] == 75 and sides[("train", 1)] == 5


def test_ranks_match_a_global_window(spark):
    df = labelled(spark, 500, 50)
    ranked = ordering.seeded_rank(df, "key", 42, "t", by=["label"]).toPandas()
    h = df.withColumn("h", ordering.hash_order_key(42, "t", "key")).toPandas()
    h["expected"] = h.sort_values(["h", "key"]).groupby("label").cumcount() + 1
    merged = ranked.merge(h[["key", "expected"]], on="key")
    assert (merged["rank"] == merged["expected"]).all()


def test_bins_right_closed_with_lowered_first_edge(spark):
    df = one_col(spark, [0.0, 2.0, 2.5, 4.0, 10.0])
    out = binning.equal_width_bins(df, F.col("x"), 5, keep=("id",)).orderBy("id").collect()
    assert [r["bin"] for r in out] == [0, 0, 1, 1, 4]
    assert out[0]["lo"] == pytest.approx(-0.01) and out[0]["hi"] == pytest.approx(2.0)


def test_constant_column_bins(spark):
    out = binning.equal_width_bins(one_col(spark, [5.0, 5.0]), F.col("x"), 4, keep=("id",)).collect()
    assert {r["bin"] for r in out} == {1}
    spec = binning.bin_spec(5.0, 5.0, 4)
    assert spec.low == pytest.approx(4.995) and spec.high == pytest.approx(5.005)


def test_kde_bandwidth_and_value(spark):
    xs = [1.0, 2.0, 4.0, 10.0]
    df = spark.createDataFrame([(0, x) for x in xs], "c int, x double")
    out = profile.kernel_density(df, {"x": F.col("x")}, "c", grid_points=1000).toPandas()
    h = np.std(xs, ddof=1) * len(xs) ** -0.2
    assert h == pytest.approx(3.055024, abs=1e-6)
    want = np.exp(-((3.0 - np.array(xs)) ** 2) / (2 * h * h)).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
    assert want == pytest.approx(0.090601, abs=1e-6)
    grid = out.sort_values("point")
    expect = [np.exp(-((g - np.array(xs)) ** 2) / (2 * h * h)).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
              for g in grid["x"]]
    assert np.allclose(grid["density"], expect, rtol=1e-12)
    # The grid spans half the range beyond each end, so a little mass lies outside it.
    assert 0.9 < np.trapezoid(grid["density"], grid["x"]) <= 1.0


def test_approximate_kde_within_one_percent(spark):
    rng = np.random.default_rng(3)
    xs = np.round(rng.gamma(2.0, 3.0, 5000), 2)
    df = spark.createDataFrame([(int(i % 2), float(x)) for i, x in enumerate(xs)], "c int, x double")
    exact = profile.kernel_density(df, {"v": F.col("x")}, "c").toPandas()
    approx = profile.approximate_kernel_density(df, {"v": F.col("x")}, "c").toPandas()
    m = exact.merge(approx, on=["variable", "class", "point"], suffixes=("_e", "_a"))
    assert len(m) == 2000
    for _, g in m.groupby("class"):
        assert (g["density_a"] - g["density_e"]).abs().max() <= 0.01 * g["density_e"].max()


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(i, "A", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])],
                               "frame_id long, team string, value double")
    stats = profile.box_stats(df, ["team"]).first()
    assert (stats["q1"], stats["median"], stats["q3"]) == (2.0, 3.0, 4.0)
    assert (stats["whisker_low"], stats["whisker_high"]) == (1.0, 4.0)
    out = profile.box_outliers(df, profile.box_stats(df, ["team"]), ["team"]).collect()
    assert [r["value"] for r in out] == [100.0]


@pytest.mark.parametrize("buckets", [2, quantiles.BUCKETS])
@pytest.mark.parametrize("values", [[1.0, 2.0, 4.0, 10.0], [5.0], [*np.linspace(0, 1, 500), 1e12], [3.0, 3.0, 3.0, 1.0, 9.0, 9.0, 9.0, 9.0],
                                    list(np.round(np.random.default_rng(9).normal(size=3000), 2))])
def test_exact_quantiles_match_numpy(spark, values, buckets):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, value double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["p"]: r["value"] for r in quantiles.exact_quantiles(df, ["g"], "value", probs, buckets).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), abs=1e-12)


def test_approximate_quantiles_rank_error(spark):
    rng = np.random.default_rng(5)
    xs = np.round(rng.normal(0, 10, 20000), 1)
    df = spark.createDataFrame([("f", float(x)) for x in xs], "feature string, value double")
    got = quantiles.approximate_quantiles(df, ["feature"], "value", [0.01, 0.5, 0.99]).collect()
    s = np.sort(xs)
    n = len(xs)
    for r in got:
        lo = np.searchsorted(s, r["value"], "left") + 1
        hi = np.searchsorted(s, r["value"], "right")
        target = math.ceil(r["p"] * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_median_imputer(spark):
    df = one_col(spark, [1.0, 2.0, 4.0, 10.0, None])
    imp = MedianImputer.fit(df, ["x"])
    assert imp.medians["x"] == 3.0
    assert imp.transform(df).where("id = 4").first()["x"] == 3.0
    with pytest.raises(ValueError):
        MedianImputer.fit(one_col(spark, [None, None]), ["x"])


def test_population_scaler(spark):
    sc = PopulationScaler.fit(one_col(spark, [1.0, 2.0, 4.0, 10.0]), ["x"])
    assert sc.means["x"] == 4.25 and sc.scales["x"] == pytest.approx(3.491060, abs=1e-6)
    const = PopulationScaler.fit(one_col(spark, [7.0, 7.0, 7.0]), ["x"])
    assert [r["x"] for r in const.transform(one_col(spark, [7.0, 7.0, 7.0])).collect()] == [0.0, 0.0, 0.0]


def test_balanced_weights():
    w = balanced_class_weights({0: 94, 1: 6})
    assert w[0] == pytest.approx(0.531915, abs=1e-6) and w[1] == pytest.approx(8.333333, abs=1e-6)


def test_tree_keeps_both_leaves(spark):
    rows = [(float(0), int(i < 5)) for i in range(100)] + [(float(1), int(i < 40)) for i in range(100)]
    df = spark.createDataFrame(rows, "x double, label int").withColumn("weight", F.lit(1.0))
    tree = BalancedTree(["x"], max_depth=3).fit(df)
    leaves = sorted(n.probability for n in tree.nodes if n.is_leaf)
    assert leaves == pytest.approx([0.05, 0.40])
    assert sum(tree.importances().values()) == pytest.approx(1.0)


def test_tree_respects_split_and_leaf_sizes(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 30, 3000).astype(float)
    y = (rng.random(3000) < 0.1 + 0.02 * x).astype(int)
    df = balanced_weights(spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, label int"),
                          "label")
    tree = BalancedTree(["x"], max_depth=8).fit(df)
    for n in tree.nodes:
        if n.is_leaf:
            assert n.rows >= 20
        else:
            assert n.rows >= 50
            assert tree.nodes[n.left].rows + tree.nodes[n.right].rows == n.rows


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(2)
    n = 400
    x = rng.normal(size=(n, 2))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.5 + 1.5 * x[:, 0] - x[:, 1])))).astype(int)
    df = balanced_weights(spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)],
                                                "a double, b double, label int"), "label")
    model = BalancedLogistic(["a", "b"], c=0.1).fit(df)
    pdf = df.toPandas()
    w = pdf["weight"].to_numpy()
    X = np.column_stack([np.ones(n), x])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = 0.1 * X.T @ (w * (p - y)) + np.r_[0, beta[1:]]
        hess = 0.1 * (X * (w * p * (1 - p))[:, None]).T @ X + np.diag([0, 1, 1])
        beta -= np.linalg.solve(hess, grad)
    got = np.array([model.intercept, model.coefficients["a"], model.coefficients["b"]])
    assert np.allclose(got, beta, atol=1e-4)


def test_auc_with_ties_and_one_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.1), (1, 0.5)], "label int, score double")
    assert metrics.roc_auc(one).first()["auc"] is None
    assert metrics.roc_curve(one).count() == 0


def test_auc_unchanged_by_monotone_transform(spark):
    rng = np.random.default_rng(4)
    s = np.round(rng.normal(size=3000), 2)
    y = (rng.random(3000) < 1 / (1 + np.exp(-2 * s))).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    a1 = metrics.roc_auc(df).first()["auc"]
    a2 = metrics.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3))).first()["auc"]
    approx = metrics.approximate_roc_auc(df).first()
    assert a1 == pytest.approx(a2, abs=1e-12)
    assert abs(approx["auc"] - a1) <= 0.001


def test_roc_points_against_brute_force(spark):
    rng = np.random.default_rng(6)
    s = rng.integers(0, 40, 2000).astype(float)
    y = (rng.random(2000) < s / 50).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    got = metrics.roc_curve(df).orderBy("point").toPandas()
    thr = np.sort(np.unique(s))[::-1]
    tp = np.array([((s >= t) & (y == 1)).sum() for t in thr])
    fp = np.array([((s >= t) & (y == 0)).sum() for t in thr])
    keep = np.r_[True, np.logical_or(np.diff(tp, 2) != 0, np.diff(fp, 2) != 0), True]
    assert got["point"].tolist() == list(range(keep.sum() + 1))
    assert np.allclose(got["tpr"].to_numpy()[1:], tp[keep] / y.sum())
    assert np.allclose(got["fpr"].to_numpy()[1:], fp[keep] / (1 - y).sum())
    assert got["threshold"].iloc[0] == float("inf")


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "label int, prediction int")
    rows = {r["row"]: r for r in metrics.classification_report(df).collect()}
    assert rows["Score"]["precision"] == 0.0 and rows["Score"]["f1"] == 0.0
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["f1"] == 0.5


def test_hexbin_total_and_centres(spark):
    rng = np.random.default_rng(8)
    pts = rng.uniform(-80, 80, size=(3000, 2))
    df = spark.createDataFrame([(int(i % 2), float(a), float(b)) for i, (a, b) in enumerate(pts)],
                               "c int, x double, y double")
    cells = profile.hexbin_counts(df, "x", "y", "c").toPandas()
    assert cells["frames"].sum() == 3000
    assert ((cells["col"] % 2) == (cells["row"] % 2)).all()


@pytest.mark.parametrize("rows", [None, 10, 10**9])
def test_ranks_do_not_depend_on_bucket_count(spark, rows):
    df = labelled(spark, 300, 40)
    base = {r["key"]: r["rank"] for r in ordering.seeded_rank(df, "key", 42, "t", by=["label"]).collect()}
    other = {r["key"]: r["rank"] for r in ordering.seeded_rank(df, "key", 42, "t", by=["label"], rows=rows).collect()}
    assert base == other
    assert ordering.bucket_digits(10) == 1 and ordering.bucket_digits(10**11) == 5


def test_threshold_metrics_against_brute_force(spark):
    rng = np.random.default_rng(11)
    s = np.round(rng.random(2000), 3)
    y = (rng.random(2000) < s * 0.3).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    ts = [0.1, 0.5, 0.9]
    got = {r["threshold"]: r for r in metrics.threshold_metrics(df, ts).collect()}
    for t in ts:
        p = s > t
        tp, fp = int((p & (y == 1)).sum()), int((p & (y == 0)).sum())
        fn = int((~p & (y == 1)).sum())
        assert (got[t]["tp"], got[t]["fp"], got[t]["fn"]) == (tp, fp, fn)
        assert got[t]["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert got[t]["recall"] == pytest.approx(tp / (tp + fn))
