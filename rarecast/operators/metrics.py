"""Evaluation of binary predictions and scores, optionally per group (model, fold).

Counts are plain aggregates. The ROC curve and AUC need running sums along
the score order; they run on the table of distinct scores with bucketed
offsets (``ordering.running_sums``) rather than one window over all rows.
Buckets come from approximate quantiles of the scores, found by a
binary-search expression over the sorted split points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.ml.feature import Bucketizer

from .. import preset
from ..session import checkpointed
from . import ordering

#: Distinct scores per bucket, about: what one task sorts.
SCORES_PER_BUCKET = 50_000


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """rows compared and the share of rows where prediction equals label."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("frames"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """One row per group with tn, fp, fn, tp."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """Four rows per group (true_class, predicted_class, frames), zero cells included."""
    cells = F.array(*[F.struct(F.lit(t).alias("true_class"), F.lit(q).alias("predicted_class"),
                               F.col(n).alias("frames"))
                      for t, q, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return (confusion_counts(df, label, prediction, by).select(*by, F.explode(cells).alias("c"))
            .select(*by, "c.true_class", "c.predicted_class", "c.frames"))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 where the ratio is undefined."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          by: Sequence[str] = (), names=None) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages."""
    names = names or preset.CLASS_NAMES
    c = confusion_counts(df, label, prediction, by)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    c = c.select(*by, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 (tn + fp).alias("s0"), (fn + tp).alias("s1"), total.alias("n"), _ratio(tn + tp, total).alias("acc"))
    f0 = _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    c = c.withColumn("f0", f0).withColumn("f1", f1)

    def wavg(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    nul = F.lit(None).cast("double")

    def row(name, p, r, f, n):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        n.cast("double").alias("support"))

    rows = F.array(
        row(names[0], F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row(names[1], F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", nul, nul, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    )
    return (c.select(*by, F.explode(rows).alias("r"))
            .select(*by, "r.row", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support")))


def with_score_bucket(df: DataFrame, score: str, out: str, buckets: int) -> DataFrame:
    """Add a bucket index that never decreases as the score grows, with similar row counts per bucket.

    Split points are approximate quantiles of the score (one aggregate);
    MLlib's Bucketizer finds each row's bucket by binary search in the JVM.
    """
    if buckets < 2:
        return df.withColumn(out, F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(score), probs, max(10_000, 10 * buckets)).alias("q")).first()
    splits = sorted({float(v) for v in (row["q"] or [])})
    cuts = [float("-inf")] + [v for v in splits if v not in (float("-inf"), float("inf"))] + [float("inf")]
    if len(cuts) < 3:  # no scores, or none that is finite
        return df.withColumn(out, F.lit(0))
    tmp = df.withColumn("_bs", F.col(score).cast("double"))
    out_df = Bucketizer(splits=cuts, inputCol="_bs", outputCol=out, handleInvalid="keep").transform(tmp)
    return out_df.withColumn(out, F.col(out).cast("int")).drop("_bs")


def stored_score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """``score_counts``, computed once, and how many buckets keep each small enough to sort."""
    counts = checkpointed(score_counts(df, label, score, by))
    return counts, counts.count() // SCORES_PER_BUCKET + 1


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct scores per group with their positive (p) and negative (n) counts."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("p"), F.sum((F.col(label) == 0).cast("long")).alias("n"))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """positives, negatives and the exact AUC (ties count half); AUC NULL if a class is absent."""
    d, buckets = stored_score_counts(df, label, score, by)
    d = with_score_bucket(d, "score", "_bk", buckets)
    run = ordering.running_sums(d, F.col("_bk"), [F.col("score")], {"_cn": F.col("n")}, by=by)
    contrib = F.col("p") * (F.col("_cn") - F.col("n") + F.col("n") / 2.0)
    out = run.groupBy(*by).agg(F.sum("p").alias("positives"), F.sum("n").alias("negatives"),
                               F.sum(contrib).alias("_s"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return out.select(*by, "positives", "negatives", F.when(pn > 0, F.col("_s") / pn).alias("auc"))


def approximate_roc_auc(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = (),
                        buckets: int = 4096) -> DataFrame:
    """AUC from counts in quantile buckets of the score; pairs inside a bucket count half.

    The error is at most sum_b p_b n_b / (2 P N) over buckets holding more
    than one distinct score: about 1 / (2 x buckets) for balanced buckets.
    It is returned as ``max_error``.
    """
    b = with_score_bucket(df, score, "_b", buckets)
    b = b.select(*by, "_b", F.col(label).alias("_y"), F.col(score).alias("_s")).groupBy(*by, "_b").agg(
        F.sum((F.col("_y") == 1).cast("long")).alias("p"), F.sum((F.col("_y") == 0).cast("long")).alias("n"),
        (F.min("_s") < F.max("_s")).alias("_mixed"))
    # At most `buckets` rows per group: a small window.
    below = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_nb", F.coalesce(F.sum("n").over(below), F.lit(0)))
    out = b.groupBy(*by).agg(
        F.sum("p").alias("positives"), F.sum("n").alias("negatives"),
        F.sum(F.col("p") * (F.col("_nb") + F.col("n") / 2.0)).alias("_s"),
        F.sum(F.when(F.col("_mixed"), F.col("p") * F.col("n") / 2.0).otherwise(0.0)).alias("_e"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return out.select(*by, "positives", "negatives", F.when(pn > 0, F.col("_s") / pn).alias("auc"),
                      F.when(pn > 0, F.col("_e") / pn).alias("max_error"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """ROC points per group: (point, threshold, fpr, tpr), collinear interior points dropped.

    Point 0 is the start (threshold +Infinity, 0, 0); then one point per
    distinct score in descending order, kept when it is the first or last or
    when the counts at the next lower score differ from its own. No rows for
    a group missing a class.
    """
    by = list(by)
    whole = not by
    if whole:
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    d, buckets = stored_score_counts(df, label, score, by)
    # Descending order: bucket of the negated score.
    d = with_score_bucket(d.withColumn("_neg", -F.col("score")), "_neg", "_bk", buckets)
    run = ordering.running_sums(d, F.col("_bk"), [F.col("_neg")],
                                {"tp": F.col("p"), "fp": F.col("n"), "_i": F.lit(1)}, by=by)
    within = Window.partitionBy(*by, "_bk").orderBy("_neg")
    run = run.withColumn("_np", F.lead("p").over(within)).withColumn("_nn", F.lead("n").over(within))
    # First row of each bucket, matched to the bucket before it (small table).
    firsts = run.groupBy(*by, "_bk").agg(
        F.min_by(F.struct("p", "n"), "_neg").alias("_f"))
    nxt = Window.partitionBy(*by).orderBy("_bk")
    firsts = firsts.select(*by, "_bk", F.lead("_f").over(nxt).alias("_nf"))
    run = run.join(F.broadcast(firsts), on=[*by, "_bk"])
    np_ = F.coalesce(F.col("_np"), F.col("_nf.p"))
    nn_ = F.coalesce(F.col("_nn"), F.col("_nf.n"))
    keep = (F.col("_i") == 1) | np_.isNull() | (np_ != F.col("p")) | (nn_ != F.col("n"))
    kept = run.where(keep).select(*by, "score", "_neg", "_bk", "tp", "fp")
    numbered = ordering.running_sums(kept, F.col("_bk"), [F.col("_neg")], {"point": F.lit(1)}, by=by)
    totals = d.groupBy(*by).agg(F.sum("p").alias("_P"), F.sum("n").alias("_N")).where(
        (F.col("_P") > 0) & (F.col("_N") > 0))
    pts = numbered.join(F.broadcast(totals), on=by).select(*by, F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
                     (F.col("fp") / F.col("_N")).alias("fpr"), (F.col("tp") / F.col("_P")).alias("tpr"))
    start = totals.select(*by, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    out = start.unionByName(pts)
    return out.drop("_all") if whole else out


def threshold_metrics(df: DataFrame, thresholds: Sequence[float], label: str = "label", score: str = "score",
                      by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of ``score > t`` for each threshold t.

    Each row meets the fixed list of thresholds through one explode, so the
    cost is rows x thresholds in one aggregate; an undefined ratio is 0.
    """
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    long = df.select(*by, F.col(label).alias("_y"), F.col(score).alias("_s"), F.explode(ts).alias("threshold"))
    pred = F.col("_s") > F.col("threshold")
    y = F.col("_y") == 1
    c = long.groupBy(*by, "threshold").agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    return c.select(*by, "threshold", "tp", "fp", "fn", "tn", _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"))
