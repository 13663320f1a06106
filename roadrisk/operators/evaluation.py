"""Evaluation of a probability column against outcomes.

Thresholds and ranking metrics come from one curve: per distinct score the
positive and negative counts, with cumulative counts from the top computed by
the bucketed running sum (no single-task window). Every candidate threshold is
then one row, and picking the best is a top-1, not a rescan per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.columns import edges_below, safe_div
from roadrisk.functions.percentiles import exact_percentiles_of
from roadrisk.functions.ranking import numeric_bucket, quantile_edges, with_global_order


def scored_outcomes(scores: DataFrame, claims: DataFrame) -> DataFrame:
    """Drivers with a probability in [0, 1] and a claim rollup row: driver_id, p, y."""
    s = scores.select("driver_id", F.col("risk_probability").alias("p")).filter(
        F.col("p").between(0.0, 1.0))
    c = claims.select(F.col("user_id").alias("driver_id"), F.col("has_any_claim").alias("y"))
    return s.join(c, "driver_id")


def class_counts(sd: DataFrame) -> DataFrame:
    return sd.agg(F.count_if(F.col("y") == 1).alias("n_pos"), F.count_if(F.col("y") != 1).alias("n_neg"))


def threshold_curve(sd: DataFrame) -> DataFrame:
    """Per distinct p: pos, neg, and tp / fp = positives / negatives with score >= p."""
    counts = sd.groupBy("p").agg(F.count_if(F.col("y") == 1).alias("pos"),
                                 F.count_if(F.col("y") != 1).alias("neg"))
    edges = quantile_edges(counts, "p")
    curve = with_global_order(counts, numeric_bucket("p", edges), [F.col("p").desc()],
                              descending_buckets=True, position=None,
                              running={"tp": F.col("pos"), "fp": F.col("neg")})
    return curve.crossJoin(F.broadcast(class_counts(sd)))


def _confusion_at(sd: DataFrame, t: float) -> DataFrame:
    pred = F.col("p") >= F.lit(float(t))
    y = F.col("y") == 1
    return sd.agg(F.count_if(pred & y).cast("long").alias("tp"),
                  F.count_if(pred & ~y).cast("long").alias("fp"),
                  F.count_if(~pred & y).cast("long").alias("fn"),
                  F.count_if(~pred & ~y).cast("long").alias("tn"))


def _single_class(sd: DataFrame) -> bool:
    row = class_counts(sd).first()
    return row["n_pos"] == 0 or row["n_neg"] == 0


def _f1(tp, fp, pos_total) -> F.Column:
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, pos_total)
    return F.lit(2.0) * precision * recall / F.greatest(precision + recall, F.lit(1e-9))


def threshold_f1(sd: DataFrame) -> DataFrame:
    """Threshold maximising F1; lowest on ties; 0.5 with one class."""
    if _single_class(sd):
        c = _confusion_at(sd, 0.5)
        return c.select(F.lit(0.5).alias("threshold"),
                        _f1(F.col("tp"), F.col("fp"), F.col("tp") + F.col("fn")).alias("f1"),
                        "tp", "fp", "fn", "tn")
    curve = threshold_curve(sd).withColumn("f1", _f1(F.col("tp"), F.col("fp"), F.col("n_pos")))
    best = curve.orderBy(F.col("f1").desc(), F.col("p").asc()).limit(1)
    return best.select(F.col("p").alias("threshold"), "f1", F.col("tp").cast("long").alias("tp"),
                       F.col("fp").cast("long").alias("fp"),
                       (F.col("n_pos") - F.col("tp")).cast("long").alias("fn"),
                       (F.col("n_neg") - F.col("fp")).cast("long").alias("tn"))


def threshold_youden(sd: DataFrame) -> DataFrame:
    """Threshold maximising TPR - FPR; highest on ties; +inf if nothing beats 0."""
    if _single_class(sd):
        c = _confusion_at(sd, 0.5)
        tpr = safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
        fpr = safe_div(F.col("fp"), F.col("fp") + F.col("tn"))
        return c.select(F.lit(0.5).alias("threshold"), (tpr - fpr).alias("youden_j"),
                        tpr.alias("tpr"), fpr.alias("fpr"))
    tpr = F.col("tp") / F.col("n_pos").cast("double")
    fpr = F.col("fp") / F.col("n_neg").cast("double")
    curve = threshold_curve(sd).withColumns({"tpr": tpr, "fpr": fpr})
    curve = curve.withColumn("youden_j", F.col("tpr") - F.col("fpr"))
    best = curve.orderBy(F.col("youden_j").desc(), F.col("p").desc()).limit(1)
    positive = F.col("youden_j") > 0
    return best.select(
        F.when(positive, F.col("p")).otherwise(F.lit(float("inf"))).alias("threshold"),
        F.when(positive, F.col("youden_j")).otherwise(F.lit(0.0)).alias("youden_j"),
        F.when(positive, F.col("tpr")).otherwise(F.lit(0.0)).alias("tpr"),
        F.when(positive, F.col("fpr")).otherwise(F.lit(0.0)).alias("fpr"))


def threshold_cost(sd: DataFrame, cost_fp: float = 1.0, cost_fn: float = 5.0) -> DataFrame:
    """Threshold minimising cost_fp * FP + cost_fn * FN; lowest on ties."""
    if _single_class(sd):
        c = _confusion_at(sd, 0.5)
        return c.select(F.lit(0.5).alias("threshold"),
                        (F.lit(cost_fp) * F.col("fp") + F.lit(cost_fn) * F.col("fn")).alias("cost"),
                        "fp", "fn")
    curve = threshold_curve(sd).withColumns({
        "fn": (F.col("n_pos") - F.col("tp")).cast("long"), "fp": F.col("fp").cast("long")})
    curve = curve.withColumn("cost", F.lit(cost_fp) * F.col("fp") + F.lit(cost_fn) * F.col("fn"))
    best = curve.orderBy(F.col("cost").asc(), F.col("p").asc()).limit(1)
    return best.select(F.col("p").alias("threshold"), "cost", "fp", "fn")


def ranking_metrics(sd: DataFrame) -> DataFrame:
    """One row: ROC AUC (ties count half) and average precision; null with one class."""
    curve = threshold_curve(sd)
    auc_term = F.col("pos") * ((F.col("n_neg") - F.col("fp")) + F.lit(0.5) * F.col("neg"))
    ap_term = (F.try_divide(F.col("pos").cast("double"), F.col("n_pos").cast("double"))
               * F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")))
    agg = curve.agg(F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"),
                    F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"))
    two = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(F.when(two, F.try_divide(F.col("_auc"), (F.col("n_pos") * F.col("n_neg")).cast("double")))
                      .alias("roc_auc"),
                      F.when(two, F.col("_ap")).alias("average_precision"))


def classification_metrics(sd: DataFrame, threshold: float | None = None) -> DataFrame:
    """ROC AUC, AP, F1, accuracy, precision, recall, Brier and log loss at a threshold."""
    if threshold is None:
        threshold = float(threshold_f1(sd).first()["threshold"])
    t = F.lit(float(threshold))
    pred = F.col("p") >= t
    y = F.col("y") == 1
    q = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    base = sd.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        (-F.avg(F.col("y") * F.log(q) + (F.lit(1) - F.col("y")) * F.log(F.lit(1.0) - q))).alias("log_loss"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return base.crossJoin(ranking_metrics(sd)).select(
        t.alias("threshold"), "n", "roc_auc", "average_precision",
        F.when(tp == 0, F.lit(0.0)).otherwise(
            F.lit(2.0) * tp / (F.lit(2.0) * tp + fp + fn)).alias("f1"),
        safe_div(tp + tn, F.col("n")).alias("accuracy"),
        safe_div(tp, tp + fp).alias("precision"),
        safe_div(tp, tp + fn).alias("recall"),
        "brier", "log_loss")


def fit_isotonic(sd: DataFrame, feature: str = "p", label: str = "y"):
    """Least-squares non-decreasing map; equal scores are pooled first.

    The fit receives one weighted row per distinct score, so its final
    pooling step handles distinct scores, not drivers.
    """
    grouped = sd.groupBy(feature).agg(F.avg(F.col(label).cast("double")).alias("_y"),
                                      F.count(F.lit(1)).cast("double").alias("_w"))
    iso = IsotonicRegression(featuresCol=feature, labelCol="_y", weightCol="_w",
                             predictionCol="calibrated", isotonic=True)
    return iso.fit(grouped)


def calibrate_isotonic(sd: DataFrame) -> DataFrame:
    model = fit_isotonic(sd)
    return model.transform(sd.select("driver_id", "p")).select(
        "driver_id", "p", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("calibrated"))


def fit_sigmoid(sd: DataFrame) -> tuple[float, float]:
    """Platt scaling: a, b of q(p) = 1 / (1 + exp(a p + b)) on smoothed targets."""
    counts = class_counts(sd).first()
    pos_t = (counts["n_pos"] + 1.0) / (counts["n_pos"] + 2.0)
    neg_t = 1.0 / (counts["n_neg"] + 2.0)
    target = F.when(F.col("y") == 1, F.lit(pos_t)).otherwise(F.lit(neg_t))
    grouped = sd.groupBy("p", "y").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    grouped = grouped.withColumn("_t", target)
    rows = grouped.select("p", F.lit(1.0).alias("label"), (F.col("_n") * F.col("_t")).alias("w")) \
        .unionByName(grouped.select("p", F.lit(0.0).alias("label"),
                                    (F.col("_n") * (F.lit(1.0) - F.col("_t"))).alias("w")))
    vec = VectorAssembler(inputCols=["p"], outputCol="features").transform(rows)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12, family="binomial")
    m = lr.fit(vec)
    return -float(m.coefficients[0]), -float(m.intercept)


def calibrate_sigmoid(sd: DataFrame) -> DataFrame:
    a, b = fit_sigmoid(sd)
    q = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * F.col("p") + F.lit(b)))
    return sd.select("driver_id", "p", q.alias("calibrated"), F.lit(a).alias("a"), F.lit(b).alias("b"))


def calibration_curve(sd: DataFrame, bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col("p") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (sd.withColumn("bin", b).groupBy("bin")
            .agg(F.count(F.lit(1)).cast("long").alias("drivers"),
                 F.avg("p").alias("mean_predicted"), F.avg("y").alias("observed_rate"))
            .select("bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"), "drivers",
                    "mean_predicted", "observed_rate",
                    (F.col("mean_predicted") - F.col("observed_rate")).alias("gap")))


def quantile_bins(df: DataFrame, value: str, probs: Sequence[float], out: str) -> DataFrame:
    """Add ``out`` = 1 + number of interpolated quantile edges strictly below ``value``.

    ``df`` is written first, as it is read several times.
    """
    df = df.checkpoint()
    edges = F.array(*(F.lit(x).cast("double") for x in exact_percentiles_of(df, [value], probs)[value]))
    return df.withColumn(out, (F.lit(1) + edges_below(F.col(value), edges)).cast("int"))


def decile_lift(sd: DataFrame) -> DataFrame:
    binned = quantile_bins(sd, "p", [i / 10 for i in range(1, 10)], "decile")
    overall = sd.agg(F.avg("y").alias("_overall"))
    return (binned.groupBy("decile")
            .agg(F.count(F.lit(1)).cast("long").alias("drivers"), F.min("p").alias("min_p"),
                 F.max("p").alias("max_p"), F.avg("y").alias("claim_rate"))
            .crossJoin(F.broadcast(overall))
            .select("decile", "drivers", "min_p", "max_p", "claim_rate",
                    F.when(F.col("_overall") > 0, F.col("claim_rate") / F.col("_overall")).alias("lift")))


def monotonicity(risk: DataFrame, features: dict[str, DataFrame]) -> DataFrame:
    """Mean risk per quintile bin of each feature; whether it rises bin over bin.

    ``risk`` has driver_id and p; each feature frame has driver_id and value.
    """
    parts = []
    for name, frame in features.items():
        j = risk.join(frame.filter(F.col("value").isNotNull()), "driver_id")
        binned = quantile_bins(j, "value", [0.2, 0.4, 0.6, 0.8], "bin")
        parts.append(binned.groupBy("bin").agg(
            F.count(F.lit(1)).cast("long").alias("drivers"), F.min("value").alias("feature_min"),
            F.max("value").alias("feature_max"), F.avg("p").alias("mean_risk"))
            .withColumn("feature", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # At most five bins per feature: the window per feature is tiny.
    w = Window.partitionBy("feature").orderBy("bin")
    out = out.withColumn("rises", F.col("mean_risk") > F.lag("mean_risk").over(w))
    mono = out.groupBy("feature").agg(
        (F.count_if(F.col("rises") == F.lit(False)) == 0).alias("monotone"))
    return out.join(mono, "feature").select("feature", "bin", "drivers", "feature_min",
                                            "feature_max", "mean_risk", "rises", "monotone")
