"""Threshold choice, ranking metrics and calibration laws on scores the test builds."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from roadrisk.operators import evaluation as ev


@pytest.fixture(scope="module")
def sd(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        p = round(rnd.random(), 2)          # ties on purpose
        y = 1 if rnd.random() < p * 0.6 else 0
        rows.append((f"d{i}", p, y))
    rows += [("edge0", 0.0, 0), ("edge1", 1.0, 1)]
    return spark.createDataFrame(rows, "driver_id string, p double, y int"), pd.DataFrame(
        rows, columns=["driver_id", "p", "y"])


def _brute(pdf):
    out = []
    P, N = (pdf.y == 1).sum(), (pdf.y == 0).sum()
    for t in sorted(pdf.p.unique()):
        pred = pdf.p >= t
        tp = int((pred & (pdf.y == 1)).sum()); fp = int((pred & (pdf.y == 0)).sum())
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / P
        f1 = 2 * prec * rec / max(prec + rec, 1e-9)
        out.append((t, f1, tp / P - fp / N, fp + 5 * (P - tp)))
    return out


def test_thresholds_match_brute_force(sd):
    df, pdf = sd
    cands = _brute(pdf)
    best_f1 = max(c[1] for c in cands)
    t_f1 = min(c[0] for c in cands if c[1] == best_f1)
    best_j = max(c[2] for c in cands)
    t_j = max(c[0] for c in cands if c[2] == best_j)
    best_cost = min(c[3] for c in cands)
    t_cost = min(c[0] for c in cands if c[3] == best_cost)
    assert ev.threshold_f1(df).first()["threshold"] == t_f1
    assert ev.threshold_youden(df).first()["threshold"] == t_j
    assert ev.threshold_cost(df).first()["threshold"] == t_cost


def test_auc_and_ap_match_brute_force(sd):
    df, pdf = sd
    pos, neg = pdf[pdf.y == 1].p.values, pdf[pdf.y == 0].p.values
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    ap, prev_r = 0.0, 0.0
    for t in sorted(pdf.p.unique(), reverse=True):
        pred = pdf.p >= t
        tp = (pred & (pdf.y == 1)).sum()
        prec, rec = tp / pred.sum(), tp / len(pos)
        ap += (rec - prev_r) * prec
        prev_r = rec
    m = ev.classification_metrics(df, 0.5).first()
    assert m["roc_auc"] == pytest.approx(auc, rel=1e-12)
    assert m["average_precision"] == pytest.approx(ap, rel=1e-12)
    assert m["n"] == len(pdf)


def test_one_class_falls_back_to_half(spark):
    df = spark.createDataFrame([("a", 0.2, 0), ("b", 0.7, 0)], "driver_id string, p double, y int")
    assert ev.threshold_f1(df).first()["threshold"] == 0.5
    m = ev.classification_metrics(df, 0.5).first()
    assert m["roc_auc"] is None and m["average_precision"] is None


def test_isotonic_is_monotone_and_mean_preserving(sd):
    df, pdf = sd
    out = ev.calibrate_isotonic(df).toPandas().sort_values("p")
    assert (np.diff(out["calibrated"].values) >= -1e-12).all()
    assert out["calibrated"].mean() == pytest.approx(pdf["y"].mean(), rel=1e-9)


def test_sigmoid_targets_are_a_fixed_point(sd):
    df, pdf = sd
    out = ev.calibrate_sigmoid(df).toPandas()
    a, b = out["a"].iloc[0], out["b"].iloc[0]
    npos, nneg = (pdf.y == 1).sum(), (pdf.y == 0).sum()
    t = np.where(pdf.y == 1, (npos + 1) / (npos + 2), 1 / (nneg + 2))
    q = 1 / (1 + np.exp(a * pdf.p.values + b))
    # At the optimum the gradient of the cross-entropy vanishes.
    assert abs(np.sum(q - t)) < 1e-3 * len(t)
    assert abs(np.sum((q - t) * pdf.p.values)) < 1e-3 * len(t)
