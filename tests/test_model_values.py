"""Labels, scaling, selection, fits and checks of the split against values worked out with numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from roadrisk.config import ModelConfig
from roadrisk.operators import encoding as enc
from roadrisk.operators import labels as lab
from roadrisk.operators import models as mdl
from roadrisk.operators import validation as val


@pytest.fixture(scope="module")
def drivers(spark):
    """Forty drivers made up for this test, with two measures and a label that follows the first."""
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(40, 2)), 3)
    y = (x[:, 0] + rng.normal(size=40) * 0.7 > 0.3).astype(int)
    split = np.where(np.arange(40) % 4 == 0, "test", "train")
    rows = [(f"d{i}", "v", str(s), float(a), float(b) if i % 7 else None, int(k)) for i, ((a, b), k, s) in enumerate(zip(x, y, split, strict=True))]
    return spark.createDataFrame(rows, "user_id string, vehicle_id string, split string, a double, b double, label int"), x, y, split == "train"


def test_scaling_fills_with_the_mean_and_uses_the_population_deviation(drivers):
    df, x, _, train = drivers
    scaler = enc.fit_scaler(df.filter("split = 'train'"), ["a", "b"])
    known = train & (np.arange(40) % 7 > 0)
    filled = np.where(known, x[:, 1], x[known, 1].mean())[train]
    assert np.allclose(scaler.fill, [x[train, 0].mean(), x[known, 1].mean()])
    assert np.allclose(scaler.mean, [x[train, 0].mean(), filled.mean()]) and np.allclose(scaler.std_used, [x[train, 0].std(), filled.std()])
    first = scaler.transform(df, ["user_id"]).filter("user_id = 'd0'").first()
    assert math.isclose(first.a, (x[0, 0] - x[train, 0].mean()) / x[train, 0].std()) and abs(first.b) < 1e-12


def test_selection_ranks_by_variance_between_classes(drivers):
    df, x, y, _ = drivers
    groups = [x[y == k, 0] for k in (0, 1)]
    between = sum(len(g) * (g.mean() - x[:, 0].mean()) ** 2 for g in groups)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups)
    assert math.isclose(enc.anova_f(df, ["a"])[0], between / (within / 38))
    assert enc.select_top("pqrs", [1.0, 3.0, 3.0, 0.0], 2) == [False, True, True, False]
    assert enc.select_top("pqrs", [1.0, 3.0, 3.0, 3.0], 2) == [False, True, True, False]


def test_behaviour_label_cuts_the_mean_of_scaled_rates(spark):
    """Rates made up for this test: every measure of driver i is i, and test drivers lie outside the train range."""
    rows = [(f"d{i}", "train", *[float(i)] * 6) for i in range(21)] + [("low", "test", *[-10.0] * 6), ("high", "test", *[40.0] * 6)]
    df = spark.createDataFrame(rows, "user_id string, split string, " + ", ".join(f"{c} double" for c in lab.BEHAVIOR_MEASURES))
    found = {x.user_id: x for x in lab.behavior_label(df).collect()}
    # The 70th percentile of 0, 0.05, ..., 1 is 0.7.
    assert all(math.isclose(found[f"d{i}"].behavior_score, i / 20) for i in range(21)) and math.isclose(found["d3"].threshold, 0.7)
    assert sum(x.label for k, x in found.items() if k.startswith("d")) == 7 and (found["low"].label, found["high"].label) == (0, 1)


def test_logistic_fit_is_the_optimum_of_the_weighted_penalised_likelihood(drivers):
    df, x, y, _ = drivers
    model = mdl.fit_base(df.na.fill(0.0).selectExpr("array(a, b) as x", "label").select(array_to_vector("x").alias("features"), "label"), "logreg", ModelConfig())
    inputs = np.column_stack([x[:, 0], np.where(np.arange(40) % 7, x[:, 1], 0.0)])
    weight = np.where(y == 1, 40 / (2 * y.sum()), 40 / (2 * (40 - y.sum())))
    p = 1 / (1 + np.exp(-(inputs @ model.coefficients.toArray() + model.intercept)))
    assert np.allclose(inputs.T @ (weight * (p - y)) + model.coefficients.toArray(), 0, atol=1e-3) and abs((weight * (p - y)).sum()) < 1e-3


@pytest.mark.parametrize("name", ["rf", "xgb"])
def test_trees_follow_the_label_and_repeat(drivers, name):
    df, *_ = drivers
    rows = df.na.fill(0.0).withColumn("features", array_to_vector(mdl.F.array("a", "b"))).unionByName(
        df.na.fill(0.0).withColumn("features", array_to_vector(mdl.F.array("a", "b")))).coalesce(1)
    cfg = ModelConfig(rf_trees=20, gbt_rounds=20)
    first, again = ([x.p for x in mdl._prob(mdl.fit_base(rows, name, cfg), rows, "p").select("p").collect()] for _ in range(2))
    labels = [x.label for x in rows.select("label").collect()]
    assert first == again and all(0 <= p <= 1 for p in first)
    assert np.mean([p for p, k in zip(first, labels, strict=True) if k]) > np.mean([p for p, k in zip(first, labels, strict=True) if not k]) + 0.2


def test_split_hygiene_finds_drivers_on_both_sides(spark):
    rows = [("a", "train", 1), ("a", "test", 1), ("b", "train", 0), ("c", "train", 0)]
    found = {x.split: x for x in val.split_hygiene(spark.createDataFrame(rows, "user_id string, split string, label int")).collect()}
    assert tuple(found["train"]) == ("train", 3, 3, 1, 1 / 3, False, 1) and tuple(found["test"]) == ("test", 1, 1, 1, 1.0, True, 1)


def test_stability_index_on_train_deciles(drivers):
    df, x, _, train = drivers
    found = val.feature_psi(df.select("split", "a"), ["a"]).first()
    edges = np.quantile(x[train, 0], np.arange(1, 10) / 10)
    shares = [np.bincount(np.searchsorted(edges, x[on, 0]), minlength=10) / on.sum() for on in (train, ~train)]
    e, a = (np.where(s == 0, 1e-4, s) for s in shares)
    assert found.bins == 10 and math.isclose(found.psi, ((a - e) * np.log(a / e)).sum(), rel_tol=1e-9)
