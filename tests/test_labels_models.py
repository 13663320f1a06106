"""Split and label laws, and bundle reload on the smallest tables."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from roadrisk.config import LabelConfig, ModelConfig
from roadrisk.operators import labels as lab
from roadrisk.operators import models as mdl
from roadrisk.plans import modeling
from roadrisk.plans.features import FROM_TABLE, build_driver_features, delivered_features


def test_split_is_by_driver_and_sized(spark, small_dir):
    feats = build_driver_features(spark, small_dir)
    split = lab.driver_split(feats)
    n = feats.select("user_id").distinct().count()
    assert split.count() == n
    assert split.filter(F.col("split") == "test").count() == math.ceil(0.25 * n)
    # Fan-out of rows never changes a driver's side.
    doubled = feats.unionByName(feats)
    again = lab.driver_split(doubled)
    assert split.exceptAll(again).count() == 0


def test_guarded_threshold_prefers_first_passing_share(spark):
    scores = spark.createDataFrame([(float(i),) for i in range(20)], "s double")
    r = lab.guarded_threshold(scores, "s", LabelConfig()).first()
    # The 70th percentile of 0..19 with linear interpolation is 13.3: 6 at or above, 14 below.
    assert abs(r["threshold"] - 13.3) < 1e-9 and r["share"] == 0.30
    assert (r["positives"], r["negatives"]) == (6, 14)
    few = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "s double")
    r = lab.guarded_threshold(few, "s").first()
    assert r["share"] is None and r["threshold"] == 2.0


def test_test_rows_never_move_fitted_values(spark, small_dir):
    feats = build_driver_features(spark, small_dir)
    rows = feats.join(lab.driver_split(feats), "user_id")
    base = lab.claims_label(rows).select("threshold").first()[0]
    shifted = rows.withColumn("claim_rate", F.when(F.col("split") == "test", F.lit(99.0))
                              .otherwise(F.col("claim_rate")))
    assert lab.claims_label(shifted).select("threshold").first()[0] == base


def test_bundle_reload_scores_identically(spark, small_dir):
    cfg = ModelConfig(rf_trees=20, gbt_rounds=3, folds=3, calibration_folds=3, inner_calibration_folds=2)
    feats = build_driver_features(spark, small_dir)
    prepared = mdl.prepare(feats, cfg)
    trained = mdl.train_models(prepared, cfg)
    path = tempfile.mkdtemp(prefix="run-bundle-") + "/bundle"
    mdl.save_bundle(trained, path, cfg)
    labelled = mdl.label_rows(feats)
    a = mdl.load_bundle(spark, path).score(labelled)
    # The models still in memory give the same probabilities as those read back.
    held = mdl.Bundle({"best_model": trained.best, "thresholds": trained.thresholds},
                      {"entries": prepared.entries, "scaler": prepared.scaler.to_json(), "selected": prepared.selected}, trained.models)
    b = held.score(labelled)
    assert a.count() == feats.count()
    assert set(trained.models) == {"logreg", "rf", "xgb"}
    assert a.exceptAll(b).count() == 0
    probs = [r["risk_probability"] for r in a.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert trained.comparison.filter("is_best").count() == 1


def test_incomplete_bundle_is_an_error(spark):
    import pytest
    with pytest.raises(FileNotFoundError):
        mdl.load_bundle(spark, tempfile.mkdtemp(prefix="run-empty-"))


def test_sigmoid_calibrated_bundle_reloads(spark, small_dir):
    cfg = ModelConfig(rf_trees=10, gbt_rounds=3, folds=2, calibration_folds=2, inner_calibration_folds=2,
                      calibration="sigmoid")
    feats = build_driver_features(spark, small_dir)
    trained = mdl.train_models(mdl.prepare(feats, cfg), cfg)
    path = tempfile.mkdtemp(prefix="run-bundle-") + "/bundle"
    mdl.save_bundle(trained, path, cfg)
    labelled = mdl.label_rows(feats)
    a = mdl.load_bundle(spark, path).score(labelled)
    assert a.exceptAll(mdl.load_bundle(spark, path).score(labelled)).count() == 0
    assert a.filter((F.col("risk_probability") < 0) | (F.col("risk_probability") > 1)).count() == 0


def test_absent_and_empty_tables_give_the_same_scores(spark, small_dir, tmp_path):
    cfg = ModelConfig(rf_trees=5, gbt_rounds=5, folds=2, calibration_folds=2, inner_calibration_folds=2)
    found = modeling.points_only_scores(spark, small_dir, cfg, f"{tmp_path}/out")
    feats = build_driver_features(spark, small_dir).select("user_id", "n_trips", "events_per_trip").distinct()
    assert found.select("user_id", "n_trips", "events_per_trip").exceptAll(feats).count() == 0 and found.count() == feats.count()
    assert {x.label_source for x in spark.read.parquet(f"{tmp_path}/out/scores").collect()} == {"behavioral_synthetic"}
    for kind in ("absent", "empty"):
        for name in ("trip_points", *FROM_TABLE, "vehicle_assignments"):
            table = spark.read.parquet(f"{small_dir}/{name}.parquet")
            if name == "trip_points" or kind == "empty":
                (table if name == "trip_points" else table.limit(0)).write.parquet(f"{tmp_path}/{kind}/{name}.parquet")
    (a, skipped), (b, also) = (delivered_features(spark, f"{tmp_path}/{kind}") for kind in ("absent", "empty"))
    assert skipped == also == list(FROM_TABLE) and a.columns == b.columns and a.count() == b.count() == feats.count()
    assert set(a.columns) >= {"user_id", "vehicle_id", "n_trips", "hard_brake_rate"} and "claim_rate" not in a.columns


@pytest.mark.parametrize("job", [modeling.score_drivers, modeling.rescore_from_bundle, modeling.score_and_quote])
def test_scoring_builds_features_once_for_training_too(spark, monkeypatch, tmp_path, job):
    built, given = [], []

    def train(spark, base_dir, cfg, features=None):
        given.append(features)
        raise InterruptedError

    monkeypatch.setattr(modeling, "_features", lambda *_: built.append("features") or built[-1])
    monkeypatch.setattr(modeling, "_bundle_note", lambda *_: f"{tmp_path}/none")
    monkeypatch.setattr(modeling, "_train_anew", train)
    with pytest.raises(InterruptedError):
        job(spark, str(tmp_path))
    assert built == given == ["features"]
