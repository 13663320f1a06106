"""Forests against plain counts, and that many of them cost few jobs and little memory."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier, Event

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadrisk.config import ModelConfig
from roadrisk.operators import models as mdl


@pytest.fixture(scope="module")
def rows(spark):
    """Drivers made up for this test, whose label follows two of nine measures."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 9))
    y = (x[:, 0] + x[:, 4] + rng.normal(size=3000) * 0.5 > 1).astype(int)
    df = spark.createDataFrame([(f"d{i}", "v", a.tolist(), int(k)) for i, (a, k) in enumerate(zip(x, y, strict=True))],
                               "user_id string, vehicle_id string, x array<double>, label int")
    return df.select("*", array_to_vector("x").alias("features"), F.xxhash64("user_id").alias("key")).repartition(3).cache(), x, y


def test_training_holds_forests_in_a_few_bytes_a_node_and_fits_them_in_few_jobs(spark, rows):
    df, *_ = rows
    cfg = ModelConfig(rf_trees=40, folds=3, calibration_folds=4, inner_calibration_folds=3)
    train = mdl.with_folds(df.select("user_id", "vehicle_id", "label", "features"), cfg)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("forests", "all folds")
    parts = {(c, f): F.col(c) != f for c, k in mdl._calibration_columns(cfg).items() for f in range(k)}
    fitted = mdl._fit_trees("rf", train, parts, cfg)
    spark.sparkContext.setJobGroup("others", "")
    assert len(fitted) == 13 and len(tracker.getJobIdsForGroup("forests")) < 40
    nodes = sum(len(cut) for _, cut, _ in fitted[f"{mdl.FOLD}_all", 0].trees)
    assert sum(len(part) for tree in fitted[f"{mdl.FOLD}_all", 0].trees for part in tree) < 6 * nodes


def test_families_of_trees_grow_side_by_side(spark, monkeypatch):
    """Each family waits here until the other has begun too."""
    both = Barrier(2, timeout=20)

    def grow(name, rows, parts, cfg):
        both.wait()
        return {x: name for x in parts}

    monkeypatch.setattr(mdl, "_fit_trees", grow)
    monkeypatch.setattr(mdl, "_fit_fold", lambda train, column, f, name, cfg, base=None: (base, f))
    cfg = ModelConfig(folds=2, calibration_folds=3, inner_calibration_folds=2)
    with ThreadPoolExecutor(4) as pool:
        fitted = mdl.fit_calibrated(None, cfg, ["logreg", "rf", "xgb"], pool)
    assert len(fitted) == 9 and fitted["rf", "_fold_all"].pairs == [("rf", 0), ("rf", 1), ("rf", 2)]
    assert fitted["xgb", "_fold_1"].pairs == [("xgb", 0), ("xgb", 1)] and fitted["logreg", "_fold_0"].pairs == [(None, 0), (None, 1)]


def test_trees_are_calibrated_while_another_family_still_grows(monkeypatch):
    """The forests here end only after boosted trees were calibrated."""
    calibrated = Event()

    def grow(name, rows, parts, cfg):
        assert name != "rf" or calibrated.wait(20)
        return {x: name for x in parts}

    def calibrate(train, column, f, name, cfg, base=None):
        if name == "xgb":
            calibrated.set()
        return base, f

    monkeypatch.setattr(mdl, "_fit_trees", grow)
    monkeypatch.setattr(mdl, "_fit_fold", calibrate)
    cfg = ModelConfig(folds=2, calibration_folds=3, inner_calibration_folds=2)
    with ThreadPoolExecutor(4) as pool:
        fitted = mdl.fit_calibrated(None, cfg, ["rf", "xgb"], pool)
    assert fitted["rf", "_fold_all"].pairs == [("rf", 0), ("rf", 1), ("rf", 2)]


def test_regression_of_a_small_table_takes_one_task_a_step(spark, rows):
    tracker, df = spark.sparkContext.statusTracker(), rows[0].repartition(12).checkpoint()
    spark.sparkContext.setJobGroup("regression", "")
    model = mdl._fit_with_spark(df, "logreg", ModelConfig())
    spark.sparkContext.setJobGroup("others", "")
    stages = [tracker.getStageInfo(i) for j in tracker.getJobIdsForGroup("regression") for i in tracker.getJobInfo(j).stageIds]
    steps = [x.numTasks for x in stages if x is not None and "treeAggregate" in x.name]
    assert steps and max(steps) == 1
    assert abs(model.coefficients[0]) > 1 > abs(model.coefficients[1])
