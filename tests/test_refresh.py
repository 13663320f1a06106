"""Incremental feature merge: a batch merged twice changes nothing, and the
result equals a full rebuild over all points received."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from roadrisk.plans import refresh
from roadrisk.plans.features import build_driver_features
from roadrisk.plans.refresh import FeatureStore, daily_batches
from roadrisk.sources.point_store import PointStore
from roadrisk.sources.tables import Tables


def _close(a, b, cols):
    key = ["user_id", "vehicle_id", "policy_id"]
    num = [c for c, t in a.dtypes if c in cols and t in ("double", "bigint", "int") and c not in key]
    ra = a.select(*cols).orderBy(*key, *num).collect()
    rb = b.select(*cols).orderBy(*key, *num).collect()
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for c in cols:
            if isinstance(x[c], float) and isinstance(y[c], float):
                assert abs(x[c] - y[c]) <= 1e-9 * max(1.0, abs(y[c])), c
            else:
                assert x[c] == y[c], c


def test_merge_equals_rebuild_and_is_idempotent(spark, small_dir):
    store = FeatureStore(spark, tempfile.mkdtemp(prefix="run-store-"), small_dir)
    history, today, day = daily_batches(Tables(spark, small_dir).trip_points)
    store.merge(history, "history")
    once = store.merge(today, f"day-{day}")
    twice = store.merge(today, f"day-{day}")
    full = build_driver_features(spark, small_dir)
    _close(once, twice, full.columns)
    _close(once, full, full.columns)
    assert once.filter(F.col("n_trips") < 5).count() == 0


def test_first_batch_is_stored_without_a_copy(spark, small_dir, tmp_path, monkeypatch):
    """The largest batch of a store has nothing to be compared with."""
    points = Tables(spark, small_dir).trip_points

    def refuse(*_):
        raise AssertionError("all points were copied")

    monkeypatch.setattr(type(points), "checkpoint", refuse)
    stored = PointStore(spark, f"{tmp_path}/points").add(points, "history")
    assert stored.count() == points.distinct().count()


def test_daily_refresh_trains_from_the_merged_table(spark, small_dir, tmp_path, monkeypatch):
    """Without saved models, points are not aggregated a second time for the training."""
    given = []

    def train(spark, base_dir, cfg, features=None):
        given.append(features)
        raise InterruptedError

    monkeypatch.setattr(refresh, "train_bundle", train)
    with pytest.raises(InterruptedError):
        refresh.daily_risk_refresh(spark, small_dir, out_dir=str(tmp_path))
    full = build_driver_features(spark, small_dir)
    assert given[0].dtypes == full.dtypes
    _close(given[0], full, full.columns)
