"""Rows that share a key, drivers that share a trip, and a driver with most of the points."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from roadrisk.config import ModelConfig
from roadrisk.operators import evaluation, models, reports
from roadrisk.plans.features import build_driver_features
from roadrisk.plans.modeling import PROFILE_COLUMNS, bundle_path, quote_scored
from roadrisk.plans.refresh import FeatureStore
from roadrisk.sources.tables import SCHEMAS

NOON = datetime.datetime(2026, 4, 1, 12)


def _points(spark, trips: list[tuple[str, str]]):
    """Made-up points, four for each driver and trip, all at the same speed."""
    names = [f.name for f in SCHEMAS["trip_points"]]
    rows = [{**dict.fromkeys(names), "user_id": u, "trip_id": t, "ts": k, "speed": 30.0, "accel": 0.1, "speed_limit": 40.0,
             "is_brake": 0, "lat": 39.1, "lon": -76.5, "hour": 12, "rain": 0, "distance_km": 0.4, "recorded_at": NOON, "received_at": NOON}
            for u, t in trips for k in range(4)]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS["trip_points"])


@pytest.fixture
def folder(spark, tmp_path):
    """Points and labels only: no profile, vehicle or area table."""
    trips = [(u, f"{u}_{k}") for u in "ABC" for k in range(5)] + [("A", "S"), ("B", "S")]
    _points(spark, trips + [("B", "B_new")]).write.parquet(f"{tmp_path}/trip_points.parquet")
    spark.createDataFrame([("S", None, 1, 900.0)], SCHEMAS["trip_labels"]).write.parquet(f"{tmp_path}/trip_labels.parquet")
    return str(tmp_path), trips


def test_shared_trip_keeps_its_owner_after_a_merge(spark, folder, tmp_path):
    path, trips = folder
    store = FeatureStore(spark, f"{tmp_path}/store", path)
    store.merge(_points(spark, trips), "history")
    merged = {x.user_id: (x.n_trips, x.total_claims) for x in store.merge(_points(spark, [("B", "B_new")]), "today").collect()}
    rebuilt = {x.user_id: (x.n_trips, x.total_claims) for x in build_driver_features(spark, path).collect()}
    assert merged == rebuilt == {"A": (6, 1), "B": (7, 0), "C": (5, 0)}


def test_models_belong_to_their_input_files(spark, folder):
    path, _ = folder
    before = bundle_path(spark, path, ModelConfig())
    assert bundle_path(spark, path, ModelConfig()) == before
    spark.createDataFrame([("T", "A", 0, 0.0)], SCHEMAS["trip_labels"]).write.mode("append").parquet(f"{path}/trip_labels.parquet")
    assert bundle_path(spark, path, ModelConfig()) != before


def test_rows_with_one_key_keep_their_own_assessment(spark):
    rows = spark.createDataFrame([("D1", "V1", 30.0, "Low"), ("D1", "V1", 90.0, "Very High")],
                                 "user_id string, vehicle_id string, risk_score double, risk_category string")
    blank = {"coverage_level": "string", "good_student": "boolean", "policy_id": "string"}
    rows = rows.withColumns({c: F.lit(None).cast(blank.get(c, "double")) for c in PROFILE_COLUMNS})
    got = {x.risk_score: x.risk_assessment for x in quote_scored(rows, "2026-06-01 00:00:00").collect()}
    assert got == {30.0: "Low", 90.0: "Very High"}


def test_driver_with_most_points(spark):
    speeds = spark.range(20_000).select(F.when(F.col("id") % 50 > 0, "hot").otherwise("cold").alias("user_id"),
                                        (F.col("id") % 71).cast("double").alias("speed"))
    bins = {(x.driver_id, x.bin): (x.points, x.mean_speed) for x in reports.speed_histogram(speeds).collect()}
    own = [float(i % 71) for i in range(20_000) if i % 50]
    low = [x for x in own if x < 2]
    assert bins["hot", 0] == (len(low), pytest.approx(sum(low) / len(low)))
    assert sum(n for (d, _), (n, _) in bins.items() if d == "hot") == len(own)

    points = speeds.select("user_id", F.lit("t").alias("trip_id"), F.monotonically_increasing_id().alias("ts"), F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"))
    counts = {x.driver_id: x["count"] for x in reports.sample_points(points, n=300).groupBy("driver_id").count().collect()}
    assert counts == {"hot": 300, "cold": 300}


@pytest.mark.parametrize("objective", ["f1", "youden", "cost"])
def test_training_threshold_serves_its_objective(spark, objective):
    oof = spark.createDataFrame([(i, i / 40, int(i % 7 == 0 or i > 30)) for i in range(40)], "_row_id long, oof_probability double, label int")
    own = oof.toDF("driver_id", "p", "y")
    expected = getattr(evaluation, f"threshold_{objective}")(own).first()["threshold"]
    assert models.tuned_threshold(oof, objective) == expected
