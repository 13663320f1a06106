"""Claims learned from driving: laws on small tables, and map cells against plain counts."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import functions as F

from roadrisk.operators import aggregates as agg_ops
from roadrisk.plans import claims
from roadrisk.plans.features import cell_coverage

QUICK = replace(claims.CLAIM_MODEL, gbt_rounds=15)


def _tables(spark, small_dir, folder, **changed) -> str:
    """A copy of the small tables with some of them changed."""
    for name in ("trip_points", "trip_labels", "driver_profile", "vehicle_info", "vehicle_assignments", "area_context"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        changed.get(name, lambda x: x)(table).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_trip_prices_follow_from_probabilities(spark, small_dir, tmp_path):
    found = claims.trip_claim_pricing(spark, small_dir, QUICK, out_path=f"{tmp_path}/out")
    rows = {x.trip_id: x for x in found.collect()}
    assert len(rows) == found.count() > 0 and {x.split for x in rows.values()} == {"train", "test"}
    assert all(0 <= x.p_claim <= 1 and x.expected_loss == x.p_claim * x.expected_severity and x.suggested_premium == 1000 * x.premium_multiplier
               for x in rows.values())
    assert all(x.tier == "Very Low" for x in rows.values() if x.p_claim < 0.1)
    groups = spark.read.parquet(f"{tmp_path}/out/groups")
    assert groups.filter("level = 'driver'").count() == found.select("user_id").distinct().count()
    mean = found.filter("user_id is not null").groupBy("user_id").agg(F.min("expected_loss").alias("low"), F.max("expected_loss").alias("high"))
    near = groups.filter("level = 'driver'").join(mean, F.col("group_id") == F.col("user_id"))
    assert near.filter("expected_loss < low - 1e-6 or expected_loss > high + 1e-6").count() == 0

    # Claims of test trips change no probability.
    tested = found.filter("split = 'test'").select("trip_id").withColumn("tested", F.lit(1)).checkpoint()
    other = _tables(spark, small_dir, tmp_path / "other", trip_labels=lambda x: x.join(tested, "trip_id", "left").withColumn(
        "claim", F.when(F.col("tested") == 1, 1).otherwise(F.col("claim"))).drop("tested"))
    again = {x.trip_id: x.p_claim for x in claims.trip_claim_pricing(spark, other, QUICK).collect()}
    assert again == {k: x.p_claim for k, x in rows.items()}


def test_forecast_knows_nothing_of_what_comes_after(spark, small_dir, tmp_path):
    found = {x.user_id: x for x in claims.claim_forecast(spark, small_dir, cfg=QUICK, out_path=f"{tmp_path}/out").collect()}
    assert found and all(0 <= x.claim_probability <= 1 and x.trips > 0 for x in found.values())
    assert spark.read.parquet(f"{tmp_path}/out/quality").count() == 1
    started = F.split("trip_id", "_")[1].try_cast("long").cast("timestamp")
    later = started >= F.lit("2026-05-02").cast("timestamp")
    other = _tables(spark, small_dir, tmp_path / "other",
                    trip_points=lambda x: x.withColumns({"speed": F.when(later, 250.0).otherwise(F.col("speed")), "accel": F.when(later, 9.0).otherwise(F.col("accel"))}),
                    trip_labels=lambda x: x.withColumn("claim", F.when(later, 1).otherwise(F.col("claim"))))
    again = {x.user_id: x for x in claims.claim_forecast(spark, other, cfg=QUICK).collect()}
    assert {k: x.claim_probability for k, x in again.items()} == {k: x.claim_probability for k, x in found.items()}
    assert sum(x.claimed for x in again.values()) > sum(x.claimed for x in found.values())


def test_forecast_drops_duplicates_once(spark, small_dir, monkeypatch):
    """``clean_points`` would shuffle and write rows that are distinct already."""

    def refuse(*_):
        raise AssertionError("distinct points were cleaned from the start")

    monkeypatch.setattr(claims.clean_ops, "clean_points", refuse)
    assert not claims.claim_forecast(spark, small_dir, cfg=QUICK).isEmpty()


def test_map_levels_add_up(spark, small_dir):
    cells = claims.accident_map(spark, small_dir)
    base = cells.filter("level = 0").select("lat_cell", "lon_cell", "points", "drivers")
    covered = cell_coverage(spark, small_dir)
    assert base.exceptAll(covered).count() == 0 and covered.count() == base.count()
    rows = {(x.level, x.lat_cell, x.lon_cell): x for x in cells.collect()}
    totals: dict[tuple, list[int]] = {}
    for (level, lat, lon), x in rows.items():
        if level < 5:
            own = totals.setdefault((level + 1, math.floor(lat / 2), math.floor(lon / 2)), [0, 0])
            own[0], own[1] = own[0] + x.points, own[1] + x.hard_events
    assert totals == {k: [x.points, x.hard_events] for k, x in rows.items() if k[0] > 0}
    assert all(x.claim_trips <= x.trips and x.drivers <= x.trips for x in rows.values())


def test_pricing_features_of_a_made_up_trip(spark, tmp_path):
    """Two drivers made up for this test: one with a profile and a vehicle, one with neither."""
    points = [("a", "a_1", i, 40.0, (0.5, -0.5)[i % 2], 30.0, 0, 39.0, -76.5, 12, 0, 0.1, None, None) for i in range(4)]
    points += [("b", "b_1", 0, 20.0, None, 30.0, 1, 39.0, -76.5, 23, 1, 0.1, None, None)]
    spark.createDataFrame(points, "user_id string, trip_id string, ts long, speed double, accel double, speed_limit double, is_brake int, lat double, "
                          "lon double, hour int, rain int, distance_km double, recorded_at timestamp, received_at timestamp").write.parquet(f"{tmp_path}/trip_points.parquet")
    profile = "user_id string, policy_id string, prior_claims_count int, tickets_count int, dui_flag int, age double, annual_mileage_declared double"
    spark.createDataFrame([("a", "P1", 1, -2, None, 24.0, 9000.0), ("a", "P2", 2, None, None, 25.0, 9000.0)], profile).write.parquet(f"{tmp_path}/driver_profile.parquet")
    spark.createDataFrame([("a", "V")], "user_id string, vehicle_id string").write.parquet(f"{tmp_path}/vehicle_assignments.parquet")
    spark.createDataFrame([("V", "m", 2020.0, 4.0, 2.0, 3.0)], "vehicle_id string, make string, year double, airbags double, sensors double, "
                          "safety_features_count double").write.parquet(f"{tmp_path}/vehicle_info.parquet")
    spark.createDataFrame([(39.0, -76.5, 80.0, None)], "lat double, lon double, crime_index double, accident_index double").write.parquet(f"{tmp_path}/area_context.parquet")
    found = {x.trip_id: x for x in claims.pricing_features(spark, str(tmp_path)).collect()}
    a, b = found["a_1"], found["b_1"]
    assert (a.over_limit, a.harsh_brakes, a.mean_speed, a.night, a.crime_index, a.accident_index, a.vehicle_age, a.safety_score) == (1, 0, 40, 0, 80, 100, 6, 9)
    assert (a.prior_claims_count, a.tickets_count, a.dui_flag, a.age_18_24, a.age_25_34, a.driver_experience) == (2, 0, 0, 0, 1, 1 / 3)
    assert (b.mean_accel, b.std_accel, b.vehicle_age, b.safety_score, b.prior_claims_count, b.night, b.rain) == (0, 0, 5, 5, 0, 1, 1)
    assert sum(b[name] for name, *_ in claims.AGE_BANDS) == 0 and a.safety_index == 100 - 40 + 8 * 0.8


def test_cells_of_a_trip_summary_with_own_aggregates(spark, small_dir):
    clean = spark.createDataFrame([("t", "u", 0, 10.0, 20.0, 0, 1, 0, 0.5)], "trip_id string, user_id string, ts long, speed double, speed_limit double, "
                                  "is_brake int, hour int, rain int, accel double")
    assert agg_ops.trip_summary(clean, extra={"top": F.max("accel")}).first().top == 0.5
