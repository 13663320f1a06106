"""Results worked out by hand on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadrisk.functions.ranking import exact_percentiles
from roadrisk.operators import flags, reports
from roadrisk.plans.dashboard import feed_premiums
from roadrisk.plans.portfolio import delivered_score_premiums, fairness_audit


@pytest.mark.parametrize("values", [[1.0, 2.0, 2.0, 2.0, 9.0, None], [5.0], [], [float(x * x % 101) for x in range(500)]])
def test_exact_percentiles_interpolate_like_the_aggregate(spark, values):
    rows = spark.createDataFrame([(x,) for x in values], "x double")
    probs = [0.0, 0.2, 0.5, 0.77, 1.0]
    got = exact_percentiles(rows, "x", probs).first()[0]
    want = rows.agg(F.percentile("x", probs)).first()[0]
    assert got == (pytest.approx(want, rel=1e-12) if want else [None] * 5)


def test_fairness_covers_every_driver_by_age(spark, small_dir):
    rows = fairness_audit(spark, small_dir).collect()
    assert {x.attribute for x in rows} == {"gender", "age"}
    assert {x.group_name for x in rows if x.attribute == "gender"} <= {"female", "male", "nonbinary", "unknown"}
    assert {x.group_name for x in rows if x.attribute == "age"} <= {"16-20", "21-25", "26-35", "36-50", "51-65", "66+"}


def test_delivered_premiums_meet_the_loss_ratio(spark, small_dir):
    row = delivered_score_premiums(spark, small_dir).agg(F.sum("expected_loss"), F.sum("calibrated_premium"), F.countDistinct("factor")).first()
    assert row[0] == pytest.approx(0.75 * row[1], rel=1e-9) and row[2] == 1


def test_feed_with_other_names_and_without_distance(spark):
    feed = spark.createDataFrame([("60", "t1", " a", "50", "x"), ("40", "t1", "a ", "50", "0.0"), ("40", "t2", "b", "50", None), ("40", "t3", "\t", "50", "0")],
                                 "SPEED string, TRIP_ID string, User_Id string, LIMIT string, ACCEL string")
    got = {x.driver_id: x for x in feed_premiums(feed).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].km_total == pytest.approx(0.6) and got["b"].km_total == pytest.approx(0.3)
    # Only 60 of 50 is no more than 1.2 times the limit, so nobody has an event.
    assert got["a"].events_per_100km == 0.0 and got["a"].risk_score > got["b"].risk_score
    held_nulls = feed_premiums(feed.withColumn("distance_km", F.lit(None).cast("string"))).collect()
    assert {x.km_total for x in held_nulls} == {0.0}


def test_derived_acceleration_starts_anew_with_each_trip(spark):
    points = spark.createDataFrame([("a", "t1", 1, 40.0), ("a", "t1", 0, 10.0), ("a", "t1", 2, 10.0), ("a", "t2", 5, 90.0)],
                                   "user_id string, trip_id string, ts long, speed double")
    got = {(x.trip_id, x.ts): (x.derived_accel, x.derived_brake) for x in flags.derive_acceleration(points).collect()}
    assert got == {("t1", 0): (0.0, 0), ("t1", 1): (1.0, 0), ("t1", 2): (-1.0, 1), ("t2", 5): (0.0, 0)}


def test_recent_points_are_numbered_from_the_latest(spark):
    points = spark.createDataFrame([("a", "t1", 7), ("a", "t2", 0), ("a", "t2", 3), ("b", "t1", 1)], "user_id string, trip_id string, ts long")
    points = points.withColumns({x: F.lit(0.0) for x in ("speed", "accel", "speed_limit")} | {x: F.lit(0) for x in ("night", "rush")})
    got = sorted((x.driver_id, x.seq, x.trip_id, x.ts) for x in reports.recent_points(points, 2).collect())
    assert got == [("a", 1, "t2", 3), ("a", 2, "t2", 0), ("b", 1, "t1", 1)]
