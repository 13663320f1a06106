"""Readers: CSV copies of the tables give the same results as parquet; aliases and case."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from roadrisk.operators.cleaning import valid_speed_rows
from roadrisk.plans import dashboard
from roadrisk.sources.tables import POINTS, SCHEMAS, conform, read_points

from helpers import assert_same_rows


def test_csv_tables_match_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-csv-")
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        df.coalesce(1).write.option("header", True).csv(os.path.join(out, f"{name}.csv"))
    got = dashboard.driver_premium_dashboard(spark, out)
    expected = dashboard.driver_premium_dashboard(spark, small_dir).toPandas()
    assert_same_rows(got, expected)


def test_conform_matches_names_ignoring_case_and_aliases(spark):
    raw = spark.createDataFrame([("D1", "T1", "3", 10.5, "35")], "USER_ID string, Trip_Id string, ts string, "
                                                                "SPEED double, `limit` string")
    df = conform(raw, POINTS, {"limit": "speed_limit"})
    r = df.first()
    assert df.columns == [f.name for f in POINTS.fields]
    assert (r["user_id"], r["trip_id"], r["ts"], r["speed"], r["speed_limit"]) == ("D1", "T1", 3, 10.5, 35.0)
    assert r["accel"] is None and r["recorded_at"] is None


def test_approximate_caps_within_rank_error(spark, small_dir):
    import numpy as np
    from roadrisk.operators.cleaning import approximate_point_caps, valid_speed_rows
    from roadrisk.sources.tables import read_table
    raw = read_table(spark, small_dir, "trip_points")
    caps = approximate_point_caps(raw).first()
    rows = valid_speed_rows(raw).select("speed", "accel").toPandas()
    assert caps["rows"] == len(rows)
    for col, q, value in (("speed", 0.99, caps["speed_p99"]), ("accel", 0.01, caps["accel_p01"]),
                          ("accel", 0.99, caps["accel_p99"])):
        vals = np.sort(rows[col].dropna().to_numpy())
        n = len(vals)
        assert value in set(vals)
        lo, hi = np.searchsorted(vals, value, "left"), np.searchsorted(vals, value, "right")
        target = q * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approximate_ingest_keeps_rows(spark, small_dir):
    from roadrisk.plans.features import ingest_points
    exact = ingest_points(spark, small_dir)
    approx = ingest_points(spark, small_dir, approximate=True)
    assert exact.count() == approx.count()


def test_cleaning_brings_the_points_of_a_trip_together(spark, small_dir):
    """So that later sums by trip and driver shuffle a row for each trip, not for each point."""
    rows = valid_speed_rows(read_points(spark, small_dir).repartition(8))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = rows.select("user_id", "trip_id", "hour", F.spark_partition_id().alias("place")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({tuple(x) for x in places}) == len({tuple(x)[:3] for x in places}) and len({x.place for x in places}) > 1
