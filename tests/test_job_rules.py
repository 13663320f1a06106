"""Jobs refuse bad input instead of guessing, and the daily stream survives restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadrisk.plans.features import ingest_points
from roadrisk.plans.portfolio import quote_batch
from roadrisk.sources.tables import SCHEMAS
from roadrisk.sources.point_store import utc_day
from roadrisk.streaming.ingest import current_days, stream_daily_events, valid_stream_rows


def _copy_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-tables-")
    for name in SCHEMAS:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(
            os.path.join(out, f"{name}.parquet"))
    return out


def test_quote_batch_fails_on_score_without_driver(spark, small_dir):
    base = _copy_tables(spark, small_dir)
    feed = spark.read.parquet(os.path.join(small_dir, "score_feed.parquet"))
    # A made-up delivered score row whose driver key is blank.
    blank = feed.limit(1).withColumn("driver_id", F.lit(" \t"))
    feed.unionByName(blank).write.mode("overwrite").parquet(os.path.join(base, "score_feed.parquet"))
    with pytest.raises(ValueError):
        quote_batch(spark, base)


def test_ingest_fails_on_empty_points(spark, small_dir):
    base = _copy_tables(spark, small_dir)
    pts = spark.read.parquet(os.path.join(small_dir, "trip_points.parquet"))
    pts.limit(0).write.mode("overwrite").parquet(os.path.join(base, "trip_points.parquet"))
    with pytest.raises(ValueError):
        ingest_points(spark, base)


def test_daily_events_restart(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-daily-")
    src = os.path.join(root, "uploads")
    pts = spark.read.parquet(os.path.join(small_dir, "trip_points.parquet"))
    # Uploads arrive in received_at order; split there, as a live feed would deliver them.
    cut = pts.select(F.unix_micros("received_at").alias("u")).agg(F.median("u").alias("m")).first()["m"]
    a = pts.filter(F.unix_micros("received_at") <= cut)
    b = pts.filter(F.unix_micros("received_at") > cut)
    changes, ckpt = os.path.join(root, "changes"), os.path.join(root, "ckpt")
    a.write.parquet(os.path.join(src, "u1"))
    stream_daily_events(spark, os.path.join(src, "*"), changes, ckpt).awaitTermination()
    b.write.parquet(os.path.join(src, "u2"))
    a.limit(100).write.parquet(os.path.join(src, "u3"))          # re-sent rows
    stream_daily_events(spark, os.path.join(src, "*"), changes, ckpt).awaitTermination()
    got = current_days(spark, changes)
    valid = valid_stream_rows(pts).filter(F.col("recorded_at").isNotNull()).distinct()
    exp = valid.groupBy("user_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("points"))
    j = got.join(exp, ["user_id", "day"], "full_outer")
    assert j.count() == exp.count() == got.count()
    assert j.filter(got["points"] != exp["points"]).count() == 0
