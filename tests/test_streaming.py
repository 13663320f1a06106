"""Streaming ingest survives restarts and re-sent uploads: each valid row appears once."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from roadrisk.operators.cleaning import POINT_COLUMNS
from roadrisk.streaming.ingest import current_days, current_trips, stream_daily_events, stream_ingest, stream_trip_rollup, valid_stream_rows


def _uploads(spark, small_dir, folder):
    pts = spark.read.parquet(os.path.join(small_dir, "trip_points.parquet"))
    first, second = pts.randomSplit([0.5, 0.5], seed=11)
    # Upload 3 re-sends part of upload 1 as exact duplicates.
    resend = first.limit(200)
    return [first, second, resend], pts


def test_ingest_restart_and_resend(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(root, "uploads")
    files, pts = _uploads(spark, small_dir, src)
    out, ckpt = os.path.join(root, "points"), os.path.join(root, "ckpt")
    files[0].write.parquet(os.path.join(src, "u1"))
    # Upload folders are added below one watched folder.
    q = stream_ingest(spark, os.path.join(src, "*"), out, ckpt)
    q.awaitTermination()
    files[1].write.parquet(os.path.join(src, "u2"))
    files[2].write.parquet(os.path.join(src, "u3"))
    q = stream_ingest(spark, os.path.join(src, "*"), out, ckpt)   # restart from the checkpoint
    q.awaitTermination()
    got = spark.read.parquet(out).select(*POINT_COLUMNS)
    expected = valid_stream_rows(pts).distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_trip_rollup_updates_late_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(root, "uploads")
    files, pts = _uploads(spark, small_dir, src)
    changes, ckpt = os.path.join(root, "changes"), os.path.join(root, "ckpt")
    files[0].write.parquet(os.path.join(src, "u1"))
    stream_trip_rollup(spark, os.path.join(src, "*"), changes, ckpt).awaitTermination()
    files[1].write.parquet(os.path.join(src, "u2"))
    files[2].write.parquet(os.path.join(src, "u3"))
    stream_trip_rollup(spark, os.path.join(src, "*"), changes, ckpt).awaitTermination()
    got = current_trips(spark, changes)
    exp = (valid_stream_rows(pts).distinct().groupBy("trip_id")
           .agg(F.count(F.lit(1)).alias("points"), F.avg("speed").alias("speed_mean"), F.coalesce(F.stddev_samp("speed"), F.lit(0.0)).alias("speed_std")))
    j = got.join(exp, "trip_id", "full_outer")
    assert j.count() == exp.count() == got.count()
    assert j.filter((got["points"] != exp["points"])
                    | (F.abs(got["speed_mean"] - exp["speed_mean"]) > 1e-9)
                    | (F.abs(got["speed_std"] - exp["speed_std"]) > 1e-6)).count() == 0


def test_days_do_not_depend_on_the_order_of_uploads(spark, small_dir):
    """Points made up for this test: one row is 40 days late, one 20 days, and one comes twice."""
    columns = spark.read.parquet(os.path.join(small_dir, "trip_points.parquet")).schema

    def upload(recorded: str, received: str, ts: int):
        at = lambda x: datetime.datetime.fromisoformat(f"{x}T12:00:00+00:00")
        return ("D1", "D1_1", ts, 50.0, 0.0, 30.0, 0, 39.0, -76.5, 12, 0, 0.5, at(recorded), at(received))

    uploads = [[upload("2026-04-01", "2026-04-01", 1), upload("2026-04-01", "2026-04-01", 2)], [upload("2026-03-01", "2026-03-21", 3)],
               [upload("2026-03-01", "2026-04-10", 4)], [upload("2026-05-20", "2026-05-20", 5), upload("2026-04-01", "2026-04-01", 1)]]
    for order in ([0, 1, 2, 3], [3, 2, 1, 0]):
        root = tempfile.mkdtemp(prefix="run-stream-")
        for k in order:
            spark.createDataFrame(uploads[k], columns).coalesce(1).write.parquet(f"{root}/uploads/u{k}")
            stream_daily_events(spark, f"{root}/uploads/*", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        found = {(str(x.day), x.points, x.excessive, x.km) for x in current_days(spark, f"{root}/out").collect()}
        assert found == {("2026-04-01", 2, 2, 1.0), ("2026-03-01", 1, 1, 0.5), ("2026-05-20", 1, 1, 0.5)}
