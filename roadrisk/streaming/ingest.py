"""Streaming ingestion and rollups of uploaded trip points.

Every micro-batch adds its valid rows to a table of distinct points, which compares
them only with the days they were recorded on. So no state grows with the stream, and
uploads may come late, again and in any order.

* ``stream_ingest_points``: that table itself.
* ``stream_trip_summary`` and ``stream_driver_daily_events``: what the new rows of each
  batch add to their trips or days. These parts add up to the current table.

A batch that is repeated after a crash replaces what it had written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.config import StreamConfig
from roadrisk.operators.aggregates import summarize_trip_columns
from roadrisk.operators.cleaning import POINT_COLUMNS, conform_point_ids, valid_coordinates
from roadrisk.sources.point_store import PointStore, replace_batch, utc_day
from roadrisk.sources.sinks import write_and_reload, write_table
from roadrisk.sources.tables import ALIASES, POINTS, conform, table_path
from roadrisk.session import work_path

def read_point_stream(spark: SparkSession, source: str, cfg: StreamConfig = StreamConfig()) -> DataFrame:
    """Uploaded point files as a stream, conformed to the declared point schema."""
    raw_schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(raw_schema)
    if source.endswith(".parquet") and os.path.isfile(source):
        # A single upload file: watch its folder, filtered to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    if cfg.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", cfg.max_files_per_trigger)
    for k, v in cfg.extra_options.items():
        reader = reader.option(k, v)
    return conform(reader.parquet(source), POINTS, ALIASES["trip_points"])


def valid_stream_rows(points: DataFrame) -> DataFrame:
    """Trimmed keys present, speed >= 0 and valid coordinates; no caps (a batch duty)."""
    rows = conform_point_ids(points.select(*POINT_COLUMNS))
    rows = rows.filter(F.col("user_id").isNotNull() & F.col("trip_id").isNotNull()
                       & F.col("speed").isNotNull() & (F.col("speed") >= 0))
    return valid_coordinates(rows)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, source: str, checkpoint: str, cfg: StreamConfig, each: Callable[[DataFrame, int], None],
            available_now: bool = True) -> StreamingQuery:
    """Give the valid rows of every micro-batch to ``each``."""
    writer = (valid_stream_rows(read_point_stream(spark, source, cfg)).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(each))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                  cfg: StreamConfig = StreamConfig(), available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; each distinct valid row is stored once."""
    return _stream(spark, source, checkpoint, cfg, lambda rows, batch: PointStore(rows.sparkSession, out_path).add(rows, str(batch)), available_now)


def stream_trip_rollup(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       cfg: StreamConfig = StreamConfig()) -> StreamingQuery:
    """Write what each batch adds to its trips; ``current_trips`` adds it up."""
    h = F.col("hour")

    def each(rows: DataFrame, batch: int) -> None:
        new = PointStore(rows.sparkSession, f"{out_dir}/points").add(rows, str(batch))
        parts = new.groupBy("trip_id").agg(
            F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n"), F.max("ts").alias("_max_ts"),
            F.avg("speed").alias("mean"), F.coalesce(F.var_pop("speed"), F.lit(0.0)).alias("spread"),
            F.count_if(F.col("speed") > F.col("speed_limit")).alias("over"), F.sum(F.coalesce("is_brake", F.lit(0))).alias("brakes"),
            F.count_if((h >= 22) | (h <= 5)).alias("night"), F.count_if(F.col("rain") > 0).alias("rain"))
        replace_batch(parts.withColumn("batch", F.lit(batch)), f"{out_dir}/parts", "batch")

    return _stream(spark, source, checkpoint, cfg, each)


def current_trips(spark: SparkSession, out_dir: str, period_s: float = 30.0) -> DataFrame:
    """One row per trip from the parts that its batches brought."""
    n, mean = F.sum("n"), F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n"))
    trips = spark.read.parquet(f"{out_dir}/parts").groupBy("trip_id").agg(
        F.min("user_id").alias("user_id"), n.cast("long").alias("points"), F.max("_max_ts").alias("_max_ts"), mean.alias("speed_mean"),
        F.collect_list(F.struct("n", "mean", "spread")).alias("_parts"),
        *((F.sum(c) / n).alias(name) for c, name in (("over", "over_limit_share"), ("brakes", "brake_share"), ("night", "night_share"), ("rain", "rain_share"))))
    # Deviations within each part, and of the parts from the whole; a trip has a part for each batch that reached it.
    squares = F.aggregate("_parts", F.lit(0.0), lambda total, x: total + x["n"] * (x["spread"] + (x["mean"] - F.col("speed_mean")) ** 2))
    trips = trips.withColumn("_std", F.when(F.col("points") > 1, F.sqrt(squares / (F.col("points") - 1))))
    return summarize_trip_columns(trips, period_s)


def on_time(rows: DataFrame, late_days: int) -> DataFrame:
    """Rows that say when they were recorded and were received within so many days of that."""
    late = F.unix_micros("received_at") - F.unix_micros("recorded_at") > late_days * 86_400_000_000
    return rows.filter(F.col("recorded_at").isNotNull() & ~F.coalesce(late, F.lit(False)))


def stream_daily_events(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        cfg: StreamConfig = StreamConfig()) -> StreamingQuery:
    """Write what each batch adds to its drivers' days; ``current_days`` adds it up."""
    s, lim, a = F.col("speed"), F.col("speed_limit"), F.col("accel")

    def each(rows: DataFrame, batch: int) -> None:
        new = PointStore(rows.sparkSession, f"{out_dir}/points").add(on_time(rows, cfg.late_days), str(batch))
        parts = new.groupBy("user_id", utc_day(F.col("recorded_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("points"), F.count_if(s > lim).alias("over_limit"), F.count_if(s > F.lit(1.25) * lim).alias("excessive"),
            F.count_if(a > 2.5).alias("hard_accel"), F.count_if(a < -3.0).alias("hard_brake"),
            F.sum(F.coalesce(F.col("distance_km"), F.lit(0.0))).alias("km"), F.max("received_at").alias("_received"))
        replace_batch(parts.withColumn("batch", F.lit(batch)), f"{out_dir}/parts", "batch")

    return _stream(spark, source, checkpoint, cfg, each)


def current_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per driver and day from the parts that its batches brought."""
    counts = ["points", "over_limit", "excessive", "hard_accel", "hard_brake"]
    return spark.read.parquet(f"{out_dir}/parts").groupBy("user_id", "day").agg(*(F.sum(c).alias(c) for c in counts), F.sum("km").alias("km"))


# ------------------------------------------------------------- named queries

def _points_source(spark: SparkSession, base_dir: str) -> str:
    return table_path(spark, base_dir, "trip_points")


def stream_ingest_points(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         cfg: StreamConfig = StreamConfig()) -> DataFrame:
    """Run the ingest stream over the uploaded points until caught up; return the table."""
    out_dir = out_dir or work_path(spark, "stream_points")
    _run(stream_ingest(spark, _points_source(spark, base_dir), f"{out_dir}/points", f"{out_dir}/_checkpoint", cfg))
    return spark.read.parquet(f"{out_dir}/points").select(*POINT_COLUMNS)


def stream_trip_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        cfg: StreamConfig = StreamConfig()) -> DataFrame:
    """Run the per-trip rollup until caught up and write the current trip table."""
    out_dir = out_dir or work_path(spark, "stream_trips")
    _run(stream_trip_rollup(spark, _points_source(spark, base_dir), out_dir, f"{out_dir}/_checkpoint", cfg))
    return write_and_reload(spark, current_trips(spark, out_dir), f"{out_dir}/trips")


def stream_driver_daily_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               cfg: StreamConfig = StreamConfig()) -> DataFrame:
    """Run the daily rollup until caught up; write the days that take no more uploads, and return all."""
    out_dir = out_dir or work_path(spark, "stream_daily")
    _run(stream_daily_events(spark, _points_source(spark, base_dir), out_dir, f"{out_dir}/_checkpoint", cfg))
    current = current_days(spark, out_dir)
    # What is received from now on can only belong to the last late_days days.
    newest = spark.read.parquet(f"{out_dir}/parts").agg(utc_day(F.max("_received")).alias("newest"))
    finished = current.crossJoin(F.broadcast(newest)).filter(F.date_add("day", cfg.late_days + 1) < F.col("newest")).drop("newest")
    write_table(finished, f"{out_dir}/finished_days")
    return current
