"""Cleaning of points and dimension tables.

Point cleaning runs in a fixed order and every quantile sees only the rows
that survived the earlier steps. Global statistics are one-row aggregates
joined back with a broadcast cross join (one row is a proven size bound), so
the whole job stays one lazy plan: the scan and the dedup shuffle are shared.

Exact percentiles keep one counter per distinct value; speed and acceleration
arrive at fixed resolution, so the number of distinct values is bounded by the
sensor range, not by the row count. ``approximate_point_caps`` is the
bounded-memory variant for feeds without that property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.config import CleaningConfig, FeatureConfig
from roadrisk.functions.columns import clip
from roadrisk.session import work_path
from roadrisk.sources.sinks import write_and_reload
from roadrisk.sources.tables import POINTS, strip_id

POINT_COLUMNS = [f.name for f in POINTS.fields]


def conform_point_ids(points: DataFrame) -> DataFrame:
    """Trim spaces and tabs around user_id and trip_id; empty becomes null."""
    return points.withColumns({"user_id": strip_id("user_id"), "trip_id": strip_id("trip_id")})


def valid_speed_rows(points: DataFrame, by_trip: bool = True) -> DataFrame:
    """IDs conformed, exact duplicates dropped, keys and speed present, speed >= 0.

    ``by_trip`` brings rows together by trip and hour, which equal rows share. So
    duplicates meet, and later sums by trip or driver shrink before they are shuffled.
    """
    rows = conform_point_ids(points).filter(F.col("user_id").isNotNull() & F.col("trip_id").isNotNull()
                                            & F.col("speed").isNotNull() & (F.col("speed") >= 0))
    return (rows.repartition("user_id", "trip_id", "hour") if by_trip else rows).dropDuplicates()


def valid_coordinates(points: DataFrame) -> DataFrame:
    return points.filter(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0))


def point_caps(rows: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """One row: exact (interpolated) speed cap and acceleration clip bounds."""
    return rows.agg(
        F.percentile("speed", cfg.speed_cap_quantile).alias("speed_cap"),
        F.percentile("accel", [cfg.accel_low_quantile, cfg.accel_high_quantile]).alias("_aq"),
    ).select("speed_cap", F.col("_aq")[0].alias("accel_low"), F.col("_aq")[1].alias("accel_high"))


def value_counts(rows: DataFrame) -> DataFrame:
    """(speed, accel, n): how often each speed and each acceleration occurs; the other column is null."""
    both = F.explode(F.array(F.struct("speed", F.lit(None).cast("double").alias("accel")), F.struct(F.lit(None).cast("double").alias("speed"), "accel")))
    return (rows.select(both.alias("_v")).select("_v.speed", "_v.accel").filter("speed is not null or accel is not null")
            .groupBy("speed", "accel").agg(F.count(F.lit(1)).alias("n")))


def caps_of_counts(counts: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """The same row as ``point_caps``, from the value counts of any number of batches."""
    counts = counts.groupBy("speed", "accel").agg(F.sum("n").alias("n"))
    return counts.agg(
        F.percentile("speed", cfg.speed_cap_quantile, F.col("n")).alias("speed_cap"),
        F.percentile("accel", [cfg.accel_low_quantile, cfg.accel_high_quantile], F.col("n")).alias("_aq"),
    ).select("speed_cap", F.col("_aq")[0].alias("accel_low"), F.col("_aq")[1].alias("accel_high"))


def approximate_point_caps(points: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Caps from ``percentile_approx``: actual column values within a rank error.

    Memory per task is bounded by the accuracy, not by distinct values; the
    rank error is about ``n / accuracy``.
    """
    rows = valid_speed_rows(points, by_trip=False)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("speed", cfg.speed_cap_quantile, cfg.approx_accuracy).alias("speed_p99"),
        F.percentile_approx("accel", [cfg.accel_low_quantile, cfg.accel_high_quantile],
                            cfg.approx_accuracy).alias("_aq"),
    ).select(F.col("rows").cast("long"), F.col("speed_p99").cast("double"),
             F.col("_aq")[0].cast("double").alias("accel_p01"),
             F.col("_aq")[1].cast("double").alias("accel_p99"))


def apply_caps(rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Cap speed and clip acceleration with the one-row ``caps`` table."""
    capped = rows.crossJoin(F.broadcast(caps)).withColumns({
        "speed": F.least(F.col("speed"), F.col("speed_cap")),
        "accel": clip("accel", F.col("accel_low"), F.col("accel_high")),
    })
    return capped.select(*POINT_COLUMNS)


def clean_points(points: DataFrame, cfg: CleaningConfig = CleaningConfig(),
                 caps: DataFrame | None = None, materialize: bool = True) -> DataFrame:
    """The clean points table.

    Order: conform IDs, drop exact duplicates, drop null keys and null or
    negative speeds, cap speed at its 99th percentile, clip accel to its 1st and
    99th percentiles (null stays null), keep valid coordinates.
    ``caps`` overrides the fitted bounds (for example approximate or stored ones).

    The caps and the capped rows both read the deduplicated rows. Spark pushes
    the coordinate filter below the dedup on one side only, so the two sides
    would not share the dedup shuffle; ``materialize`` writes the deduplicated
    rows once under the shared checkpoint folder instead. They are written by
    column, so each later step reads only what it needs.
    """
    rows = valid_speed_rows(points.select(*POINT_COLUMNS))
    if caps is None and materialize:
        spark = points.sparkSession
        rows = write_and_reload(spark, rows, work_path(spark, "distinct_points"))
    caps = point_caps(rows, cfg) if caps is None else caps
    return valid_coordinates(apply_caps(rows, caps))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Dedup exact rows, then null claim -> 0 and null severity -> 0.0; IDs trimmed."""
    return (labels.select("trip_id", "user_id", "claim", "severity")
            .dropDuplicates()
            .select(F.btrim("trip_id", F.lit(" \t")).alias("trip_id"),
                    F.btrim("user_id", F.lit(" \t")).alias("user_id"),
                    F.coalesce("claim", F.lit(0)).cast("int").alias("claim"),
                    F.coalesce("severity", F.lit(0.0)).cast("double").alias("severity")))


def clean_profiles(profiles: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Dedup; impute age by median; keep ages in range; impute then cap mileage."""
    cols = profiles.columns
    dedup = profiles.dropDuplicates()
    age_median = dedup.agg(F.median("age").alias("_age_med"))
    aged = (dedup.crossJoin(F.broadcast(age_median))
            .withColumn("age", F.coalesce("age", "_age_med"))
            .filter(F.col("age").between(cfg.age_min, cfg.age_max))
            .select(*cols))
    mileage_median = aged.agg(F.median("annual_mileage_declared").alias("_mil_med"))
    return (aged.crossJoin(F.broadcast(mileage_median))
            .withColumn("annual_mileage_declared",
                        clip(F.coalesce("annual_mileage_declared", "_mil_med"),
                             None, cfg.mileage_cap))
            .select(*cols))


VEHICLE_NUMERIC = ("year", "airbags", "sensors", "safety_features_count")


def clean_vehicles(vehicles: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Dedup; impute the numeric attributes by median; keep plausible model years."""
    cols = vehicles.columns
    dedup = vehicles.dropDuplicates()
    medians = dedup.agg(*[F.median(c).alias(f"_med_{c}") for c in VEHICLE_NUMERIC])
    filled = (dedup.crossJoin(F.broadcast(medians))
              .withColumns({c: F.coalesce(c, f"_med_{c}") for c in VEHICLE_NUMERIC}))
    return (filled.filter(F.col("year").between(float(cfg.year_min), float(cfg.as_of_year + 1)))
            .select(*cols))


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """Trim both IDs and drop exact duplicates."""
    return (assignments.select(strip_id("user_id").alias("user_id"),
                               strip_id("vehicle_id").alias("vehicle_id"))
            .dropDuplicates())
