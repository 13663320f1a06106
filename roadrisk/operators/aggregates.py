"""Driver-, trip- and cell-grain aggregations.

Every rollup here is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a driver holding a third of all points contributes one partial row
per input partition rather than a third of the data to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.columns import flag, safe_div

MODEL_EVENT_FLAGS = ("speed_over_limit", "excessive_speed", "hard_accel", "hard_brake")


def driver_features(flagged: DataFrame) -> DataFrame:
    """Per-driver behaviour aggregates over clean flagged points."""
    aggs = [
        F.countDistinct("trip_id").cast("long").alias("n_trips"),
        F.avg("speed").alias("speed_mean"),
        F.stddev_samp("speed").alias("speed_std"),
        F.max("speed").alias("speed_max"),
        F.avg("accel").alias("accel_mean"),
        F.stddev_samp("accel").alias("accel_std"),
    ]
    for f in MODEL_EVENT_FLAGS:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.sum(f).cast("long").alias(f"{f}_sum")]
    aggs += [F.avg("night_driving").alias("night_driving_mean"),
             F.avg("rush_hour").alias("rush_hour_mean"),
             F.avg("bad_weather").alias("bad_weather_mean")]
    return flagged.groupBy("user_id").agg(*aggs)


def _rate_columns() -> dict:
    n = F.col("n_trips")
    cols = {f"{f}_rate": safe_div(F.col(f"{f}_sum"), n) for f in MODEL_EVENT_FLAGS}
    total = sum((F.coalesce(F.col(f"{f}_sum"), F.lit(0)) for f in MODEL_EVENT_FLAGS), F.lit(0))
    cols["events_per_trip"] = safe_div(total, n)
    return cols


def event_rates(features: DataFrame) -> DataFrame:
    """Events per trip (not per point); undefined values are 0.0."""
    return features.select("user_id", *[v.alias(k) for k, v in _rate_columns().items()])


def with_event_rates(features: DataFrame) -> DataFrame:
    """``features`` plus the event-rate columns, in one projection."""
    return features.withColumns(_rate_columns())


def eligible_drivers(features: DataFrame, min_trips: int = 5) -> DataFrame:
    return features.filter(F.col("n_trips") >= min_trips)


def dashboard_driver_stats(flags: DataFrame) -> DataFrame:
    """One pass over dashboard-flagged points giving the summary and event counts."""
    return flags.groupBy(F.col("user_id").alias("driver_id")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("trip_id").cast("long").alias("n_trips"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
        F.var_samp("speed").alias("speed_var"),
        F.sum("km").alias("km_total"),
        F.avg("over").alias("pct_over_limit"),
        F.avg("excess").alias("pct_excess_speed"),
        F.avg("hard_accel").alias("hard_accel_rate"),
        F.avg("hard_brake").alias("hard_brake_rate"),
        F.avg("brake").alias("brake_frequency"),
        F.avg("night").alias("night_frac"),
        F.avg("rush").alias("rush_frac"),
        F.avg("adverse").alias("adverse_frac"),
        (F.sum("excess") + F.sum("hard_accel") + F.sum("hard_brake")).cast("long").alias("events"),
    ).withColumn("events_per_100km",
                 F.when(F.col("km_total") > 0,
                        F.lit(100.0) * F.col("events") / F.col("km_total")).otherwise(F.lit(0.0)))


BEHAVIOR_SUMMARY_COLUMNS = ["driver_id", "rows", "n_trips", "mean_speed", "max_speed",
                            "speed_var", "km_total", "pct_over_limit", "pct_excess_speed",
                            "hard_accel_rate", "hard_brake_rate", "brake_frequency",
                            "night_frac", "rush_frac", "adverse_frac"]


def behavior_summary(flags: DataFrame) -> DataFrame:
    """Dashboard per-driver summary; rates are per point."""
    return dashboard_driver_stats(flags).select(*BEHAVIOR_SUMMARY_COLUMNS)


def events_per_100km(flags: DataFrame) -> DataFrame:
    return dashboard_driver_stats(flags).select("driver_id", "events", "km_total",
                                                "events_per_100km")


def trip_user(clean: DataFrame) -> DataFrame:
    """The driver of each trip among clean points (smallest if several)."""
    return clean.groupBy("trip_id").agg(F.min("user_id").alias("_trip_user"))


def claim_rollup(eligible: DataFrame, labels: DataFrame, clean: DataFrame) -> DataFrame:
    """Claim targets per eligible driver from cleaned labels.

    Only labels without a driver are matched to the points' trip owners, so
    the trip-grain join touches the small unattributed part of the labels.
    """
    attributed = labels.filter(F.col("user_id").isNotNull())
    orphans = (labels.filter(F.col("user_id").isNull())
               .join(trip_user(clean), "trip_id")
               .withColumn("user_id", F.col("_trip_user")).drop("_trip_user"))
    per_driver = (attributed.unionByName(orphans)
                  .groupBy("user_id")
                  .agg(F.count_if(F.col("claim") > 0).cast("long").alias("total_claims"),
                       F.sum("severity").alias("total_severity")))
    out = eligible.select("user_id", "n_trips").join(per_driver, "user_id", "left")
    claims = F.coalesce("total_claims", F.lit(0)).cast("long")
    severity = F.coalesce("total_severity", F.lit(0.0))
    return out.select(
        "user_id", "n_trips",
        claims.alias("total_claims"),
        severity.alias("total_severity"),
        safe_div(claims, F.col("n_trips")).alias("claim_rate"),
        safe_div(severity, F.col("n_trips")).alias("severity_per_trip"),
        flag(claims > 0).alias("has_any_claim"))


def driver_claim_rate(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Observed trips with a claim over observed trips; each trip counted once."""
    observed = (flags.filter(F.col("trip_id").isNotNull())
                .select(F.col("user_id").alias("driver_id"), "trip_id").distinct())
    claimed = (labels.filter(F.col("claim") > 0).select("trip_id").distinct()
               .withColumn("_claimed", F.lit(1)))
    return (observed.join(claimed, "trip_id", "left")
            .groupBy("driver_id")
            .agg(F.count(F.lit(1)).cast("long").alias("n_trips"),
                 F.count("_claimed").cast("long").alias("claims_sum"))
            .withColumn("driver_claim_rate", safe_div(F.col("claims_sum"), F.col("n_trips"))))


def trip_summary(clean: DataFrame, period_s: float = 30.0, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per-trip exposure and behaviour shares over clean points; ``extra`` adds aggregates of the caller's own."""
    extra = extra or {}
    h = F.col("hour")
    agg = clean.groupBy("trip_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).cast("long").alias("points"),
        F.max("ts").alias("_max_ts"),
        F.avg(flag(F.col("speed") > F.col("speed_limit"))).alias("over_limit_share"),
        F.avg(F.coalesce(F.col("is_brake"), F.lit(0))).alias("brake_share"),
        F.avg("speed").alias("speed_mean"),
        F.stddev_samp("speed").alias("_std"),
        F.avg(flag((h >= 22) | (h <= 5))).alias("night_share"),
        F.avg(flag(F.col("rain") > 0)).alias("rain_share"),
        *(value.alias(name) for name, value in extra.items()),
    )
    return summarize_trip_columns(agg, period_s, list(extra))


def summarize_trip_columns(agg: DataFrame, period_s: float = 30.0, extra: Sequence[str] = ()) -> DataFrame:
    duration = (F.col("_max_ts") + 1).cast("double") * F.lit(float(period_s))
    return agg.select(
        "trip_id", "user_id", "points",
        duration.alias("duration_sec"),
        (F.col("speed_mean") * duration / F.lit(3600.0)).alias("miles"),
        "over_limit_share", F.col("brake_share").cast("double").alias("brake_share"),
        "speed_mean",
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("speed_std"),
        "night_share", "rain_share", *extra)


def cell_keys(df: DataFrame) -> DataFrame:
    """0.01-degree cell of each row: nearest integer of lat*100 and lon*100, ties to even."""
    return df.withColumns({
        "lat_cell": F.rint(F.col("lat") * F.lit(100.0)).cast("long"),
        "lon_cell": F.rint(F.col("lon") * F.lit(100.0)).cast("long"),
    })


def cell_coverage(clean: DataFrame) -> DataFrame:
    return (cell_keys(clean).groupBy("lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).cast("long").alias("points"),
                 F.countDistinct("user_id").cast("long").alias("drivers")))
