"""Leaderboards, per-driver KPIs, histograms, recent points and map samples.

The per-driver views are computed for all drivers at once; a caller filters
by driver key. Top-N per driver uses ``row_number`` with a filter, which the
optimizer turns into a partial per-partition limit before the shuffle, so a
driver with a third of all points sends at most N rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.columns import round_even, zero_if_null
from roadrisk.operators.enrich import profile_names
from roadrisk.sources.tables import strip_id


def _top(dd: DataFrame, order: list, k: int) -> DataFrame:
    """First k rows of a total order, numbered 1..k (k is the report size)."""
    top = dd.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def risk_leaderboard(dd: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("risk").asc_nulls_last(), F.col("driver_id").asc()]
    top = _top(dd, order, k)
    return top.select("position", "driver_id", "name",
                      round_even(F.lit(100.0) * F.col("risk"), 1).alias("risk_pct"),
                      "predicted_premium", "n_trips", "km_total").orderBy("position")


def behavior_leaderboard(dd: DataFrame, k: int = 10) -> DataFrame:
    score = (F.lit(1.5) * zero_if_null("pct_excess_speed") + zero_if_null("hard_accel_rate")
             + zero_if_null("hard_brake_rate") + zero_if_null("events_per_100km") / F.lit(50.0))
    scored = dd.withColumn("behavior_score", score)
    top = _top(scored, [F.col("behavior_score").asc(), F.col("driver_id").asc()], k)
    return top.select("position", "driver_id", "name", "behavior_score",
                      round_even(F.lit(100.0) * F.col("pct_excess_speed"), 1).alias("excess_pct"),
                      "hard_accel_rate", "hard_brake_rate", "events_per_100km",
                      "predicted_premium").orderBy("position")


def driver_kpis(dd: DataFrame, driver_ids: list[str] | None = None) -> DataFrame:
    if driver_ids is not None:
        dd = dd.filter(F.col("driver_id").isin(list(driver_ids)))
    prob = F.coalesce("risk_probability", "synthetic_probability", F.lit(0.0))
    label = F.when(F.trim(F.col("name")) != "",
                   F.concat(F.col("driver_id"), F.lit(" — "), F.col("name"))).otherwise(F.col("driver_id"))
    return dd.select(
        "driver_id", label.alias("label"), prob.alias("probability"),
        round_even(F.lit(100.0) * prob, 1).alias("risk_pct"), "risk_category",
        round_even(F.lit(100.0) * F.col("pct_excess_speed"), 1).alias("excess_pct"),
        round_even(F.col("hard_accel_rate") + F.col("hard_brake_rate"), 2).alias("hard_events"),
        "predicted_premium")


def recent_points(flags: DataFrame, n: int = 50) -> DataFrame:
    """Latest n points per driver by trip_id then ts, both descending."""
    w = Window.partitionBy("user_id").orderBy(F.col("trip_id").desc(), F.col("ts").desc())
    return (flags.filter(F.col("trip_id").isNotNull())
            .withColumn("seq", F.row_number().over(w))
            .filter(F.col("seq") <= n)
            .select(F.col("user_id").alias("driver_id"), F.col("seq").cast("int"), "trip_id",
                    "ts", "speed", "accel", "speed_limit", "night", "rush"))


def speed_histogram(flags: DataFrame, bins: int = 35) -> DataFrame:
    """Equal-width speed bins per driver between the driver's min and max speed."""
    # One row per driver and speed value, so that a driver with very many points stays small.
    pts = (flags.filter(F.col("speed").isNotNull()).groupBy(F.col("user_id").alias("driver_id"), "speed")
           .agg(F.count(F.lit(1)).alias("_n")))
    bounds = pts.groupBy("driver_id").agg(F.min("speed").alias("_lo"), F.max("speed").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("speed") - F.col("_lo")) / width), F.lit(bins - 1))).cast("int")
    binned = (pts.join(bounds, "driver_id")
              .withColumn("bin", b).withColumn("_width", width))
    out = binned.groupBy("driver_id", "bin", "_lo", "_width").agg(
        F.sum("_n").cast("long").alias("points"),
        (F.sum(F.col("speed") * F.col("_n")) / F.sum("_n")).alias("mean_speed"))
    low = F.col("_lo") + F.col("bin") * F.col("_width")
    return out.select("driver_id", "bin", low.alias("bin_low"),
                      (low + F.col("_width")).alias("bin_high"), "points", "mean_speed")


def hour_histogram(flags: DataFrame) -> DataFrame:
    return (flags.filter(F.col("hour").between(0, 23))
            .groupBy(F.col("user_id").alias("driver_id"), "hour")
            .agg(F.count(F.lit(1)).cast("long").alias("points")))


EVENT_METRICS = (("Over limit", "pct_over_limit"), ("Excess speed", "pct_excess_speed"),
                 ("Hard accel", "hard_accel_rate"), ("Hard brake", "hard_brake_rate"),
                 ("Night", "night_frac"), ("Adverse", "adverse_frac"))


def event_rate_table(summary: DataFrame) -> DataFrame:
    """Six per-driver rates as percentages in long form, ranked from highest."""
    long = summary.select("driver_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 (F.lit(100.0) * zero_if_null(c)).alias("rate")) for m, c in EVENT_METRICS]))
        .alias("_m")).select("driver_id", "_m.metric", "_m.rate")
    w = Window.partitionBy("driver_id").orderBy(F.col("rate").desc(), F.col("metric").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def sample_points(raw: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """Reproducible per-driver sample of located points, ordered by a seeded md5."""
    pts = (raw.select(strip_id("user_id").alias("driver_id"), "trip_id", "ts", "lat", "lon")
           .filter(F.col("driver_id").isNotNull() & F.col("lat").isNotNull()
                   & F.col("lon").isNotNull()))
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("trip_id"), F.lit("")), F.lit(":"),
                         F.col("ts").cast("string")))
    order = [F.col("_key"), F.col("lat"), F.col("lon")]
    # First within each leading digit pair of the key, so that no task sorts all points of a driver.
    part = Window.partitionBy("driver_id", F.substring("_key", 1, 2)).orderBy(*order)
    cut = pts.withColumn("_key", key).withColumn("_rn", F.row_number().over(part)).filter(F.col("_rn") <= n)
    w = Window.partitionBy("driver_id").orderBy(*order)
    return (cut.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .select("driver_id", "trip_id", "ts", "lat", "lon"))


def risk_roster(scores: DataFrame, profiles: DataFrame, raw_points: DataFrame) -> DataFrame:
    """Current score per driver with name, gender and observed trips; eight columns."""
    names = profile_names(profiles)
    trips = (raw_points.select(strip_id("user_id").alias("driver_id"), "trip_id")
             .filter(F.col("driver_id").isNotNull())
             .groupBy("driver_id").agg(F.countDistinct("trip_id").cast("long").alias("trips")))
    return (scores.select("driver_id", "risk_probability", "risk_score", "risk_category")
            .join(names, "driver_id", "left")
            .join(trips, "driver_id", "left")
            .select("driver_id", F.coalesce("name", F.lit("")).alias("name"), "gender",
                    "risk_probability", "risk_score", "risk_category",
                    F.lit(None).cast("int").alias("risk_prediction"), "trips"))
