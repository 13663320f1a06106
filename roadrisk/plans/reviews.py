"""Reports that people act on: what a car recorded on trips with a claim, weekly
feedback for drivers, and whether pricing by driving pays."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.config import PricingConfig
from roadrisk.functions.columns import round_even
from roadrisk.functions.ranking import exact_percentiles, numeric_bucket, quantile_edges
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import flags as flag_ops
from roadrisk.operators import pricing as price_ops
from roadrisk.plans import features, portfolio
from roadrisk.session import work_path
from roadrisk.sources.point_store import utc_day
from roadrisk.sources.sinks import write_and_reload
from roadrisk.sources.tables import Tables


def claim_dossiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trip with a claim, what the car recorded, and whether the claim names a driver who was not on the trip.

    Only points of claimed trips are exchanged. The hardest braking is the sample with the
    lowest acceleration; recorded values are not capped.
    """
    t = Tables(spark, base_dir)
    claims = clean_ops.clean_labels(t.trip_labels).filter("claim > 0").withColumn("user_id", F.nullif("user_id", F.lit("")))
    trips = claims.groupBy("trip_id").agg(F.count(F.lit(1)).alias("claims"), F.sum("severity").alias("cost"), F.min("user_id").alias("_named"))
    claimed = clean_ops.conform_point_ids(t.trip_points.select(*clean_ops.POINT_COLUMNS)).join(trips.select("trip_id"), "trip_id", "left_semi")
    samples = clean_ops.valid_coordinates(clean_ops.valid_speed_rows(claimed))

    braking = F.when(F.col("accel").isNotNull(), F.struct("accel", "ts", "lat", "lon", "speed", "recorded_at"))
    recorded = samples.groupBy("trip_id").agg(
        F.min("user_id").alias("_driver"), F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"), F.max("speed").alias("top_speed"),
        F.avg(F.when(F.col("speed") > F.col("speed_limit"), 1.0).otherwise(0.0)).alias("over_limit_share"), F.min(braking).alias("_braking"))
    strangers = (claims.filter("user_id is not null").select("trip_id", "user_id").distinct()
                 .join(samples.select("trip_id", "user_id").distinct(), ["trip_id", "user_id"], "left_anti")
                 .select("trip_id", F.lit(True).alias("_stranger")).distinct())
    found = F.col("_driver").isNotNull()
    return (trips.join(recorded, "trip_id", "left").join(strangers, "trip_id", "left").select(
        "trip_id", F.coalesce("_driver", "_named").alias("user_id"), "claims", "cost", found.alias("trip_found"),
        (found & F.coalesce("_stranger", F.lit(False))).alias("driver_differs"), "started_at", "ended_at", "top_speed", "over_limit_share",
        *(F.col(f"_braking.{c}").alias(f"braking_{c}") for c in ("accel", "speed", "lat", "lon")), F.col("_braking.recorded_at").alias("braking_at")))


RISKY_EVENTS = ("excessive_speed", "hard_accel", "hard_brake")


def _with_safer_than(weeks: DataFrame) -> DataFrame:
    """Add the share of a week's other drivers who have more events per distance.

    Equal rates are counted first and ordered within ranges of rates, so no task
    sorts all drivers of a week.
    """
    rate = "events_per_100km"
    rates = weeks.groupBy("week", rate).agg(F.count(F.lit(1)).alias("n")).withColumn("_range", numeric_bucket(rate, quantile_edges(weeks, rate)))
    before = (Window.unboundedPreceding, -1)
    ranges = rates.groupBy("week", "_range").agg(F.sum("n").alias("_n")).select(
        "week", "_range", F.sum("_n").over(Window.partitionBy("week")).alias("_drivers"),
        F.coalesce(F.sum("_n").over(Window.partitionBy("week").orderBy(F.desc("_range")).rowsBetween(*before)), F.lit(0)).alias("_above"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("week", "_range").orderBy(F.desc(rate)).rowsBetween(*before)), F.lit(0))
    share = rates.withColumn("_within", within).join(ranges, ["week", "_range"]).select(
        "week", rate, F.try_divide(F.col("_above") + F.col("_within"), F.col("_drivers") - 1).alias("safer_than"))
    return weeks.join(share, ["week", rate])


def weekly_driver_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver and week (from Monday, UTC): risky events per distance, the change since the
    driver's last week, how many others drove worse, and what to work on first."""
    points = flag_ops.event_flags(features.clean_points_frame(spark, base_dir)).filter("recorded_at is not null")
    week = F.trunc(utc_day(F.col("recorded_at")), "week").alias("week")
    trips = points.groupBy("user_id", week, "trip_id").agg(F.sum(F.coalesce("distance_km", F.lit(0.0))).alias("km"), *(F.sum(c).alias(c) for c in RISKY_EVENTS))
    events = sum(F.col(c) for c in RISKY_EVENTS)
    weeks = (trips.groupBy("user_id", "week").agg(F.count(F.lit(1)).alias("trips"), F.sum("km").alias("km"), *(F.sum(c).alias(c) for c in RISKY_EVENTS))
             .withColumn("events_per_100km", F.when(F.col("km") > 0, round_even(F.lit(100.0) * events / F.col("km"), 6)).otherwise(0.0)))
    weeks = _with_safer_than(write_and_reload(spark, weeks, work_path(spark, "driver_weeks")))
    last = F.lag("events_per_100km").over(Window.partitionBy("user_id").orderBy("week"))
    most = F.greatest(*RISKY_EVENTS)
    focus = F.when(most > 0, F.coalesce(*(F.when(F.col(c) == most, F.lit(c)) for c in RISKY_EVENTS)))
    return weeks.select("user_id", "week", "trips", "km", *RISKY_EVENTS, "events_per_100km", (F.col("events_per_100km") - last).alias("change"),
                        "safer_than", focus.alias("focus"))


def rating_plan_comparison(spark: SparkSession, base_dir: str, cfg: PricingConfig = PricingConfig()) -> DataFrame:
    """Losses against premiums with and without driving behaviour, by how far the two premiums disagree.

    If behaviour tells good drivers from bad ones, loss ratios under the traditional
    premium rise from the first decile to the last, and stay level under the other.
    """
    inputs = portfolio.pricing_inputs(spark, base_dir)
    plans = {"telematics": cfg, "traditional": replace(cfg, behavioral_weight=0.0)}
    premiums = [price_ops.quote_premiums(inputs, plan).groupBy("user_id").agg(F.avg("annual_premium").alias(name)) for name, plan in plans.items()]
    losses = features.claim_rollup(spark, base_dir).select("user_id", F.col("total_severity").alias("loss"))
    drivers = losses.join(premiums[0], "user_id").join(premiums[1], "user_id").withColumn("ratio", F.col("telematics") / F.col("traditional"))
    drivers = write_and_reload(spark, drivers, work_path(spark, "rating_plans"))
    edges = exact_percentiles(drivers, "ratio", [k / 10 for k in range(1, 10)])
    decile = F.size(F.filter("edges", lambda edge: edge < F.col("ratio"))) + 1
    sums = drivers.crossJoin(F.broadcast(edges)).groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("drivers"), F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio"),
        F.sum("telematics").alias("telematics_premium"), F.sum("traditional").alias("traditional_premium"), F.sum("loss").alias("loss"))
    return sums.withColumns({f"{plan}_loss_ratio": F.col("loss") / F.col(f"{plan}_premium") for plan in plans})
