"""Claims learned from driving: trip prices, a monthly forecast and a map of dangerous areas.

Claims are rare and belong to trips, so models learn from trips or from a month of
them, split by driver. Every job writes its tables and models under the session's
shared folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import ActuarialConfig, FeatureConfig, LabelConfig, ModelConfig
from roadrisk.operators import actuarial as act_ops
from roadrisk.operators import aggregates as agg_ops
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import enrich as enrich_ops
from roadrisk.operators import evaluation as ev
from roadrisk.operators import flags as flag_ops
from roadrisk.operators import labels as lab
from roadrisk.operators import models as mdl
from roadrisk.session import work_path
from roadrisk.sources.sinks import write_and_reload, write_table
from roadrisk.sources.tables import Tables

#: Trees for rare claims: few, shallow and slow, as most drivers have none.
CLAIM_MODEL = ModelConfig(gbt_rounds=150, gbt_depth=4, gbt_step=0.05)

AGE_BANDS = (("age_18_24", 18, 25), ("age_25_34", 25, 35), ("age_35_49", 35, 50), ("age_50_64", 50, 65), ("age_65_plus", 65, None))


def _count(column: str) -> Column:
    """A count or flag; missing and negative ones are 0."""
    return F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("int").alias(column)


def _driver_history(profiles: DataFrame) -> DataFrame:
    """One row per driver of cleaned profiles: the largest age and counts of their rows."""
    return profiles.groupBy("user_id").agg(*(F.max(c).alias(c) for c in ("age", "prior_claims_count", "tickets_count", "dui_flag")))


def _trip_inputs(spark: SparkSession, base_dir: str, cfg: FeatureConfig = FeatureConfig()) -> tuple[DataFrame, DataFrame]:
    """The table of ``pricing_features``, written once, and the vehicle rows of every trip driver."""
    t = Tables(spark, base_dir)
    clean = clean_ops.clean_points(t.trip_points)
    trips = agg_ops.trip_summary(clean, extra={"mean_accel": F.coalesce(F.avg("accel"), F.lit(0.0)),
                                               "std_accel": F.coalesce(F.stddev_samp("accel"), F.lit(0.0))}).checkpoint()
    vehicles = enrich_ops.join_vehicles(trips.select("user_id").distinct(), clean_ops.clean_assignments(t.vehicle_assignments),
                                        clean_ops.clean_vehicles(t.vehicle_info, cfg), cfg.as_of_year).checkpoint()
    safety = act_ops.driver_safety(vehicles)
    index = act_ops.proxy_risk_loss(trips, safety).select("trip_id", "safety_index")
    ages = vehicles.groupBy("user_id").agg(F.avg("vehicle_age").alias("vehicle_age"))
    area = enrich_ops.area_exposure(clean, t.area_context)
    history = _driver_history(clean_ops.clean_profiles(t.driver_profile, cfg))
    rows = trips.join(index, "trip_id")
    for table in (safety, ages, area, history):
        rows = rows.join(table, "user_id", "left")
    age = F.col("age")
    rows = rows.select(
        "trip_id", "user_id", F.col("over_limit_share").alias("over_limit"), F.col("brake_share").alias("harsh_brakes"),
        F.col("speed_mean").alias("mean_speed"), F.col("speed_std").alias("std_speed"), "mean_accel", "std_accel", "miles", "duration_sec",
        F.col("night_share").alias("night"), F.col("rain_share").alias("rain"), F.coalesce("crime_index", F.lit(50.0)).alias("crime_index"),
        F.coalesce("accident_index", F.lit(100.0)).alias("accident_index"), F.coalesce("repair_cost_index", F.lit(1.0)).alias("repair_cost_index"),
        F.coalesce("vehicle_age", F.lit(5.0)).alias("vehicle_age"), F.coalesce("safety", F.lit(5.0)).alias("safety_score"),
        _count("prior_claims_count"), _count("tickets_count"), _count("dui_flag"),
        *(F.coalesce(((age >= low) & (age < (high or float("inf")))).cast("int"), F.lit(0)).alias(name) for name, low, high in AGE_BANDS),
        "safety_index")
    rows = rows.withColumns({
        "risk_exposure": F.col("miles") * F.col("safety_index") / 100.0, "behavioral_risk": F.col("over_limit") + F.col("harsh_brakes"),
        "driver_experience": 1.0 / (1.0 + F.col("prior_claims_count") + F.col("tickets_count"))})
    return rows.checkpoint(), vehicles


def pricing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What usage pricers know of each trip: driving, area, vehicle, history and the driver's age group."""
    return _trip_inputs(spark, base_dir)[0]


def _with_vector(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """rows with their inputs as ``features``; a missing value is -1, which trees tell from all others."""
    filled = rows.withColumns({f"_in_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in inputs})
    return VectorAssembler(inputCols=[f"_in_{c}" for c in inputs], outputCol="features").transform(filled).drop(*(f"_in_{c}" for c in inputs))


def _trips_with_claim(labels: DataFrame) -> DataFrame:
    """trip_id of trips that any cleaned label row gives a claim."""
    return labels.filter(F.col("claim") > 0).select("trip_id").distinct().withColumn("claim", F.lit(1))


#: What a claim model may learn from: nothing that names a trip or driver, or follows from claims or repair costs.
TRIP_INPUTS = ["over_limit", "harsh_brakes", "mean_speed", "std_speed", "mean_accel", "std_accel", "miles", "duration_sec", "night", "rain",
               "crime_index", "accident_index", "vehicle_age", "safety_score", "prior_claims_count", "tickets_count", "dui_flag",
               *(name for name, *_ in AGE_BANDS)]


def trip_claim_pricing(spark: SparkSession, base_dir: str, cfg: ModelConfig = CLAIM_MODEL, actuarial: ActuarialConfig = ActuarialConfig(),
                       lcfg: LabelConfig = LabelConfig(), out_path: str | None = None) -> DataFrame:
    """Price every trip from the probability that it ends in a claim, learned from other drivers' trips.

    Writes the model and three tables: trips, and miles-weighted means by driver and by vehicle.
    """
    inputs, vehicles = _trip_inputs(spark, base_dir)
    labels = clean_ops.clean_labels(Tables(spark, base_dir).trip_labels)
    rows = (_with_vector(inputs, TRIP_INPUTS).select("trip_id", "user_id", "miles", "features")
            .join(lab.driver_split(inputs, lcfg), "user_id").join(_trips_with_claim(labels), "trip_id", "left")
            .withColumn("claim", F.coalesce("claim", F.lit(0))).checkpoint())
    train = rows.filter(F.col("split") == "train").withColumn("label", F.col("claim").cast("double"))
    model = mdl.fit_claim_model(train, cfg, "trip_id")
    out_path = out_path or work_path(spark, "trip_claims")
    model.save(f"{out_path}/model")

    tier, multiplier = act_ops.probability_band(F.col("p_claim"), actuarial)
    priced = (model.predict(rows, "p_claim").crossJoin(F.broadcast(act_ops.mean_claim_severity(labels, actuarial)))
              .select("trip_id", "user_id", "miles", "split", "claim", "p_claim", F.col("severity").alias("expected_severity"),
                      (F.col("p_claim") * F.col("severity")).alias("expected_loss"), tier.alias("tier"), multiplier.alias("premium_multiplier"))
              .withColumn("suggested_premium", F.lit(actuarial.tier_base) * F.col("premium_multiplier")))
    priced = write_and_reload(spark, priced, f"{out_path}/trips")
    groups = (act_ops.exposure_rollup(priced.withColumnRenamed("premium_multiplier", "risk_multiplier"), vehicles)
              .withColumnRenamed("risk_multiplier", "premium_multiplier")
              .withColumn("suggested_premium", F.lit(actuarial.tier_base) * F.col("premium_multiplier")))
    write_table(groups, f"{out_path}/groups", partition_by=["level"])
    return priced.drop("miles")


MONTH_INPUTS = ["trips", "miles", "over_limit", "brakes", "speed", "speed_spread", "night", "rain", "age", "prior_claims_count", "tickets_count", "dui_flag"]


def claim_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2026-05-01", cfg: ModelConfig = replace(CLAIM_MODEL, gbt_depth=3),
                   out_path: str | None = None) -> DataFrame:
    """Which drivers will have a claim in the month from ``cutoff`` on, from their driving in the month before.

    The model learns how driving two months before led to claims one month before.
    Points of trips from the cutoff on are left out before any bound is fitted.
    """
    t = Tables(spark, base_dir)
    rows = write_and_reload(spark, clean_ops.valid_coordinates(clean_ops.valid_speed_rows(t.trip_points.select(*clean_ops.POINT_COLUMNS))),
                            work_path(spark, "distinct_points"))
    start = F.to_date(F.lit(cutoff))
    claims = _trips_with_claim(clean_ops.clean_labels(t.trip_labels))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.min("recorded_at")) / F.lit(86_400_000_000)).cast("int"))
    months = (rows.groupBy("trip_id").agg(F.min("user_id").alias("user_id"), day.alias("day")).filter(F.col("day").isNotNull())
              .withColumn("month", F.months_between(F.trunc("day", "month"), start).cast("int"))
              .join(claims, "trip_id", "left").checkpoint())

    # These rows are distinct already: only their own bounds are still to be applied.
    known = write_and_reload(spark, rows.join(months.filter(F.col("month") < 0).select("trip_id"), "trip_id", "left_semi"), work_path(spark, "known_points"))
    clean = clean_ops.apply_caps(known, clean_ops.point_caps(known))
    trips = agg_ops.trip_summary(clean).drop("user_id").join(months.select("trip_id", "user_id", "month"), "trip_id")
    driving = trips.filter(F.col("month").isin(-2, -1)).groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("miles").alias("miles"), F.avg("over_limit_share").alias("over_limit"),
        F.avg("brake_share").alias("brakes"), F.avg("speed_mean").alias("speed"), F.avg("speed_std").alias("speed_spread"),
        F.avg("night_share").alias("night"), F.avg("rain_share").alias("rain"))
    # What happened in a month belongs to the driving of the month before.
    outcome = months.groupBy("user_id", (F.col("month") - 1).alias("month")).agg(F.max(F.coalesce("claim", F.lit(0))).alias("claimed"))
    drivers = _with_vector(driving.join(_driver_history(clean_ops.clean_profiles(t.driver_profile)), "user_id", "left"), MONTH_INPUTS)
    drivers = (drivers.join(outcome, ["user_id", "month"], "left")
               .select("user_id", "month", "trips", "features", F.coalesce("claimed", F.lit(0)).alias("claimed")).checkpoint())

    model = mdl.fit_claim_model(drivers.filter("month = -2").withColumn("label", F.col("claimed").cast("double")), cfg, "user_id")
    out_path = out_path or work_path(spark, "claim_forecast")
    model.save(f"{out_path}/model")
    found = model.predict(drivers.filter("month = -1"), "claim_probability").select("user_id", "trips", "claimed", "claim_probability")
    found = write_and_reload(spark, found, f"{out_path}/forecast")
    judged = found.select(F.col("user_id").alias("driver_id"), F.col("claim_probability").alias("p"), F.col("claimed").alias("y"))
    write_table(ev.classification_metrics(judged, 0.5).select("roc_auc", "average_precision", "brier"), f"{out_path}/quality")
    return found


def accident_map(spark: SparkSession, base_dir: str, levels: int = 5) -> DataFrame:
    """Points, hard events, trips and claims of map cells; each level's cells join four of the level below.

    accident_index compares a cell's share of trips with a claim to that of all trips, which is 100.
    """
    t = Tables(spark, base_dir)
    flagged = agg_ops.cell_keys(flag_ops.event_flags(clean_ops.clean_points(t.trip_points)))
    visits = (flagged.groupBy("lat_cell", "lon_cell", "trip_id", "user_id")
              .agg(F.count(F.lit(1)).alias("points"), F.sum(F.greatest("hard_accel", "hard_brake")).alias("hard_events"))
              .join(_trips_with_claim(clean_ops.clean_labels(t.trip_labels)), "trip_id", "left").checkpoint())
    trip, with_claim = F.count_distinct("trip_id"), F.count_distinct(F.when(F.col("claim") == 1, F.col("trip_id")))
    share = visits.agg(F.try_divide(with_claim, trip).alias("share"))
    # An arithmetic shift rounds cells south of the equator and west of Greenwich down, too.
    nested = visits.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).withColumns(
        {c: F.expr(f"shiftright({c}, level)") for c in ("lat_cell", "lon_cell")})
    cells = (nested.groupBy("level", "lat_cell", "lon_cell")
             .agg(F.sum("points").alias("points"), F.sum("hard_events").alias("hard_events"), trip.alias("trips"),
                  F.count_distinct("user_id").alias("drivers"), with_claim.alias("claim_trips"))
             .crossJoin(F.broadcast(share))
             .withColumn("accident_index", F.when(F.col("share") > 0, 100.0 * (F.col("claim_trips") / F.col("trips")) / F.col("share"))).drop("share"))
    return write_and_reload(spark, cells, work_path(spark, "accident_map"))
