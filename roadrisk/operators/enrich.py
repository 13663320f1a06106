"""Dimension joins: vehicles, map-cell context, names and the driver feature table.

All keyed joins are left outer equi-joins on string IDs. Point-grain data is
aggregated to driver x cell before it meets the cell table, so the join input
shrinks from points to visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.config import FeatureConfig
from roadrisk.operators.aggregates import cell_keys, claim_rollup
from roadrisk.sources.tables import strip_id

AREA_INDICES = ("crime_index", "accident_index", "repair_cost_index", "parts_availability_index")


def join_vehicles(drivers: DataFrame, assignments: DataFrame, vehicles: DataFrame,
                  as_of_year: int = FeatureConfig.as_of_year) -> DataFrame:
    """Drivers x their vehicles (cleaned assignments and vehicles), one row per match."""
    joined = (drivers.select("user_id")
              .join(assignments, "user_id", "left")
              .join(vehicles, "vehicle_id", "left"))
    return joined.select(
        "user_id", "vehicle_id", "make", "model", "variant", "year",
        (F.lit(float(as_of_year)) - F.col("year")).alias("vehicle_age"),
        (F.coalesce("airbags", F.lit(0.0)) + F.coalesce("sensors", F.lit(0.0))
         + F.coalesce("safety_features_count", F.lit(0.0))).alias("total_safety_features"))


def area_cells(area: DataFrame) -> DataFrame:
    """Mean of each context index per 0.01-degree cell; rows without coordinates ignored."""
    located = area.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (cell_keys(located).groupBy("lat_cell", "lon_cell")
            .agg(*[F.avg(c).alias(c) for c in AREA_INDICES]))


def area_exposure(clean: DataFrame, area: DataFrame) -> DataFrame:
    """Per driver, point-weighted mean of the cell means of the cells visited."""
    visits = (cell_keys(clean).groupBy("user_id", "lat_cell", "lon_cell")
              .agg(F.count(F.lit(1)).alias("_pts")))
    cells = area_cells(area).withColumn("_has", F.lit(1))
    j = visits.join(cells, ["lat_cell", "lon_cell"], "left")
    aggs = [F.sum(F.when(F.col("_has").isNotNull(), F.col("_pts")).otherwise(F.lit(0)))
            .cast("long").alias("matched_points")]
    for c in AREA_INDICES:
        aggs.append(F.try_divide(F.sum(F.col("_pts") * F.col(c)),
                                 F.sum(F.when(F.col(c).isNotNull(), F.col("_pts"))).cast("double"))
                    .alias(c))
    return j.groupBy("user_id").agg(*aggs)


def profile_names(profiles: DataFrame) -> DataFrame:
    """One name and gender per trimmed driver ID.

    name = first + ' ' + last with nulls as empty, trimmed; among several
    profile rows the smallest non-empty name wins, with the gender of that row.
    """
    p = profiles.select(
        strip_id("user_id").alias("driver_id"),
        F.trim(F.concat_ws(" ", F.coalesce("first_name", F.lit("")),
                           F.coalesce("last_name", F.lit("")))).alias("_name"),
        "gender", "policy_id")
    best = p.groupBy("driver_id").agg(
        F.min(F.struct((F.col("_name") == "").alias("_empty"), F.col("_name"),
                       F.col("policy_id"), F.col("gender"))).alias("_best"))
    return best.select(
        "driver_id",
        F.when(F.col("_best._empty"), F.lit("")).otherwise(F.col("_best._name")).alias("name"),
        F.col("_best.gender").alias("gender")).filter(F.col("driver_id").isNotNull())


def driver_directory(summary: DataFrame, profiles: DataFrame, assignments: DataFrame,
                     vehicles_raw: DataFrame) -> DataFrame:
    """Behaviour-summary drivers with name, gender, vehicles and a safety score."""
    names = profile_names(profiles)
    assigned = assignments.withColumnRenamed("user_id", "driver_id")
    vehicles = vehicles_raw.dropDuplicates()
    j = (summary.select("driver_id", "n_trips", "km_total")
         .join(names, "driver_id", "left")
         .join(assigned, "driver_id", "left")
         .join(vehicles, "vehicle_id", "left"))
    return j.select(
        "driver_id", F.coalesce("name", F.lit("")).alias("name"), "gender", "vehicle_id",
        "make", "model", "year",
        (F.coalesce("airbags", F.lit(0.0)) + F.coalesce("sensors", F.lit(0.0))
         + F.coalesce("safety_features_count", F.lit(0.0))).alias("safety_score"),
        "n_trips", "km_total")


FEATURE_COLUMNS = [
    "user_id", "n_trips", "speed_mean", "speed_std", "speed_max", "accel_mean", "accel_std",
    "speed_over_limit_mean", "speed_over_limit_sum", "excessive_speed_mean", "excessive_speed_sum",
    "hard_accel_mean", "hard_accel_sum", "hard_brake_mean", "hard_brake_sum",
    "night_driving_mean", "rush_hour_mean", "bad_weather_mean", "speed_over_limit_rate",
    "excessive_speed_rate", "hard_accel_rate", "hard_brake_rate", "events_per_trip",
    "policy_id", "num_drivers", "primary_use", "annual_mileage_declared", "prior_claims_count",
    "tickets_count", "dui_flag", "age", "gender", "height_cm", "years_licensed",
    "coverage_level", "num_vehicles", "good_student", "vehicle_id", "make", "model", "variant",
    "year", "vehicle_age", "total_safety_features", "matched_points", "crime_index",
    "accident_index", "repair_cost_index", "parts_availability_index", "total_claims",
    "total_severity", "claim_rate", "severity_per_trip", "has_any_claim"]


def assemble_driver_features(eligible: DataFrame, profiles: DataFrame, vehicles: DataFrame,
                             exposure: DataFrame | None, claims: DataFrame) -> DataFrame:
    """Eligible driver aggregates + profile + vehicles + area context + claim targets."""
    prof = profiles.drop("first_name", "last_name")
    out = (eligible.join(prof, "user_id", "left")
           .join(vehicles, "user_id", "left"))
    if exposure is not None:
        out = out.join(exposure, "user_id", "left")
    else:
        out = out.withColumns({"matched_points": F.lit(None).cast("long"),
                               **{c: F.lit(None).cast("double") for c in AREA_INDICES}})
    out = out.join(claims.drop("n_trips"), "user_id", "left")
    return out.select(*FEATURE_COLUMNS)


def claim_targets(eligible: DataFrame, labels: DataFrame | None, clean: DataFrame) -> DataFrame:
    """Claim rollup, or all zeros when no label table is available."""
    if labels is None:
        return eligible.select(
            "user_id", "n_trips", F.lit(0).cast("long").alias("total_claims"),
            F.lit(0.0).alias("total_severity"), F.lit(0.0).alias("claim_rate"),
            F.lit(0.0).alias("severity_per_trip"), F.lit(0).alias("has_any_claim"))
    return claim_rollup(eligible, labels, clean)
