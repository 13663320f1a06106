"""Point ingestion and the driver feature table.

The feature job shuffles the points twice (exact dedup, then the per-driver
and per-trip rollups); everything after that is driver-grain. The clean
points are written once and re-read by every rollup, so a lost executor never
forces the dedup to run again.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import CleaningConfig, FeatureConfig
from roadrisk.operators import aggregates as agg_ops
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import enrich as enrich_ops
from roadrisk.operators import flags as flag_ops
from roadrisk.operators import scoring as score_ops
from roadrisk.operators import validation as valid_ops
from roadrisk.sources.sinks import write_and_reload
from roadrisk.sources.tables import Tables, read_points
from roadrisk.session import work_path


def clean_points_frame(spark: SparkSession, base_dir: str,
                       cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Clean points; the deduplicated rows behind them are checkpointed once."""
    return clean_ops.clean_points(Tables(spark, base_dir).trip_points, cfg)


def ingest_points(spark: SparkSession, base_dir: str,
                  cfg: CleaningConfig = CleaningConfig(), out_path: str | None = None,
                  approximate: bool = False) -> DataFrame:
    """Batch job: read raw points by schema, clean them and write the clean table.

    Fails when the point table is missing or empty. ``approximate`` caps with
    ``percentile_approx`` (actual values within a rank error of n / accuracy),
    the bounded-memory choice for very large point tables.
    """
    raw = read_points(spark, base_dir, require_rows=True)
    caps = None
    if approximate:
        caps = clean_ops.approximate_point_caps(raw, cfg).select(
            F.col("speed_p99").alias("speed_cap"), F.col("accel_p01").alias("accel_low"),
            F.col("accel_p99").alias("accel_high"))
    clean = clean_ops.clean_points(raw, cfg, caps=caps)
    return write_and_reload(spark, clean, out_path or work_path(spark, "clean_points"))


def approx_point_caps(spark: SparkSession, base_dir: str,
                      cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    return clean_ops.approximate_point_caps(Tables(spark, base_dir).trip_points, cfg)


def event_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_ops.event_flags(clean_points_frame(spark, base_dir))


def derive_acceleration(spark: SparkSession, base_dir: str, period_s: float = 30.0) -> DataFrame:
    return flag_ops.derive_acceleration(clean_points_frame(spark, base_dir), period_s)


def driver_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg_ops.driver_features(flag_ops.event_flags(clean_points_frame(spark, base_dir)))


def event_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg_ops.event_rates(driver_features(spark, base_dir))


def clean_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ops.clean_labels(Tables(spark, base_dir).trip_labels)


def clean_profiles(spark: SparkSession, base_dir: str,
                   cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return clean_ops.clean_profiles(Tables(spark, base_dir).driver_profile, cfg)


def clean_vehicles(spark: SparkSession, base_dir: str,
                   cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    return clean_ops.clean_vehicles(Tables(spark, base_dir).vehicle_info, cfg)


def age_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    p = clean_profiles(spark, base_dir)
    return p.select("user_id", "policy_id", "age",
                    F.when(F.col("age") < 25, 1).otherwise(0).alias("young_driver"),
                    F.when(F.col("age") > 65, 1).otherwise(0).alias("senior_driver"))


def _eligible(clean: DataFrame, cfg: FeatureConfig) -> DataFrame:
    feats = agg_ops.driver_features(flag_ops.event_flags(clean))
    return agg_ops.eligible_drivers(feats, cfg.min_trips)


def claim_rollup(spark: SparkSession, base_dir: str,
                 cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    clean = clean_points_frame(spark, base_dir)
    return agg_ops.claim_rollup(_eligible(clean, cfg), clean_ops.clean_labels(t.trip_labels), clean)


def trip_summary(spark: SparkSession, base_dir: str, period_s: float = 30.0) -> DataFrame:
    return agg_ops.trip_summary(clean_points_frame(spark, base_dir), period_s)


def cell_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg_ops.cell_coverage(clean_points_frame(spark, base_dir))


def join_vehicles(spark: SparkSession, base_dir: str,
                  cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    clean = clean_points_frame(spark, base_dir)
    return enrich_ops.join_vehicles(_eligible(clean, cfg),
                                    clean_ops.clean_assignments(t.vehicle_assignments),
                                    clean_ops.clean_vehicles(t.vehicle_info, cfg), cfg.as_of_year)


def area_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich_ops.area_exposure(clean_points_frame(spark, base_dir), t.area_context)


def driver_feature_frame(spark: SparkSession, base_dir: str, clean: DataFrame,
                         cfg: FeatureConfig = FeatureConfig(),
                         all_clean: DataFrame | None = None, only: Collection[str] | None = None) -> DataFrame:
    """The driver feature table from given clean points (lazy).

    Missing profile, vehicle or assignment tables leave their columns empty. Claims
    without a driver go to the trip's owner among ``all_clean``, by default ``clean``.
    Tables outside ``only``, if given, count as missing.
    """
    t = Tables(spark, base_dir, only)
    feats = agg_ops.with_event_rates(agg_ops.driver_features(flag_ops.event_flags(clean)))
    # Vehicles, claims and the result all start from these drivers.
    eligible = agg_ops.eligible_drivers(feats, cfg.min_trips).checkpoint()
    profiles = clean_ops.clean_profiles(t.or_empty("driver_profile"), cfg)
    vehicles = enrich_ops.join_vehicles(eligible,
                                        clean_ops.clean_assignments(t.or_empty("vehicle_assignments")),
                                        clean_ops.clean_vehicles(t.or_empty("vehicle_info"), cfg),
                                        cfg.as_of_year)
    area = t.optional("area_context")
    exposure = enrich_ops.area_exposure(clean, area) if area is not None else None
    labels = t.optional("trip_labels")
    claims = enrich_ops.claim_targets(eligible, clean_ops.clean_labels(labels)
                                      if labels is not None else None,
                                      clean if all_clean is None else all_clean)
    return enrich_ops.assemble_driver_features(eligible, profiles, vehicles, exposure, claims)


def build_driver_features(spark: SparkSession, base_dir: str,
                          cfg: FeatureConfig = FeatureConfig(),
                          out_path: str | None = None) -> DataFrame:
    """Feature job: clean points (written), driver aggregates, dimensions, claims (written).

    The returned DataFrame reads the written table, so label, split and model
    steps start from storage rather than from the point shuffles.
    """
    clean = ingest_points(spark, base_dir)
    features = driver_feature_frame(spark, base_dir, clean, cfg)
    return write_and_reload(spark, features, out_path or work_path(spark, "driver_features"))


#: The columns of the feature table that come from each table an insurer may not deliver.
FROM_TABLE = {
    "driver_profile": ("policy_id", "num_drivers", "primary_use", "annual_mileage_declared", "prior_claims_count", "tickets_count", "dui_flag",
                       "age", "gender", "height_cm", "years_licensed", "coverage_level", "num_vehicles", "good_student"),
    "vehicle_info": ("make", "model", "variant", "year", "vehicle_age", "total_safety_features"),
    "area_context": ("matched_points", "crime_index", "accident_index", "repair_cost_index", "parts_availability_index"),
    "trip_labels": ("total_claims", "total_severity", "claim_rate", "severity_per_trip", "has_any_claim"),
}


def delivered_features(spark: SparkSession, base_dir: str, only: Collection[str] | None = None) -> tuple[DataFrame, list[str]]:
    """The driver feature table without the columns of tables that are absent or empty, and the names of these tables."""
    tables = Tables(spark, base_dir, only)
    skipped = [name for name in FROM_TABLE if tables.or_empty(name).isEmpty()]
    features = driver_feature_frame(spark, base_dir, ingest_points(spark, base_dir), only=only)
    features = features.drop(*(c for name in skipped for c in FROM_TABLE[name]))
    return write_and_reload(spark, features, work_path(spark, "driver_features")), skipped


def normalize_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_ops.normalize_scores(Tables(spark, base_dir).score_feed)


def upsert_scores(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the delivered score feed into the stored current-score table."""
    store = score_ops.ScoreStore(spark, store_path or work_path(spark, "current_scores"))
    return store.merge(score_ops.normalize_scores(Tables(spark, base_dir).score_feed))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = score_ops.latest_scores(score_ops.normalize_scores(Tables(spark, base_dir).score_feed))
    return score_ops.score_distribution(scores)


def quality_gates(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_ops.quality_gates(Tables(spark, base_dir).trip_points)
