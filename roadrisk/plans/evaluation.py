"""Evaluation of delivered scores against observed claims.

Scored drivers are the current delivered scores with a probability in
[0, 1] joined to the claim rollup of drivers with enough trips; the outcome is
whether the driver had any claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import aggregates as agg_ops
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import evaluation as eval_ops
from roadrisk.operators import flags as flag_ops
from roadrisk.operators import scoring as score_ops
from roadrisk.plans.portfolio import claim_rollup_frame
from roadrisk.sources.tables import Tables


def scored_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = score_ops.latest_scores(score_ops.normalize_scores(Tables(spark, base_dir).score_feed))
    sd = eval_ops.scored_outcomes(scores, claim_rollup_frame(spark, base_dir))
    # Scored drivers feed several passes (curve, confusion, fits); cut the lineage once.
    return sd.checkpoint()


def threshold_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.threshold_f1(scored_drivers(spark, base_dir))


def threshold_youden(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.threshold_youden(scored_drivers(spark, base_dir))


def threshold_cost(spark: SparkSession, base_dir: str, cost_fp: float = 1.0,
                   cost_fn: float = 5.0) -> DataFrame:
    return eval_ops.threshold_cost(scored_drivers(spark, base_dir), cost_fp, cost_fn)


def classification_metrics(spark: SparkSession, base_dir: str,
                           threshold: float | None = None) -> DataFrame:
    return eval_ops.classification_metrics(scored_drivers(spark, base_dir), threshold)


def calibrate_isotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.calibrate_isotonic(scored_drivers(spark, base_dir))


def calibrate_sigmoid(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.calibrate_sigmoid(scored_drivers(spark, base_dir))


def calibration_curve(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    return eval_ops.calibration_curve(scored_drivers(spark, base_dir), bins)


def decile_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.decile_lift(scored_drivers(spark, base_dir))


def monotonicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivered risk over quintiles of excess speeding and events per 100 km."""
    t = Tables(spark, base_dir)
    scores = score_ops.latest_scores(score_ops.normalize_scores(t.score_feed))
    risk = (scores.select("driver_id", F.col("risk_probability").alias("p"))
            .filter(F.col("p").between(0.0, 1.0)))
    clean = clean_ops.clean_points(t.trip_points)
    excess = (agg_ops.driver_features(flag_ops.event_flags(clean))
              .select(F.col("user_id").alias("driver_id"), F.col("excessive_speed_mean").alias("value")))
    epk = (agg_ops.dashboard_driver_stats(flag_ops.behavior_flags(t.trip_points))
           .select("driver_id", F.col("events_per_100km").alias("value")))
    return eval_ops.monotonicity(risk, {"excessive_speed_mean": excess, "events_per_100km": epk})
