"""Dashboard and roster queries over raw points, profiles and delivered scores.

Each function takes ``(spark, base_dir)``: it reads the tables under
``base_dir`` and returns a lazy DataFrame. The dashboard counts raw points as
uploaded (duplicates included); only the driver ID is conformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import aggregates as agg_ops
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import enrich as enrich_ops
from roadrisk.operators import flags as flag_ops
from roadrisk.operators import pricing as price_ops
from roadrisk.operators import reports as report_ops
from roadrisk.operators import scoring as score_ops
from roadrisk.sources.sinks import write_and_reload
from roadrisk.sources.tables import ALIASES, SCHEMAS, Tables, conform, read_table
from roadrisk.session import ensure_checkpoint_dir, work_path


#: Kilometres that a point counts for in a feed without a distance column.
ABSENT_DISTANCE = {"distance_km": 0.3}


def _flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_ops.behavior_flags(read_table(spark, base_dir, "trip_points", absent=ABSENT_DISTANCE))


def _stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The driver-grain summary, written once: ranks, premiums and outputs all read it, not the points."""
    ensure_checkpoint_dir(spark)
    return agg_ops.dashboard_driver_stats(_flags(spark, base_dir)).checkpoint()


def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered score feed reduced to one current row per driver."""
    return score_ops.latest_scores(score_ops.normalize_scores(Tables(spark, base_dir).score_feed))


def behavior_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _flags(spark, base_dir)


def behavior_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stats(spark, base_dir).select(*agg_ops.BEHAVIOR_SUMMARY_COLUMNS)


def events_per_100km(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stats(spark, base_dir).select("driver_id", "events", "km_total", "events_per_100km")


def heuristic_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_ops.heuristic_risk(_stats(spark, base_dir))


def driver_claim_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return agg_ops.driver_claim_rate(_flags(spark, base_dir), clean_ops.clean_labels(t.trip_labels))


def _premiums(stats: DataFrame) -> DataFrame:
    """Driver summary -> heuristic risk -> surcharge premium."""
    heuristic = score_ops.heuristic_risk(stats)
    attached = score_ops.attach_scores(stats, None, heuristic, use_scores=False)
    premiums = price_ops.surcharge_premium(attached, stats, use_scores=False)
    return (stats.select("driver_id", "n_trips", "km_total", "events_per_100km")
            .join(heuristic.select("driver_id", "risk_score", "risk_category"), "driver_id")
            .join(premiums.select("driver_id", "predicted_premium"), "driver_id"))


def feed_premiums(feed: DataFrame) -> DataFrame:
    """Driver premiums from a partner's own table of points.

    Columns are found by name, ignoring case and order; text is read as numbers where it
    holds one, else as null. Without a distance column, a point counts as 0.3 km.
    """
    ensure_checkpoint_dir(feed.sparkSession)
    points = conform(feed, SCHEMAS["trip_points"], ALIASES["trip_points"], absent=ABSENT_DISTANCE)
    return _premiums(agg_ops.dashboard_driver_stats(flag_ops.behavior_flags(points)).checkpoint())


def driver_premium_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry job: what each driver should pay given how they drive.

    The result is written as the driver premium table under the session's
    checkpoint folder and returned from there.
    """
    out = _premiums(_stats(spark, base_dir)).drop("km_total")
    return write_and_reload(spark, out, work_path(spark, "driver_premium"))


def attach_scores(spark: SparkSession, base_dir: str, use_scores: bool = True) -> DataFrame:
    stats = _stats(spark, base_dir)
    heuristic = None if use_scores else score_ops.heuristic_risk(stats)
    scores = current_scores(spark, base_dir) if use_scores else None
    return score_ops.attach_scores(stats, scores, heuristic, use_scores)


def surcharge_premium(spark: SparkSession, base_dir: str, use_scores: bool = True) -> DataFrame:
    stats = _stats(spark, base_dir)
    heuristic = None if use_scores else score_ops.heuristic_risk(stats)
    scores = current_scores(spark, base_dir) if use_scores else None
    attached = score_ops.attach_scores(stats, scores, heuristic, use_scores)
    return price_ops.surcharge_premium(attached, stats, use_scores)


def premium_what_if(spark: SparkSession, base_dir: str,
                    scenarios: list[tuple] | None = None, use_scores: bool = True) -> DataFrame:
    stats = _stats(spark, base_dir)
    heuristic = None if use_scores else score_ops.heuristic_risk(stats)
    scores = current_scores(spark, base_dir) if use_scores else None
    attached = score_ops.attach_scores(stats, scores, heuristic, use_scores)
    premiums = price_ops.surcharge_premium(attached, stats, use_scores)
    table = spark.createDataFrame(
        scenarios or price_ops.DEFAULT_SCENARIOS,
        "scenario_id string, excess_cut_pct double, night_cut_pct double, adverse_cut_pct double")
    return price_ops.premium_what_if(premiums, stats, table)


def driver_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    summary = _stats(spark, base_dir)
    return enrich_ops.driver_directory(summary, t.driver_profile,
                                       clean_ops.clean_assignments(t.vehicle_assignments),
                                       t.vehicle_info)


def dashboard_drivers(spark: SparkSession, base_dir: str, use_scores: bool = True) -> DataFrame:
    """One row per dashboard driver: summary, events, scores, premium, name and risk.

    ``risk`` is the model probability when any driver has one, else the
    heuristic probability carried by the attached scores.
    """
    t = Tables(spark, base_dir)
    stats = _stats(spark, base_dir)
    heuristic = None if use_scores else score_ops.heuristic_risk(stats)
    scores = current_scores(spark, base_dir) if use_scores else None
    attached = score_ops.attach_scores(stats, scores, heuristic, use_scores)
    premiums = price_ops.surcharge_premium(attached, stats, use_scores)
    names = enrich_ops.profile_names(t.driver_profile).select("driver_id", "name")
    any_model = attached.agg(F.max(F.col("risk_probability").isNotNull().cast("int"))
                             .alias("_any_model"))
    dd = (stats.join(attached, "driver_id", "left")
          .join(premiums.select("driver_id", "predicted_premium"), "driver_id", "left")
          .join(names, "driver_id", "left")
          .crossJoin(F.broadcast(any_model)))
    return dd.withColumns({
        "name": F.coalesce("name", F.lit("")),
        "risk": F.when(F.col("_any_model") == 1, F.col("risk_probability"))
                 .otherwise(F.col("synthetic_probability")),
    }).drop("_any_model")


def risk_leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return report_ops.risk_leaderboard(dashboard_drivers(spark, base_dir), k)


def behavior_leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return report_ops.behavior_leaderboard(dashboard_drivers(spark, base_dir), k)


def driver_kpis(spark: SparkSession, base_dir: str,
                driver_ids: list[str] | None = None) -> DataFrame:
    return report_ops.driver_kpis(dashboard_drivers(spark, base_dir), driver_ids)


def recent_points(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    return report_ops.recent_points(_flags(spark, base_dir), n)


def speed_histogram(spark: SparkSession, base_dir: str, bins: int = 35) -> DataFrame:
    return report_ops.speed_histogram(_flags(spark, base_dir), bins)


def hour_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.hour_histogram(_flags(spark, base_dir))


def event_rate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.event_rate_table(_stats(spark, base_dir))


def sample_points(spark: SparkSession, base_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    return report_ops.sample_points(Tables(spark, base_dir).trip_points, n, seed)


def risk_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return report_ops.risk_roster(current_scores(spark, base_dir), t.driver_profile, t.trip_points)

