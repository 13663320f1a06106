"""Quotes, portfolio summaries and actuarial analysis.

Quote jobs start from delivered scores (one current row per driver) and price
every scored driver x profile row x vehicle in one projection. Portfolio and
actuarial views join the current scores to the claim rollup of the drivers
with enough trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.config import WATERFALL_V2, FeatureConfig, PricingConfig, WaterfallRules
from roadrisk.operators import actuarial as act_ops
from roadrisk.operators import aggregates as agg_ops
from roadrisk.operators import cleaning as clean_ops
from roadrisk.operators import enrich as enrich_ops
from roadrisk.operators import flags as flag_ops
from roadrisk.operators import pricing as price_ops
from roadrisk.operators import scoring as score_ops
from roadrisk.sources.sinks import write_table
from roadrisk.sources.tables import Tables
from roadrisk.session import work_path

# Quote time used when the caller gives none; quotes never read the clock.
DEFAULT_QUOTED_AT = "2026-06-01 00:00:00"


def _current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_ops.latest_scores(score_ops.normalize_scores(Tables(spark, base_dir).score_feed))


def _pricing_inputs(spark: SparkSession, base_dir: str, scores: DataFrame,
                    cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    return price_ops.pricing_inputs(scores, clean_ops.clean_profiles(t.driver_profile, cfg),
                                    clean_ops.clean_assignments(t.vehicle_assignments),
                                    clean_ops.clean_vehicles(t.vehicle_info, cfg))


def pricing_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pricing_inputs(spark, base_dir, _current_scores(spark, base_dir))


def quote_premiums(spark: SparkSession, base_dir: str,
                   cfg: PricingConfig = PricingConfig()) -> DataFrame:
    return price_ops.quote_premiums(pricing_inputs(spark, base_dir), cfg)


def quote_breakdown(spark: SparkSession, base_dir: str, quoted_at: str = DEFAULT_QUOTED_AT,
                    cfg: PricingConfig = PricingConfig()) -> DataFrame:
    return price_ops.quote_breakdown(pricing_inputs(spark, base_dir), quoted_at, cfg)


QUOTE_COLUMNS = ["driver_id", "policy_id", "vehicle_id", "risk_score", "annual_premium",
                 "monthly_premium", "pricing_tier", "behavioral_factor", "traditional_factor"]


def quote_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                quoted_at: str = DEFAULT_QUOTED_AT, cfg: PricingConfig = PricingConfig()) -> DataFrame:
    """Batch quote job: delivered scores -> current scores -> quotes, details, statistics.

    Writes ``quotes``, ``quote_details`` (quotes with their breakdown) and
    ``portfolio_stats`` under ``out_dir`` and returns the quotes table. A score
    row without a driver key stops the job: quotes are matched by key only.
    """
    out_dir = out_dir or work_path(spark, "quote_batch")
    normalized = score_ops.normalize_scores(Tables(spark, base_dir).score_feed)
    if not normalized.filter(F.col("driver_id").isNull()).isEmpty():
        raise ValueError("score feed has rows without a driver key")
    store = score_ops.ScoreStore(spark, f"{out_dir}/current_scores")
    scores = store.merge(normalized)
    inputs = _pricing_inputs(spark, base_dir, scores)
    write_table(price_ops.quote_details(inputs, quoted_at, cfg), f"{out_dir}/quote_details")
    details = spark.read.parquet(f"{out_dir}/quote_details")
    write_table(details.select("user_id", *QUOTE_COLUMNS[1:]), f"{out_dir}/quotes")
    quotes = spark.read.parquet(f"{out_dir}/quotes")
    write_table(price_ops.portfolio_stats(quotes), f"{out_dir}/portfolio_stats")
    return quotes.select(F.col("user_id").alias("driver_id"), *QUOTE_COLUMNS[1:])


def portfolio_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_ops.portfolio_stats(quote_premiums(spark, base_dir))


def tier_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_ops.tier_distribution(quote_premiums(spark, base_dir))


def premium_extremes(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return price_ops.premium_extremes(quote_premiums(spark, base_dir), k)


# ----------------------------------------------------------------- actuarial

def claim_rollup_frame(spark: SparkSession, base_dir: str,
                       cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    clean = clean_ops.clean_points(t.trip_points)
    feats = agg_ops.driver_features(flag_ops.event_flags(clean))
    return agg_ops.claim_rollup(agg_ops.eligible_drivers(feats, cfg.min_trips),
                                clean_ops.clean_labels(t.trip_labels), clean)


def _portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per portfolio driver, written once: totals, edges and shares all read it."""
    return act_ops.portfolio(_current_scores(spark, base_dir), claim_rollup_frame(spark, base_dir)).checkpoint()


def probability_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return act_ops.probability_tiers(_current_scores(spark, base_dir))


def expected_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return act_ops.expected_loss(_current_scores(spark, base_dir), clean_ops.clean_labels(t.trip_labels))


def loss_ratio_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return act_ops.loss_ratio_calibration(_portfolio(spark, base_dir))


def segment_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return act_ops.segment_analysis(_portfolio(spark, base_dir))


def fairness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How scores, premiums, claims and loss ratios differ between genders and age groups."""
    scores = _current_scores(spark, base_dir)
    premium = _pricing_inputs(spark, base_dir, scores)
    premium = price_ops.quote_premiums(premium).groupBy("user_id").agg(F.avg("annual_premium").alias("premium"))
    profiles = clean_ops.clean_profiles(Tables(spark, base_dir).driver_profile).select("user_id", "gender", "age")
    claims = claim_rollup_frame(spark, base_dir).select("user_id", F.col("total_severity").alias("loss"), F.col("has_any_claim").alias("claim"))
    drivers = (scores.select(F.col("driver_id").alias("user_id"), "risk_score").join(premium, "user_id").join(claims, "user_id")
               .join(profiles, "user_id", "left_semi").checkpoint())
    spelled = F.lower(F.btrim("gender", F.lit(" \t")))
    gender = F.when(spelled == "f", "female").when(spelled == "m", "male").when(spelled != "", spelled).otherwise("unknown")
    pairs = F.create_map(F.lit("gender"), gender, F.lit("age"), price_ops.rating_classes()["age_category"])
    return act_ops.fairness_audit(drivers, profiles.select("user_id", F.explode(pairs).alias("attribute", "group_name")))


def cumulative_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return act_ops.cumulative_curves(_portfolio(spark, base_dir))


def _trip_frames(spark: SparkSession, base_dir: str, cfg: FeatureConfig = FeatureConfig()):
    """Clean points, trip summaries (written once, as all later steps read them) and every trip driver's vehicle rows."""
    t = Tables(spark, base_dir)
    clean = clean_ops.clean_points(t.trip_points)
    trips = agg_ops.trip_summary(clean).checkpoint()
    drivers = trips.select("user_id").distinct()
    vehicles = enrich_ops.join_vehicles(drivers, clean_ops.clean_assignments(t.vehicle_assignments),
                                        clean_ops.clean_vehicles(t.vehicle_info, cfg), cfg.as_of_year)
    return clean, trips, vehicles


def proxy_risk_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    _, trips, vehicles = _trip_frames(spark, base_dir)
    return act_ops.proxy_risk_loss(trips, act_ops.driver_safety(vehicles))


def quintile_multiplier(spark: SparkSession, base_dir: str, fitted: bool = True) -> DataFrame:
    return act_ops.quintile_multiplier(proxy_risk_loss(spark, base_dir).checkpoint(), fitted)


def exposure_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    _, trips, vehicles = _trip_frames(spark, base_dir)
    proxy = act_ops.proxy_risk_loss(trips, act_ops.driver_safety(vehicles)).checkpoint()
    mult = act_ops.quintile_multiplier(proxy).select("trip_id", "risk_multiplier")
    return act_ops.exposure_rollup(proxy.join(mult, "trip_id"), vehicles)


def pricing_trip_features(spark: SparkSession, base_dir: str,
                          cfg: FeatureConfig = FeatureConfig(), fitted: bool = True,
                          delivered: bool = False) -> DataFrame:
    """Trip-grain actuarial inputs: exposure, behaviour shares, driver and vehicle, area.

    With ``delivered``, safety index and expected loss come from the delivered risk scores.
    """
    t = Tables(spark, base_dir)
    clean, trips, vehicles = _trip_frames(spark, base_dir, cfg)
    proxy = act_ops.proxy_risk_loss(trips, act_ops.driver_safety(vehicles))
    if delivered:
        proxy = act_ops.delivered_risk_loss(proxy, _current_scores(spark, base_dir), expected_loss(spark, base_dir))
    proxy = proxy.checkpoint()
    mult = act_ops.quintile_multiplier(proxy, fitted).select("trip_id", "risk_multiplier")
    profiles = clean_ops.clean_profiles(t.driver_profile, cfg)
    # One profile per driver: the row with the smallest policy_id.
    prof = (profiles.groupBy("user_id").agg(F.min(F.struct(
        "policy_id", "age", "prior_claims_count", "tickets_count", "dui_flag")).alias("_p"))
        .select("user_id", "_p.age", "_p.prior_claims_count", "_p.tickets_count", "_p.dui_flag"))
    veh = vehicles.groupBy("user_id").agg(F.avg("vehicle_age").alias("vehicle_age"),
                                          F.avg("total_safety_features").alias("safety_score"))
    area = enrich_ops.area_exposure(clean, t.area_context).select(
        "user_id", "crime_index", "accident_index", "repair_cost_index")
    return (trips.join(proxy.select("trip_id", "safety_index", "expected_loss"), "trip_id")
            .join(mult, "trip_id")
            .join(prof, "user_id", "left").join(veh, "user_id", "left").join(area, "user_id", "left")
            .select("trip_id", "user_id", "miles", "duration_sec", "points",
                    F.col("over_limit_share").alias("over_limit"),
                    F.col("brake_share").alias("harsh_brakes"),
                    F.col("night_share").alias("night"), F.col("rain_share").alias("rain"),
                    "age", "prior_claims_count", "tickets_count", "dui_flag", "vehicle_age",
                    "safety_score", "crime_index", "accident_index", "repair_cost_index",
                    "safety_index", "expected_loss", "risk_multiplier"))


def premium_waterfall(spark: SparkSession, base_dir: str, base: float = 1200.0,
                      rules: WaterfallRules = WATERFALL_V2) -> DataFrame:
    """Rule-based trip premium; the earlier rule set (``WATERFALL_V1``) uses fixed risk edges."""
    feats = pricing_trip_features(spark, base_dir, fitted=rules.name != "v1")
    return act_ops.premium_waterfall(feats, base, rules)


def delivered_score_premiums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip premiums from delivered risk scores, all scaled by one factor to the target loss ratio."""
    feats = pricing_trip_features(spark, base_dir, delivered=True)
    premium = act_ops.premium_waterfall(feats).select("trip_id", "premium")
    trips = feats.select("trip_id", "user_id", "safety_index", "expected_loss").join(premium, "trip_id").checkpoint()
    factor = act_ops.loss_ratio_factor(trips.select(F.col("expected_loss").alias("loss"), "premium"))
    return trips.crossJoin(F.broadcast(factor)).withColumn("calibrated_premium", F.col("premium") * F.col("factor"))


ML_PRICER_FEATURES = ["miles", "duration_sec", "over_limit", "harsh_brakes", "night", "rain",
                      "age", "prior_claims_count", "tickets_count", "dui_flag", "vehicle_age",
                      "safety_score", "crime_index", "accident_index", "repair_cost_index",
                      "safety_index", "risk_exposure", "behavioral_risk", "driver_experience"]


def ml_pricer(spark: SparkSession, base_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Learn the rule-based trip premium with grid-searched forest and boosted regressors.

    80/20 split by a seeded hash of the trip; 5-fold grid search by MAE on the
    80 part; one row per model family with holdout MAE, RMSE, R^2 and MAPE.
    """
    feats = pricing_trip_features(spark, base_dir)
    prem = act_ops.premium_waterfall(feats).select("trip_id", F.col("premium").alias("label"))
    rows = (feats.join(prem, "trip_id")
            .withColumns({"risk_exposure": F.col("miles") * F.col("safety_index") / 100.0,
                          "behavioral_risk": F.col("over_limit") + F.col("harsh_brakes"),
                          "driver_experience": 1.0 / (1.0 + F.coalesce("prior_claims_count", F.lit(0))
                                                      + F.coalesce("tickets_count", F.lit(0)))})
            .na.fill(0.0, subset=ML_PRICER_FEATURES)
            .withColumn("_u", F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), "trip_id")), 1, 8),
                                     16, 10).cast("double") / float(16 ** 8)))
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in ML_PRICER_FEATURES],
                       "label", "_u", "trip_id")
    rows = rows.checkpoint()
    train, test = rows.filter(F.col("_u") < 0.8).cache(), rows.filter(F.col("_u") >= 0.8)
    assembler = VectorAssembler(inputCols=ML_PRICER_FEATURES, outputCol="features")
    mae = RegressionEvaluator(metricName="mae")
    out = []
    rf = RandomForestRegressor(seed=seed)
    gbt = GBTRegressor(seed=seed, stepSize=0.2)
    for name, est, grid in (
            ("rf", rf, ParamGridBuilder().addGrid(rf.numTrees, [60]).addGrid(rf.maxDepth, [6, 10]).build()),
            ("gbt", gbt, ParamGridBuilder().addGrid(gbt.maxIter, [20]).addGrid(gbt.maxDepth, [3, 5]).build())):
        cv = CrossValidator(estimator=Pipeline(stages=[assembler, est]), estimatorParamMaps=grid,
                            evaluator=mae, numFolds=folds, seed=seed, parallelism=4)
        model = cv.fit(train)
        out.append(regression_metrics(model.transform(test)).withColumn("model", F.lit(name)))
    return out[0].unionByName(out[1]).select("model", "test_rows", "mae", "rmse", "r2", "mape")


def regression_metrics(pred: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """One row: rows, MAE, RMSE, R^2 and MAPE (over non-zero labels)."""
    mean = pred.agg(F.avg(label).alias("_mean"))
    err = F.col(prediction) - F.col(label)
    return pred.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err),
                                   F.sum((F.col(label) - F.col("_mean")) ** 2))).alias("r2"),
        F.avg(F.when(F.col(label) != 0, F.abs(err) / F.abs(F.col(label))))
        .alias("mape"))
