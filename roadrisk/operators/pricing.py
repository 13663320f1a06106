"""Premium engines.

* The rating engine: behavioural factor from the risk score blended with a
  traditional factor (age, experience, vehicle age, coverage, claims, DUI),
  business rules, clamps and a marketing tier. One projection per row.
* The dashboard's surcharge premium and its what-if scenarios.
* Portfolio summaries of a quotes table.

A higher risk score is riskier throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.config import DashboardConfig, PricingConfig, PricingDefaults
from roadrisk.functions.columns import clip, round_even, safe_div, utc_instant, zero_if_null
from roadrisk.functions.percentiles import exact_percentiles_of


def pricing_inputs(scores: DataFrame, profiles: DataFrame, assignments: DataFrame,
                   vehicles: DataFrame, defaults: PricingDefaults = PricingDefaults()) -> DataFrame:
    """One pricing row per scored driver x profile row x vehicle, defaults for nulls."""
    s = scores.select(F.col("driver_id").alias("user_id"), "risk_score")
    j = (s.join(profiles, "user_id", "left")
         .join(assignments, "user_id", "left")
         .join(vehicles, "vehicle_id", "left"))
    return j.select(
        "user_id", "policy_id", "vehicle_id",
        F.coalesce("risk_score", F.lit(defaults.risk_score)).alias("risk_score"),
        F.coalesce("age", F.lit(defaults.age)).alias("age"),
        F.coalesce("years_licensed", F.lit(defaults.years_licensed)).cast("int").alias("years_licensed"),
        F.coalesce("year", F.lit(defaults.vehicle_year)).alias("vehicle_year"),
        F.coalesce(F.lower(F.trim("coverage_level")), F.lit(defaults.coverage_level)).alias("coverage_level"),
        F.coalesce("prior_claims_count", F.lit(defaults.prior_claims)).cast("int").alias("prior_claims"),
        F.coalesce(F.col("dui_flag") > 0, F.lit(defaults.dui_flag)).alias("dui_flag"),
        F.coalesce("annual_mileage_declared", F.lit(defaults.annual_mileage)).alias("annual_mileage"),
        F.coalesce("num_vehicles", F.lit(defaults.num_vehicles)).cast("int").alias("num_vehicles"),
        F.coalesce("good_student", F.lit(defaults.good_student)).alias("good_student"))


def _class_lookup(value: Column, classes: Sequence[tuple], inclusive: bool, index: int) -> Column:
    """Pick element ``index`` of the first class whose upper bound holds."""
    expr = None
    for upper, *rest in classes:
        item = (upper, *rest)[index]
        if upper is None:
            return (expr.otherwise(F.lit(item)) if expr is not None else F.lit(item))
        cond = value <= F.lit(upper) if inclusive else value < F.lit(upper)
        expr = F.when(cond, F.lit(item)) if expr is None else expr.when(cond, F.lit(item))
    return expr


def behavioral_factor(score: Column, cfg: PricingConfig = PricingConfig()) -> Column:
    return F.lit(0.7) + F.lit(0.8) * clip(score / F.lit(100.0), 0.0, 1.0)


def _vehicle_age(cfg: PricingConfig) -> Column:
    return F.lit(float(cfg.as_of_year)) - F.col("vehicle_year")


def traditional_factor(cfg: PricingConfig = PricingConfig()) -> Column:
    age = _class_lookup(F.col("age"), cfg.age_classes, True, 2)
    exp = _class_lookup(F.col("years_licensed"), cfg.experience_classes, False, 2)
    veh = _class_lookup(_vehicle_age(cfg), cfg.vehicle_age_classes, True, 2)
    cov = None
    for name, factor in cfg.coverage_factors:
        cond = F.col("coverage_level") == F.lit(name)
        cov = F.when(cond, F.lit(factor)) if cov is None else cov.when(cond, F.lit(factor))
    cov = cov.otherwise(F.lit(1.0))
    claims = F.when(F.col("prior_claims") > 0,
                    F.lit(1.0) + F.lit(cfg.claims_step) * F.col("prior_claims")).otherwise(F.lit(1.0))
    dui = F.when(F.col("dui_flag"), F.lit(cfg.dui_factor)).otherwise(F.lit(1.0))
    return age * exp * veh * cov * claims * dui


def rating_classes(cfg: PricingConfig = PricingConfig()) -> dict[str, Column]:
    return {
        "age_category": _class_lookup(F.col("age"), cfg.age_classes, True, 1),
        "experience_level": _class_lookup(F.col("years_licensed"), cfg.experience_classes, False, 1),
        "vehicle_age_category": _class_lookup(_vehicle_age(cfg), cfg.vehicle_age_classes, True, 1),
    }


def _business_rules(p: Column, cfg: PricingConfig) -> Column:
    mileage = F.col("annual_mileage")
    p = p * (F.when(mileage > cfg.high_mileage, F.lit(cfg.high_mileage_factor))
             .when(mileage < cfg.low_mileage, F.lit(cfg.low_mileage_factor))
             .otherwise(F.lit(1.0)))
    p = p * F.when(F.col("num_vehicles") > 1, F.lit(cfg.multi_vehicle_factor)).otherwise(F.lit(1.0))
    p = p * F.when(F.col("good_student") & (F.col("age") < cfg.good_student_max_age),
                   F.lit(cfg.good_student_factor)).otherwise(F.lit(1.0))
    return F.least(F.greatest(p, F.lit(cfg.min_premium)), F.lit(cfg.max_premium))


def _tier(score: Column, ratio: Column, cfg: PricingConfig) -> Column:
    expr = None
    for max_score, max_ratio, tier in cfg.tiers:
        cond = (score < F.lit(float(max_score))) & (ratio < F.lit(max_ratio))
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(cfg.fallback_tier))


def price(inputs: DataFrame, cfg: PricingConfig = PricingConfig()) -> DataFrame:
    """Add unrounded ``_B``, ``_T`` and ``_P`` (final premium) to pricing rows."""
    w = cfg.behavioral_weight
    staged = inputs.withColumns({"_B": behavioral_factor(F.col("risk_score"), cfg),
                                 "_T": traditional_factor(cfg)})
    raw = F.lit(cfg.base_premium) * (F.lit(w) * F.col("_B") + F.lit(1 - w) * F.col("_T"))
    return staged.withColumn("_P", _business_rules(raw, cfg))


def _quote_columns(cfg: PricingConfig) -> list[Column]:
    return [
        *map(F.col, ("user_id", "policy_id", "vehicle_id", "risk_score")),
        round_even("_B", 3).alias("behavioral_factor"),
        round_even("_T", 3).alias("traditional_factor"),
        round_even("_P", 2).alias("annual_premium"),
        round_even(F.col("_P") / F.lit(12.0), 2).alias("monthly_premium"),
        _tier(F.col("risk_score"), F.col("_P") / F.lit(cfg.base_premium), cfg).alias("pricing_tier")]


def quote_premiums(inputs: DataFrame, cfg: PricingConfig = PricingConfig(),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """A quote for each row of inputs, with the columns of ``keep`` carried along."""
    return price(inputs, cfg).select(*_quote_columns(cfg), *keep)


def _breakdown_columns(quoted_at: str, cfg: PricingConfig) -> list[Column]:
    w = cfg.behavioral_weight
    return [
        F.lit(cfg.base_premium).alias("base_premium"),
        round_even(F.lit(cfg.base_premium) * F.col("_B") * F.lit(w), 2).alias("behavioral_component"),
        round_even(F.lit(cfg.base_premium) * F.col("_T") * F.lit(1 - w), 2).alias("traditional_component"),
        round_even(F.lit(w) * F.col("_B") + F.lit(1 - w) * F.col("_T"), 3).alias("combined_factor"),
        *[v.alias(k) for k, v in rating_classes(cfg).items()],
        utc_instant(quoted_at).alias("quoted_at")]


def quote_breakdown(inputs: DataFrame, quoted_at: str,
                    cfg: PricingConfig = PricingConfig()) -> DataFrame:
    """Components before business rules, combined factor and rating classes."""
    return price(inputs, cfg).select("user_id", "policy_id", "vehicle_id", *_breakdown_columns(quoted_at, cfg))


def quote_details(inputs: DataFrame, quoted_at: str, cfg: PricingConfig = PricingConfig()) -> DataFrame:
    """Each quote with its own breakdown, also where several rows share a key."""
    return price(inputs, cfg).select(*_quote_columns(cfg), *_breakdown_columns(quoted_at, cfg))


def _pearson(x: str, y: str) -> Column:
    """Pearson correlation; null when either side is constant or n < 2."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def portfolio_stats(quotes: DataFrame) -> DataFrame:
    quotes = quotes.select("annual_premium", "risk_score").checkpoint()
    found = exact_percentiles_of(quotes, quotes.columns, [0.25, 0.5, 0.75])
    quartile = lambda column, k: F.lit(found[column][k]).cast("double")
    return quotes.agg(
        F.count(F.lit(1)).cast("long").alias("quotes"),
        F.avg("annual_premium").alias("premium_mean"),
        F.min("annual_premium").alias("premium_min"),
        F.max("annual_premium").alias("premium_max"),
        F.avg("risk_score").alias("score_mean"),
        F.stddev_samp("risk_score").alias("score_std"),
        _pearson("risk_score", "annual_premium").alias("score_premium_corr"),
    ).select("quotes", "premium_mean", quartile("annual_premium", 1).alias("premium_median"), "premium_min", "premium_max",
             "score_mean", "score_std", *(quartile("risk_score", k).alias(f"score_q{k + 1}") for k in range(3)),
             "score_premium_corr")


def tier_distribution(quotes: DataFrame) -> DataFrame:
    counts = quotes.groupBy("pricing_tier").agg(F.count(F.lit(1)).cast("long").alias("quotes"))
    total = quotes.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("pricing_tier", "quotes",
                    safe_div(F.lit(100.0) * F.col("quotes"), F.col("_total")).alias("pct")))


def premium_extremes(quotes: DataFrame, k: int = 5) -> DataFrame:
    """The k highest and k lowest annual premiums (top-k is the feature here)."""
    ties = [F.col("user_id").asc_nulls_first(), F.col("vehicle_id").asc_nulls_first(),
            F.col("policy_id").asc_nulls_first()]
    cols = ["user_id", "vehicle_id", "annual_premium", "risk_score", "pricing_tier"]
    sides = []
    for side, order in (("highest", F.col("annual_premium").desc_nulls_last()),
                        ("lowest", F.col("annual_premium").asc_nulls_last())):
        top = quotes.orderBy(order, *ties).limit(k)
        # At most k rows: a global window over them is bounded.
        w = Window.orderBy(order, *ties)
        sides.append(top.select(F.lit(side).alias("side"),
                                F.row_number().over(w).alias("position"), *cols))
    return sides[0].unionByName(sides[1])


def surcharge_premium(attached: DataFrame, summary: DataFrame, use_scores: bool = True,
                      cfg: DashboardConfig = DashboardConfig()) -> DataFrame:
    """Dashboard premium: base x (1 + capped uplift from risk and behaviour shares)."""
    risk = (F.coalesce(F.col("risk_probability"), F.lit(0.0)) if use_scores
            else F.col("synthetic_probability"))
    j = attached.select("driver_id", risk.alias("risk_input")).join(
        summary.select("driver_id", "night_frac", "adverse_frac", "pct_excess_speed"),
        "driver_id", "left")
    uplift = surcharge_uplift(F.col("risk_input"), F.col("night_frac"), F.col("adverse_frac"),
                              F.col("pct_excess_speed"), cfg)
    return j.select("driver_id", "risk_input", uplift.alias("uplift"),
                    round_even(F.lit(cfg.base) * (F.lit(1.0) + uplift), 2).alias("predicted_premium"))


def surcharge_uplift(risk: Column, night: Column, adverse: Column, excess: Column,
                     cfg: DashboardConfig = DashboardConfig()) -> Column:
    raw = (F.lit(cfg.risk_weight) * zero_if_null(risk) + F.lit(cfg.night_weight) * zero_if_null(night)
           + F.lit(cfg.adverse_weight) * zero_if_null(adverse)
           + F.lit(cfg.excess_weight) * zero_if_null(excess))
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(cfg.cap))


DEFAULT_SCENARIOS = [("default", 10.0, 0.0, 0.0)]


def _kept_share(cut_col: str) -> Column:
    return F.lit(1.0) - F.col(cut_col) / F.lit(100.0)


def premium_what_if(premiums: DataFrame, summary: DataFrame, scenarios: DataFrame,
                    cfg: DashboardConfig = DashboardConfig()) -> DataFrame:
    """Premium per driver and scenario with behaviour shares cut; risk held fixed.

    The scenario table is caller-supplied and small; it is crossed with the
    drivers by a broadcast.
    """
    base = premiums.select("driver_id", "risk_input", "predicted_premium").join(
        summary.select("driver_id", "night_frac", "adverse_frac", "pct_excess_speed"),
        "driver_id", "left")
    j = base.crossJoin(F.broadcast(scenarios))
    uplift = surcharge_uplift(F.col("risk_input"),
                              F.col("night_frac") * _kept_share("night_cut_pct"),
                              F.col("adverse_frac") * _kept_share("adverse_cut_pct"),
                              F.col("pct_excess_speed") * _kept_share("excess_cut_pct"), cfg)
    what_if = round_even(F.lit(cfg.base) * (F.lit(1.0) + uplift), 2)
    return j.select("driver_id", "scenario_id",
                    F.col("predicted_premium").alias("premium_now"),
                    what_if.alias("premium_what_if"),
                    (F.col("predicted_premium") - what_if).alias("saving"))
