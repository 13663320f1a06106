"""Name -> query function, for the command line and the test suite."""

from __future__ import annotations

from roadrisk.plans import claims, dashboard, evaluation, features, modeling, portfolio, refresh, reviews
from roadrisk.streaming import ingest as streaming

QUERIES = {
    "pricing_features": claims.pricing_features,
    "trip_claim_pricing": claims.trip_claim_pricing,
    "claim_forecast": claims.claim_forecast,
    "accident_map": claims.accident_map,
    "claim_dossiers": reviews.claim_dossiers,
    "weekly_driver_feedback": reviews.weekly_driver_feedback,
    "rating_plan_comparison": reviews.rating_plan_comparison,
    "driver_premium_dashboard": dashboard.driver_premium_dashboard,
    "behavior_flags": dashboard.behavior_flags,
    "behavior_summary": dashboard.behavior_summary,
    "events_per_100km": dashboard.events_per_100km,
    "heuristic_risk": dashboard.heuristic_risk,
    "driver_claim_rate": dashboard.driver_claim_rate,
    "attach_scores": dashboard.attach_scores,
    "surcharge_premium": dashboard.surcharge_premium,
    "premium_what_if": dashboard.premium_what_if,
    "driver_directory": dashboard.driver_directory,
    "risk_leaderboard": dashboard.risk_leaderboard,
    "behavior_leaderboard": dashboard.behavior_leaderboard,
    "driver_kpis": dashboard.driver_kpis,
    "recent_points": dashboard.recent_points,
    "speed_histogram": dashboard.speed_histogram,
    "hour_histogram": dashboard.hour_histogram,
    "event_rate_table": dashboard.event_rate_table,
    "sample_points": dashboard.sample_points,
    "risk_roster": dashboard.risk_roster,
    "ingest_points": features.ingest_points,
    "approx_point_caps": features.approx_point_caps,
    "event_flags": features.event_flags,
    "derive_acceleration": features.derive_acceleration,
    "driver_features": features.driver_features,
    "event_rates": features.event_rates,
    "clean_labels": features.clean_labels,
    "clean_profiles": features.clean_profiles,
    "clean_vehicles": features.clean_vehicles,
    "age_flags": features.age_flags,
    "claim_rollup": features.claim_rollup,
    "trip_summary": features.trip_summary,
    "cell_coverage": features.cell_coverage,
    "join_vehicles": features.join_vehicles,
    "area_exposure": features.area_exposure,
    "build_driver_features": features.build_driver_features,
    "normalize_scores": features.normalize_scores,
    "upsert_scores": features.upsert_scores,
    "score_distribution": features.score_distribution,
    "quality_gates": features.quality_gates,
    "pricing_inputs": portfolio.pricing_inputs,
    "quote_premiums": portfolio.quote_premiums,
    "quote_breakdown": portfolio.quote_breakdown,
    "quote_batch": portfolio.quote_batch,
    "portfolio_stats": portfolio.portfolio_stats,
    "tier_distribution": portfolio.tier_distribution,
    "premium_extremes": portfolio.premium_extremes,
    "probability_tiers": portfolio.probability_tiers,
    "expected_loss": portfolio.expected_loss,
    "loss_ratio_calibration": portfolio.loss_ratio_calibration,
    "segment_analysis": portfolio.segment_analysis,
    "cumulative_curves": portfolio.cumulative_curves,
    "fairness_audit": portfolio.fairness_audit,
    "delivered_score_premiums": portfolio.delivered_score_premiums,
    "proxy_risk_loss": portfolio.proxy_risk_loss,
    "quintile_multiplier": portfolio.quintile_multiplier,
    "exposure_rollup": portfolio.exposure_rollup,
    "premium_waterfall": portfolio.premium_waterfall,
    "ml_pricer": portfolio.ml_pricer,
    "threshold_f1": evaluation.threshold_f1,
    "threshold_youden": evaluation.threshold_youden,
    "threshold_cost": evaluation.threshold_cost,
    "classification_metrics": evaluation.classification_metrics,
    "calibrate_isotonic": evaluation.calibrate_isotonic,
    "calibrate_sigmoid": evaluation.calibrate_sigmoid,
    "calibration_curve": evaluation.calibration_curve,
    "decile_lift": evaluation.decile_lift,
    "monotonicity": evaluation.monotonicity,
    "driver_split": modeling.driver_split,
    "guarded_threshold": modeling.guarded_threshold,
    "claims_label": modeling.claims_label,
    "behavior_label": modeling.behavior_label,
    "label_cascade": modeling.label_cascade,
    "composite_label": modeling.composite_label,
    "ordinal_encode": modeling.ordinal_encode,
    "one_hot": modeling.one_hot,
    "standardize": modeling.standardize,
    "select_features": modeling.select_features,
    "split_hygiene": modeling.split_hygiene,
    "feature_psi": modeling.feature_psi,
    "train_logistic": modeling.train_logistic,
    "train_forest": modeling.train_forest,
    "train_boosted": modeling.train_boosted,
    "train_risk_models": modeling.train_risk_models,
    "out_of_fold": modeling.out_of_fold,
    "feature_importance": modeling.feature_importance,
    "score_drivers": modeling.score_drivers,
    "rescore_from_bundle": modeling.rescore_from_bundle,
    "points_only_scores": modeling.points_only_scores,
    "score_and_quote": modeling.score_and_quote,
    "severity_model": modeling.severity_model,
    "stream_ingest_points": streaming.stream_ingest_points,
    "stream_trip_summary": streaming.stream_trip_summary,
    "stream_driver_daily_events": streaming.stream_driver_daily_events,
    "upsert_driver_features": refresh.upsert_driver_features,
    "daily_risk_refresh": refresh.daily_risk_refresh,
    "expected_loss_modelled": modeling.expected_loss_modelled,
}
