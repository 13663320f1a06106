"""Frozen parameter sets for every job.

Values that must match the domain rules (thresholds, factor tables, band
edges) live here together so a caller can read or override them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CleaningConfig:
    """Point cleaning: speed cap and acceleration clip quantiles."""
    speed_cap_quantile: float = 0.99
    accel_low_quantile: float = 0.01
    accel_high_quantile: float = 0.99
    # Rank accuracy of the approximate caps: the rank error is about n / accuracy.
    approx_accuracy: int = 10_000


@dataclass(frozen=True)
class FlagConfig:
    """Thresholds for 0/1 behaviour flags, in the input's units."""
    excess_factor: float = 1.25
    hard_accel: float = 2.5
    hard_brake: float = -3.0


# The model feature pipeline flags excess speed above 1.25 x limit; the
# dashboard flags it above 1.2 x limit.
MODEL_FLAGS = FlagConfig(excess_factor=1.25)
DASHBOARD_FLAGS = FlagConfig(excess_factor=1.2)


@dataclass(frozen=True)
class FeatureConfig:
    min_trips: int = 5
    as_of_year: int = 2026
    year_min: int = 1990
    age_min: float = 16.0
    age_max: float = 100.0
    mileage_cap: float = 100_000.0


@dataclass(frozen=True)
class DashboardConfig:
    """Surcharge premium of the dashboard view."""
    base: float = 600.0
    risk_weight: float = 0.8
    night_weight: float = 0.2
    adverse_weight: float = 0.2
    excess_weight: float = 0.4
    cap: float = 0.5


@dataclass(frozen=True)
class PricingConfig:
    """Behaviour-plus-traditional rating engine."""
    base_premium: float = 1200.0
    min_premium: float = 600.0
    max_premium: float = 3500.0
    behavioral_weight: float = 0.4
    as_of_year: int = 2026
    # Age classes, upper bound inclusive: (upper, class, factor).
    age_classes: tuple = ((20, "16-20", 1.75), (25, "21-25", 1.35), (35, "26-35", 1.00),
                          (50, "36-50", 0.90), (65, "51-65", 0.85), (None, "66+", 1.10))
    # Years licensed, upper bound exclusive.
    experience_classes: tuple = ((3, "new", 1.25), (10, "intermediate", 1.00),
                                 (None, "experienced", 0.95))
    # Vehicle age in years, upper bound inclusive.
    vehicle_age_classes: tuple = ((2, "0-2", 1.20), (5, "3-5", 1.10), (10, "6-10", 1.00),
                                  (15, "11-15", 0.95), (None, "16+", 0.90))
    coverage_factors: tuple = (("liability_only", 0.75), ("standard", 1.00),
                               ("comprehensive", 1.25))
    claims_step: float = 0.15
    dui_factor: float = 1.5
    high_mileage: float = 25_000.0
    high_mileage_factor: float = 1.15
    low_mileage: float = 5_000.0
    low_mileage_factor: float = 0.95
    multi_vehicle_factor: float = 0.95
    good_student_factor: float = 0.90
    good_student_max_age: float = 25.0
    # Marketing tiers: (score below, premium ratio below, tier); last is the fallback.
    tiers: tuple = ((25, 0.9, "Preferred Plus"), (50, 1.1, "Preferred"),
                    (75, 1.3, "Standard"))
    fallback_tier: str = "Non-Standard"


@dataclass(frozen=True)
class PricingDefaults:
    """Values used when a pricing input is missing or null."""
    risk_score: float = 50.0
    age: float = 35.0
    years_licensed: int = 10
    vehicle_year: float = 2015.0
    coverage_level: str = "standard"
    prior_claims: int = 0
    dui_flag: bool = False
    annual_mileage: float = 12_000.0
    num_vehicles: int = 1
    good_student: bool = False


@dataclass(frozen=True)
class LabelConfig:
    seed: int = 42
    test_size: float = 0.25
    # Positive shares tried in order by the guarded threshold.
    shares: tuple = (0.30, 0.35, 0.25, 0.20, 0.15, 0.10, 0.40, 0.50)
    min_positives: int = 5
    min_negatives: int = 5
    claim_weight: float = 0.7
    severity_weight: float = 0.3


@dataclass(frozen=True)
class ModelConfig:
    seed: int = 42
    folds: int = 5
    calibration_folds: int = 5
    inner_calibration_folds: int = 3
    max_features: int = 30
    select_features: bool = True
    include_gender: bool = False
    include_boosted: bool = True
    # What the decision threshold of each trained model serves: "f1", "youden" or
    # "cost" (a missed claim costs five false alarms).
    objective: str = "f1"
    calibrate: bool = True
    # Calibration map fitted per fold: "isotonic" or "sigmoid" (Platt scaling).
    calibration: str = "isotonic"
    max_onehot_levels: int = 16
    # Logistic regression
    lr_max_iter: int = 1000
    lr_inverse_penalty: float = 1.0
    # Random forest
    rf_trees: int = 300
    rf_depth: int = 12
    rf_min_leaf: int = 10
    # Boosted trees
    gbt_rounds: int = 400
    gbt_depth: int = 6
    gbt_step: float = 0.08
    gbt_subsample: float = 0.9
    gbt_feature_subsample: float = 0.9
    # Fold fits run as concurrent Spark jobs.
    parallelism: int = 16
    excluded_features: tuple = ("n_trips", "total_claims", "total_severity", "claim_rate",
                                "severity_per_trip", "has_any_claim", "height_cm")


@dataclass(frozen=True)
class ActuarialConfig:
    base: float = 1200.0
    loss_ratio_target: float = 0.75
    fallback_severity: float = 2500.0
    tier_base: float = 1000.0
    # Left-closed probability bands: (lower bound, tier, multiplier).
    probability_tiers: tuple = ((0.0, "Very Low", 0.85), (0.1, "Low", 0.95),
                                (0.2, "Medium", 1.05), (0.4, "High", 1.20),
                                (0.7, "Very High", 1.40))
    multiplier_floor: float = 0.70
    multiplier_cap: float = 1.75
    # Safety-index quintile multipliers, riskiest (lowest index) first.
    quintile_multipliers: tuple = (1.50, 1.20, 1.00, 0.85, 0.75)
    fixed_quintile_edges: tuple = (20.0, 40.0, 60.0, 80.0)
    period_s: float = 30.0


@dataclass(frozen=True)
class StreamConfig:
    late_days: int = 21
    max_files_per_trigger: int | None = None
    extra_options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class WaterfallRules:
    """Rule-based trip premium: step weights, brackets, loadings and clamp."""
    name: str = "v2"
    risk_weight: float = 0.40
    usage_weight: float = 0.25
    behavior_weight: float = 0.20
    demographic_weight: float = 0.15
    # Annualised mileage brackets (upper bound inclusive) and factor above the last.
    mileage: tuple = ((5000, 0.88), (10000, 0.96), (15000, 1.00), (20000, 1.08), (30000, 1.18))
    mileage_above: float = 1.35
    long_trip_s: float = 3600.0
    long_trip_delta: float = 0.05
    short_trip_s: float = 900.0
    short_trip_delta: float = -0.03
    # Behaviour on shares (v2) or on event counts capped at the given counts (v1).
    behavior_on_counts: bool = False
    speeding_delta: float = 0.18
    speeding_cap: float = 10.0
    braking_delta: float = 0.12
    braking_cap: float = 5.0
    night_share: float = 0.20
    night_delta: float = 0.05
    dry_share: float = 0.10
    dry_delta: float = -0.03
    # Age bands [lo, hi) and their factors.
    age_factors: tuple = ((18, 25, 1.40), (25, 35, 1.10), (35, 50, 0.95), (50, 65, 1.00), (65, 1000, 1.15))
    # Vehicle age bands [lo, hi) and factors, applied at ``vehicle_weight``.
    vehicle_factors: tuple = ((0, 3, 0.92), (3, 7, 1.00), (7, 12, 1.08), (12, 20, 1.18), (20, 100, 1.28))
    vehicle_weight: float = 0.10
    safety_step: float = 0.02
    # (threshold, factor, weight) for crime, accident and repair-cost indices.
    crime: tuple = (70.0, 1.12, 0.05)
    accident: tuple = (130.0, 1.15, 0.05)
    repair: tuple = (1.20, 1.08, 0.03)
    market: tuple = (0.97, 1.03, 1.02)
    clamp: tuple = (0.55, 2.10)


WATERFALL_V2 = WaterfallRules()
# The earlier rule set: fixed risk edges, other mileage and vehicle factors,
# behaviour on event counts, larger area loadings, other market factors.
WATERFALL_V1 = WaterfallRules(
    name="v1",
    mileage=((5000, 0.85), (10000, 0.95), (15000, 1.00), (20000, 1.10), (25000, 1.25)),
    mileage_above=1.50, behavior_on_counts=True, speeding_delta=0.15, braking_delta=0.10,
    dry_delta=-0.05,
    vehicle_factors=((0, 3, 0.90), (3, 7, 1.00), (7, 12, 1.10), (12, 20, 1.25)),
    crime=(70.0, 1.15, 0.05), accident=(130.0, 1.20, 0.05), repair=(1.20, 1.10, 0.03),
    market=(0.95, 1.03, 1.05), clamp=(0.60, 2.00))
