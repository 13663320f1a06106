"""Rating-engine quotes against worked figures, and premium laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadrisk.config import PricingConfig
from roadrisk.operators.pricing import quote_breakdown, quote_premiums

SCHEMA = ("user_id string, policy_id string, vehicle_id string, risk_score double, age double, "
          "years_licensed int, vehicle_year double, coverage_level string, prior_claims int, "
          "dui_flag boolean, annual_mileage double, num_vehicles int, good_student boolean")

# Worked quotes for the 2025 rating year: score, age, claims -> annual, monthly, tier,
# behavioural and traditional factor (vehicle 2015, 12,000 miles, 10 years licensed,
# standard cover, one vehicle, no DUI, no student discount).
GOLDEN = [
    (14.41, 55, 1, 1059.94, 88.33, "Preferred Plus", 0.815, 0.929),
    (31.33, 45, 0, 1071.91, 89.33, "Preferred", 0.951, 0.855),
    (49.78, 70, 0, 1279.56, 106.63, "Preferred", 1.098, 1.045),
    (48.51, 35, 0, 1206.28, 100.52, "Preferred", 1.088, 0.950),
    (61.19, 55, 0, 1152.37, 96.03, "Standard", 1.190, 0.807),
    (29.29, 22, 0, 1371.87, 114.32, "Standard", 0.934, 1.282),
    (6.85, 18, 0, 1559.30, 129.94, "Standard", 0.755, 1.662),
]


def test_quotes_match_worked_figures(spark):
    rows = [(f"u{i}", f"p{i}", f"v{i}", s, float(a), 10, 2015.0, "standard", c, False, 12000.0, 1, False)
            for i, (s, a, c, *_rest) in enumerate(GOLDEN)]
    q = quote_premiums(spark.createDataFrame(rows, SCHEMA), PricingConfig(as_of_year=2025))
    got = {r["user_id"]: r for r in q.collect()}
    for i, (_, _, _, annual, monthly, tier, b, t) in enumerate(GOLDEN):
        r = got[f"u{i}"]
        assert r["annual_premium"] == pytest.approx(annual, abs=0.011)
        assert r["monthly_premium"] == pytest.approx(monthly, abs=0.011)
        assert r["pricing_tier"] == tier
        assert r["behavioral_factor"] == pytest.approx(b, abs=0.0011)
        assert r["traditional_factor"] == pytest.approx(t, abs=0.0011)


def test_demo_drivers_and_clamps(spark):
    rows = [("a", None, None, 25.0, 35.0, 15, 2020.0, "standard", 0, False, 10000.0, 1, False),
            ("b", None, None, 85.0, 22.0, 2, 2005.0, "standard", 2, True, 20000.0, 1, False),
            ("c", None, None, 100.0, 18.0, 0, 2026.0, "comprehensive", 9, True, 90000.0, 1, False),
            ("d", None, None, 0.0, 50.0, 30, 2000.0, "liability_only", 0, False, 1000.0, 3, False)]
    q = {r["user_id"]: r for r in quote_premiums(spark.createDataFrame(rows, SCHEMA),
                                                  PricingConfig(as_of_year=2025)).collect()}
    assert q["a"]["annual_premium"] == pytest.approx(1184.4, abs=0.006)
    assert q["a"]["pricing_tier"] == "Preferred"
    assert q["b"]["annual_premium"] == pytest.approx(2794.72, abs=0.011)
    assert q["b"]["pricing_tier"] == "Non-Standard"
    assert q["c"]["annual_premium"] == 3500.0
    # 1200 * (0.4 * 0.7 + 0.6 * 0.9 * 0.95 * 0.9 * 0.75) * 0.95 * 0.95, above the floor.
    assert q["d"]["annual_premium"] == pytest.approx(678.26, abs=0.006)
    bd = {r["user_id"]: r for r in quote_breakdown(spark.createDataFrame(rows, SCHEMA), "2026-01-02 03:04:05",
                                                   PricingConfig(as_of_year=2025)).collect()}
    assert bd["b"]["age_category"] == "21-25" and bd["b"]["experience_level"] == "new"
    assert bd["a"]["vehicle_age_category"] == "3-5"


def test_premium_rises_with_score(spark):
    rows = [(f"u{s}", None, None, float(s), 40.0, 10, 2018.0, "standard", 0, False, 12000.0, 1, False)
            for s in range(0, 101, 5)]
    q = quote_premiums(spark.createDataFrame(rows, SCHEMA)).orderBy("risk_score").collect()
    prems = [r["annual_premium"] for r in q]
    assert prems == sorted(prems) and 600 <= min(prems) and max(prems) <= 3500


def test_quote_time_is_utc_in_any_session_zone(spark):
    rows = [("a", None, None, 25.0, 35.0, 15, 2020.0, "standard", 0, False, 10000.0, 1, False)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = quote_breakdown(spark.createDataFrame(rows, SCHEMA), "2026-06-01 00:00:00").select(
            F.unix_micros("quoted_at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert r == 1780272000 * 1_000_000
