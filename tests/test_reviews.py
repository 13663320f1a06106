"""The comparison of rating plans against plain sums over drivers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from roadrisk.plans import features, portfolio, reviews


def test_rating_plans_by_decile_of_their_ratio(spark, small_dir):
    # Below the clamps, a traditional premium is 1200 x factor x rules, so both follow from one quote's factors.
    quotes = defaultdict(list)
    for x in portfolio.pricing_inputs(spark, small_dir).transform(reviews.price_ops.price).collect():
        rules = ((1.15 if x.annual_mileage > 25000 else 0.95 if x.annual_mileage < 5000 else 1) * (0.95 if x.num_vehicles > 1 else 1)
                 * (0.9 if x.good_student and x.age < 25 else 1))
        quotes[x.user_id].append((round(x["_P"], 2), round(min(max(1200 * x["_T"] * rules, 600), 3500), 2)))
    loss = {x.user_id: x.total_severity for x in features.claim_rollup(spark, small_dir).collect()}
    rows = [(*np.mean(quotes[u], axis=0), loss[u]) for u in loss if u in quotes]
    ratio = np.array([a / b for a, b, _ in rows])
    decile = 1 + (np.quantile(ratio, np.arange(1, 10) / 10)[None, :] < ratio[:, None] - 1e-12).sum(axis=1)
    found = {x.decile: x for x in reviews.rating_plan_comparison(spark, small_dir).collect()}
    assert set(found) == set(decile.tolist()) and sum(x.drivers for x in found.values()) == len(rows)
    for k, x in found.items():
        telematics, traditional, lost = (sum(r[i] for r, d in zip(rows, decile, strict=True) if d == k) for i in range(3))
        assert math.isclose(x.telematics_premium, telematics, abs_tol=0.1) and math.isclose(x.traditional_premium, traditional, abs_tol=0.1)
        assert math.isclose(x.loss, lost, abs_tol=1e-6) and math.isclose(x.traditional_loss_ratio, x.loss / x.traditional_premium)
        assert math.isclose(x.telematics_loss_ratio, x.loss / x.telematics_premium)
