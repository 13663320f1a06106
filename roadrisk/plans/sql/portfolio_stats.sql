-- Portfolio summary of all quotes.
WITH norm AS (
    SELECT nullif(trim(driver_id, ' ' || chr(9)), '') AS driver_id,
           coalesce(risk_probability, risk_score / 100.0e0, 0.0e0) AS risk_probability,
           risk_score AS given_score, risk_category AS given_category, model, scored_at
    FROM score_feed
), normalized AS (
    SELECT driver_id, risk_probability,
           coalesce(given_score, round_even(100.0e0 * least(greatest(risk_probability, 0.0e0), 1.0e0) * 100.0e0, 0) / 100.0e0) AS risk_score,
           coalesce(CASE lower(regexp_replace(given_category, '^\s+|\s+$', '', 'g'))
                        WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
                        WHEN 'very high' THEN 'Very High' END,
                    CASE WHEN risk_probability > -1 AND risk_probability <= 0.2e0 THEN 'Low'
            WHEN risk_probability > 0.2e0 AND risk_probability <= 0.5e0 THEN 'Medium'
            WHEN risk_probability > 0.5e0 AND risk_probability <= 0.8e0 THEN 'High'
            WHEN risk_probability > 0.8e0 AND risk_probability <= 1.1e0 THEN 'Very High' END) AS risk_category,
           model, scored_at
    FROM norm
), current_scores AS (
    SELECT driver_id, risk_probability, risk_score, risk_category, model, scored_at
    FROM (SELECT *, row_number() OVER (PARTITION BY driver_id
                                       ORDER BY scored_at DESC NULLS LAST, risk_probability DESC NULLS LAST,
                                                model ASC NULLS LAST, risk_score DESC NULLS LAST,
                                                risk_category ASC NULLS LAST) AS rn
          FROM normalized WHERE driver_id IS NOT NULL)
    WHERE rn = 1
), pdedup AS (SELECT DISTINCT * FROM driver_profile),
paged AS (SELECT * REPLACE (coalesce(age, (SELECT median(age) FROM pdedup)) AS age) FROM pdedup),
pkept AS (SELECT * FROM paged WHERE age BETWEEN 16 AND 100),
prof AS (
    SELECT * REPLACE (
        CASE WHEN coalesce(annual_mileage_declared, (SELECT median(annual_mileage_declared) FROM pkept)) IS NULL THEN NULL
             ELSE least(coalesce(annual_mileage_declared, (SELECT median(annual_mileage_declared) FROM pkept)), 100000.0e0) END
        AS annual_mileage_declared)
    FROM pkept), assign AS (SELECT DISTINCT nullif(trim(user_id, ' ' || chr(9)), '') AS user_id, nullif(trim(vehicle_id, ' ' || chr(9)), '') AS vehicle_id FROM vehicle_assignments),
vdedup AS (SELECT DISTINCT * FROM vehicle_info),
vmed AS (SELECT median(year) AS my, median(airbags) AS ma, median(sensors) AS ms, median(safety_features_count) AS mf FROM vdedup),
vehicles AS (
    SELECT vehicle_id, make, model, variant, coalesce(year, my) AS year, coalesce(airbags, ma) AS airbags,
           coalesce(sensors, ms) AS sensors, coalesce(safety_features_count, mf) AS safety_features_count
    FROM vdedup, vmed WHERE coalesce(year, my) BETWEEN 1990 AND 2027), inputs AS (
    SELECT s.driver_id AS user_id, p.policy_id, a.vehicle_id,
           coalesce(s.risk_score, 50.0e0) AS risk_score, coalesce(p.age, 35.0e0) AS age,
           CAST(coalesce(p.years_licensed, 10) AS INTEGER) AS years_licensed,
           coalesce(v.year, 2015.0e0) AS vehicle_year,
           coalesce(lower(trim(p.coverage_level)), 'standard') AS coverage_level,
           CAST(coalesce(p.prior_claims_count, 0) AS INTEGER) AS prior_claims,
           coalesce(p.dui_flag > 0, false) AS dui_flag,
           coalesce(p.annual_mileage_declared, 12000.0e0) AS annual_mileage,
           CAST(coalesce(p.num_vehicles, 1) AS INTEGER) AS num_vehicles,
           coalesce(p.good_student, false) AS good_student
    FROM current_scores s LEFT JOIN prof p ON s.driver_id = p.user_id
         LEFT JOIN assign a ON s.driver_id = a.user_id LEFT JOIN vehicles v ON a.vehicle_id = v.vehicle_id), priced AS (
    SELECT *,
           0.7e0 + 0.8e0 * least(greatest(risk_score / 100.0e0, 0.0e0), 1.0e0) AS b,
           (CASE WHEN age <= 20 THEN 1.75e0 WHEN age <= 25 THEN 1.35e0 WHEN age <= 35 THEN 1.0e0
                 WHEN age <= 50 THEN 0.9e0 WHEN age <= 65 THEN 0.85e0 ELSE 1.1e0 END)
           * (CASE WHEN years_licensed < 3 THEN 1.25e0 WHEN years_licensed < 10 THEN 1.0e0 ELSE 0.95e0 END)
           * (CASE WHEN 2026.0e0 - vehicle_year <= 2 THEN 1.2e0 WHEN 2026.0e0 - vehicle_year <= 5 THEN 1.1e0
                   WHEN 2026.0e0 - vehicle_year <= 10 THEN 1.0e0 WHEN 2026.0e0 - vehicle_year <= 15 THEN 0.95e0
                   ELSE 0.9e0 END)
           * (CASE coverage_level WHEN 'liability_only' THEN 0.75e0 WHEN 'standard' THEN 1.0e0
                                  WHEN 'comprehensive' THEN 1.25e0 ELSE 1.0e0 END)
           * (CASE WHEN prior_claims > 0 THEN 1.0e0 + 0.15e0 * prior_claims ELSE 1.0e0 END)
           * (CASE WHEN dui_flag THEN 1.5e0 ELSE 1.0e0 END) AS t
    FROM inputs
), final AS (
    SELECT *, least(greatest(1200.0e0 * (0.4e0 * b + 0.6e0 * t)
                             * (CASE WHEN annual_mileage > 25000 THEN 1.15e0 WHEN annual_mileage < 5000 THEN 0.95e0 ELSE 1.0e0 END)
                             * (CASE WHEN num_vehicles > 1 THEN 0.95e0 ELSE 1.0e0 END)
                             * (CASE WHEN good_student AND age < 25 THEN 0.9e0 ELSE 1.0e0 END), 600.0e0), 3500.0e0) AS prem
    FROM priced
), quotes AS (
    SELECT user_id, policy_id, vehicle_id, risk_score,
           round_even(b * 1000.0e0, 0) / 1000.0e0 AS behavioral_factor,
           round_even(t * 1000.0e0, 0) / 1000.0e0 AS traditional_factor,
           round_even(prem * 100.0e0, 0) / 100.0e0 AS annual_premium,
           round_even(prem / 12.0e0 * 100.0e0, 0) / 100.0e0 AS monthly_premium,
           CASE WHEN risk_score < 25 AND prem / 1200.0e0 < 0.9e0 THEN 'Preferred Plus'
                WHEN risk_score < 50 AND prem / 1200.0e0 < 1.1e0 THEN 'Preferred'
                WHEN risk_score < 75 AND prem / 1200.0e0 < 1.3e0 THEN 'Standard'
                ELSE 'Non-Standard' END AS pricing_tier
    FROM final)
SELECT CAST(count(*) AS BIGINT) AS quotes, avg(annual_premium) AS premium_mean, median(annual_premium) AS premium_median,
       min(annual_premium) AS premium_min, max(annual_premium) AS premium_max, avg(risk_score) AS score_mean,
       stddev_samp(risk_score) AS score_std, quantile_cont(risk_score, 0.25) AS score_q1,
       quantile_cont(risk_score, 0.5) AS score_q2, quantile_cont(risk_score, 0.75) AS score_q3,
       covar_samp(risk_score, annual_premium) / nullif(stddev_samp(risk_score) * stddev_samp(annual_premium), 0) AS score_premium_corr
FROM quotes
