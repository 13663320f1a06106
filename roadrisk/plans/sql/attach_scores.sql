-- Current delivered score per dashboard driver.
WITH dflags AS (
    SELECT trim(user_id, ' ' || chr(9)) AS driver_id, trip_id, ts, speed, accel, speed_limit, is_brake, lat, lon,
           hour, rain, distance_km, recorded_at, received_at,
           CASE WHEN speed > speed_limit THEN 1 ELSE 0 END AS over_f,
           CASE WHEN speed > 1.2e0 * speed_limit THEN 1 ELSE 0 END AS excess,
           CASE WHEN accel > 2.5e0 THEN 1 ELSE 0 END AS hard_accel,
           CASE WHEN accel < -3.0e0 THEN 1 ELSE 0 END AS hard_brake,
           CAST(coalesce(is_brake, 0) AS INTEGER) AS brake,
           CASE WHEN hour >= 22 OR (hour >= 0 AND hour <= 5) THEN 1 ELSE 0 END AS night,
           CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS rush,
           CASE WHEN rain > 0 THEN 1 ELSE 0 END AS adverse,
           coalesce(distance_km, 0.0e0) AS km
    FROM trip_points
    WHERE nullif(trim(user_id, ' ' || chr(9)), '') IS NOT NULL
), summary AS (
    SELECT driver_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT trip_id) AS BIGINT) AS n_trips,
           avg(speed) AS mean_speed, max(speed) AS max_speed, var_samp(speed) AS speed_var,
           sum(km) AS km_total, avg(over_f) AS pct_over_limit, avg(excess) AS pct_excess_speed,
           avg(hard_accel) AS hard_accel_rate, avg(hard_brake) AS hard_brake_rate,
           avg(brake) AS brake_frequency, avg(night) AS night_frac, avg(rush) AS rush_frac,
           avg(adverse) AS adverse_frac,
           CAST(sum(excess) + sum(hard_accel) + sum(hard_brake) AS BIGINT) AS events
    FROM dflags GROUP BY driver_id
), stats AS (
    SELECT *, CASE WHEN km_total > 0 THEN 100.0e0 * events / km_total ELSE 0.0e0 END AS events_per_100km
    FROM summary
), norm AS (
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
), pn AS (
    SELECT nullif(trim(user_id, ' ' || chr(9)), '') AS driver_id,
           trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')) AS nm, gender, policy_id
    FROM driver_profile
), names AS (
    SELECT driver_id, CASE WHEN nm = '' THEN '' ELSE nm END AS name, gender
    FROM (SELECT *, row_number() OVER (PARTITION BY driver_id
                                       ORDER BY (nm = '') NULLS FIRST, nm NULLS FIRST, policy_id NULLS FIRST,
                                                gender NULLS FIRST) AS rn FROM pn)
    WHERE rn = 1 AND driver_id IS NOT NULL
), att AS (
    SELECT s.*, c.risk_probability, CAST(NULL AS DOUBLE) AS synthetic_probability, c.risk_score, c.risk_category
    FROM stats s LEFT JOIN current_scores c ON s.driver_id = c.driver_id
), prem AS (
    SELECT *, coalesce(risk_probability, 0.0e0) AS risk_input,
           least(greatest(0.8e0 * coalesce(risk_probability, 0.0e0) + 0.2e0 * coalesce(night_frac, 0.0e0)
                          + 0.2e0 * coalesce(adverse_frac, 0.0e0) + 0.4e0 * coalesce(pct_excess_speed, 0.0e0),
                          0.0e0), 0.5e0) AS uplift
    FROM att
), dd AS (
    SELECT p.*, round_even(600.0e0 * (1.0e0 + uplift) * 100.0e0, 0) / 100.0e0 AS predicted_premium,
           coalesce(n.name, '') AS name,
           CASE WHEN (SELECT count(risk_probability) FROM att) > 0 THEN risk_probability ELSE synthetic_probability END AS risk
    FROM prem p LEFT JOIN names n ON p.driver_id = n.driver_id
)
SELECT driver_id, risk_probability, synthetic_probability, risk_score, risk_category, 'model' AS score_source FROM att
