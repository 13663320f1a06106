-- Reliability table over ten probability bins.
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
), conformed AS (
    SELECT nullif(trim(user_id, ' ' || chr(9)), '') AS user_id, nullif(trim(trip_id, ' ' || chr(9)), '') AS trip_id,
           ts, speed, accel, speed_limit, is_brake, lat, lon, hour, rain, distance_km,
           recorded_at, received_at
    FROM trip_points
), valid AS (
    SELECT * FROM (SELECT DISTINCT * FROM conformed)
    WHERE user_id IS NOT NULL AND trip_id IS NOT NULL AND speed IS NOT NULL AND speed >= 0
), caps AS (
    SELECT quantile_cont(speed, 0.99) AS speed_cap, quantile_cont(accel, 0.01) AS accel_low,
           quantile_cont(accel, 0.99) AS accel_high
    FROM valid
), clean AS (
    SELECT user_id, trip_id, ts, least(speed, speed_cap) AS speed,
           CASE WHEN accel IS NULL THEN NULL ELSE least(greatest(accel, accel_low), accel_high) END AS accel,
           speed_limit, is_brake, lat, lon, hour, rain, distance_km, recorded_at, received_at
    FROM valid, caps
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), flagged AS (
    SELECT *,
           CASE WHEN speed > speed_limit THEN 1 ELSE 0 END AS speed_over_limit,
           CASE WHEN speed > 1.25e0 * speed_limit THEN 1 ELSE 0 END AS excessive_speed,
           CASE WHEN accel > 2.5e0 THEN 1 ELSE 0 END AS hard_accel,
           CASE WHEN accel < -3.0e0 THEN 1 ELSE 0 END AS hard_brake,
           CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END AS night_driving,
           CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS rush_hour,
           CASE WHEN rain > 0 THEN 1 ELSE 0 END AS bad_weather
    FROM clean
), features AS (
    SELECT user_id, CAST(count(DISTINCT trip_id) AS BIGINT) AS n_trips,
           avg(speed) AS speed_mean, stddev_samp(speed) AS speed_std, max(speed) AS speed_max,
           avg(accel) AS accel_mean, stddev_samp(accel) AS accel_std,
           avg(speed_over_limit) AS speed_over_limit_mean, CAST(sum(speed_over_limit) AS BIGINT) AS speed_over_limit_sum,
           avg(excessive_speed) AS excessive_speed_mean, CAST(sum(excessive_speed) AS BIGINT) AS excessive_speed_sum,
           avg(hard_accel) AS hard_accel_mean, CAST(sum(hard_accel) AS BIGINT) AS hard_accel_sum,
           avg(hard_brake) AS hard_brake_mean, CAST(sum(hard_brake) AS BIGINT) AS hard_brake_sum,
           avg(night_driving) AS night_driving_mean, avg(rush_hour) AS rush_hour_mean,
           avg(bad_weather) AS bad_weather_mean
    FROM flagged GROUP BY user_id
), labels AS (
    SELECT trim(trip_id, ' ' || chr(9)) AS trip_id, trim(user_id, ' ' || chr(9)) AS user_id,
           CAST(coalesce(claim, 0) AS INTEGER) AS claim, coalesce(severity, 0.0e0) AS severity
    FROM (SELECT DISTINCT trip_id, user_id, claim, severity FROM trip_labels)
), eligible AS (
    SELECT user_id, n_trips FROM features WHERE n_trips >= 5
), trip_owner AS (
    SELECT trip_id, min(user_id) AS owner FROM clean GROUP BY trip_id
), attributed AS (
    SELECT user_id, claim, severity FROM labels WHERE user_id IS NOT NULL
    UNION ALL
    SELECT o.owner, l.claim, l.severity FROM labels l JOIN trip_owner o ON l.trip_id = o.trip_id
    WHERE l.user_id IS NULL
), per_driver AS (
    SELECT user_id, count(*) FILTER (WHERE claim > 0) AS total_claims, sum(severity) AS total_severity
    FROM attributed GROUP BY user_id
), claims AS (
    SELECT e.user_id, e.n_trips,
           CAST(coalesce(p.total_claims, 0) AS BIGINT) AS total_claims,
           coalesce(p.total_severity, 0.0e0) AS total_severity,
           coalesce(coalesce(p.total_claims, 0) / CAST(e.n_trips AS DOUBLE), 0.0e0) AS claim_rate,
           coalesce(coalesce(p.total_severity, 0.0e0) / CAST(e.n_trips AS DOUBLE), 0.0e0) AS severity_per_trip,
           CASE WHEN coalesce(p.total_claims, 0) > 0 THEN 1 ELSE 0 END AS has_any_claim
    FROM eligible e LEFT JOIN per_driver p ON e.user_id = p.user_id
),
sd AS (SELECT s.driver_id, s.risk_probability AS p, c.has_any_claim AS y
       FROM current_scores s JOIN claims c ON s.driver_id = c.user_id WHERE s.risk_probability BETWEEN 0 AND 1),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y <> 1) AS nn FROM sd),
curve AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM sd GROUP BY p),
cum AS (SELECT c.*, sum(pos) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
               sum(neg) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp, np, nn FROM curve c, tot),
f1c AS (SELECT *, 2.0e0 * (tp / CAST(tp + fp AS DOUBLE)) * (tp / CAST(np AS DOUBLE))
                  / greatest(tp / CAST(tp + fp AS DOUBLE) + tp / CAST(np AS DOUBLE), 1e-9) AS f1 FROM cum),
best AS (SELECT * FROM f1c ORDER BY f1 DESC, p ASC LIMIT 1)
SELECT CAST(b AS INTEGER) AS bin, b / 10.0e0 AS bin_low, (b + 1) / 10.0e0 AS bin_high, CAST(count(*) AS BIGINT) AS drivers,
       avg(p) AS mean_predicted, avg(y) AS observed_rate, avg(p) - avg(y) AS gap
FROM (SELECT *, least(floor(p * 10), 9) AS b FROM sd) GROUP BY b
