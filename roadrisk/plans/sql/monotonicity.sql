-- Mean delivered risk over quintile bins of two behaviour features.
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
), dflags AS (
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
),
risk AS (SELECT driver_id, risk_probability AS p FROM current_scores WHERE risk_probability BETWEEN 0 AND 1),
vals AS (
    SELECT 'excessive_speed_mean' AS feature, r.driver_id, r.p, f.excessive_speed_mean AS v
    FROM risk r JOIN features f ON r.driver_id = f.user_id WHERE f.excessive_speed_mean IS NOT NULL
    UNION ALL
    SELECT 'events_per_100km', r.driver_id, r.p, s.events_per_100km
    FROM risk r JOIN stats s ON r.driver_id = s.driver_id WHERE s.events_per_100km IS NOT NULL),
e AS (SELECT feature, quantile_cont(v, [0.2, 0.4, 0.6, 0.8]) AS edges FROM vals GROUP BY feature),
b AS (SELECT vals.*, 1 + len(list_filter(e.edges, lambda x: x < vals.v)) AS bin FROM vals JOIN e USING (feature)),
g AS (SELECT feature, bin, count(*) AS drivers, min(v) AS feature_min, max(v) AS feature_max, avg(p) AS mean_risk
      FROM b GROUP BY feature, bin),
r2 AS (SELECT *, mean_risk > lag(mean_risk) OVER (PARTITION BY feature ORDER BY bin) AS rises FROM g)
SELECT feature, CAST(bin AS INTEGER) AS bin, CAST(drivers AS BIGINT) AS drivers, feature_min, feature_max, mean_risk, rises,
       count(*) FILTER (WHERE rises = false) OVER (PARTITION BY feature) = 0 AS monotone
FROM r2
