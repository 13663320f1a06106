-- Rule-based safety index and proxy loss per trip.
WITH conformed AS (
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
), trips AS (
    SELECT trip_id, min(user_id) AS user_id, (max(ts) + 1) * 30.0e0 AS duration_sec,
           avg(speed) * ((max(ts) + 1) * 30.0e0) / 3600.0e0 AS miles,
           avg(CASE WHEN speed > speed_limit THEN 1 ELSE 0 END) AS over_limit_share,
           avg(coalesce(is_brake, 0)) AS brake_share,
           avg(CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END) AS night_share,
           avg(CASE WHEN rain > 0 THEN 1 ELSE 0 END) AS rain_share
    FROM clean GROUP BY trip_id
), assign AS (SELECT DISTINCT nullif(trim(user_id, ' ' || chr(9)), '') AS user_id, nullif(trim(vehicle_id, ' ' || chr(9)), '') AS vehicle_id FROM vehicle_assignments),
vdedup AS (SELECT DISTINCT * FROM vehicle_info),
vmed AS (SELECT median(year) AS my, median(airbags) AS ma, median(sensors) AS ms, median(safety_features_count) AS mf FROM vdedup),
vehicles AS (
    SELECT vehicle_id, make, model, variant, coalesce(year, my) AS year, coalesce(airbags, ma) AS airbags,
           coalesce(sensors, ms) AS sensors, coalesce(safety_features_count, mf) AS safety_features_count
    FROM vdedup, vmed WHERE coalesce(year, my) BETWEEN 1990 AND 2027),
alljv AS (
    SELECT d.user_id, a.vehicle_id,
           CASE WHEN v.vehicle_id IS NOT NULL THEN coalesce(v.airbags, 0.0e0) + coalesce(v.sensors, 0.0e0) + coalesce(v.safety_features_count, 0.0e0) END AS tsf
    FROM (SELECT DISTINCT user_id FROM clean) d LEFT JOIN assign a ON d.user_id = a.user_id
         LEFT JOIN vehicles v ON a.vehicle_id = v.vehicle_id
), safety AS (SELECT user_id, avg(tsf) AS safety FROM alljv GROUP BY user_id),
proxy AS (
    SELECT t.trip_id, t.user_id, t.miles,
           least(greatest(100.0e0 - 40.0e0 * least(greatest(over_limit_share, 0.0e0), 1.0e0)
                 - 35.0e0 * least(greatest(brake_share, 0.0e0), 1.0e0)
                 - 15.0e0 * least(greatest(night_share, 0.0e0), 1.0e0)
                 - 10.0e0 * least(greatest(rain_share, 0.0e0), 1.0e0)
                 + 8.0e0 * least(greatest((coalesce(s.safety, 5.0e0) - 5.0e0) / 5.0e0, -1.0e0), 1.0e0), 0.0e0), 100.0e0) AS safety_index,
           (0.08e0 + 0.6e0 * least(greatest(over_limit_share, 0.0e0), 1.0e0) + 0.5e0 * least(greatest(brake_share, 0.0e0), 1.0e0))
           * (1500.0e0 + 2500.0e0 * least(greatest(over_limit_share, 0.0e0), 1.0e0) + 2000.0e0 * least(greatest(brake_share, 0.0e0), 1.0e0)) AS expected_loss
    FROM trips t LEFT JOIN safety s ON t.user_id = s.user_id
), qe AS (SELECT quantile_cont(safety_index, [0.2, 0.4, 0.6, 0.8]) AS e FROM proxy),
mult AS (
    SELECT trip_id, safety_index,
           CASE WHEN safety_index <= e[1] THEN 1.5e0 WHEN safety_index <= e[2] THEN 1.2e0
                WHEN safety_index <= e[3] THEN 1.0e0 WHEN safety_index <= e[4] THEN 0.85e0 ELSE 0.75e0 END AS risk_multiplier
    FROM proxy, qe)
SELECT trip_id, user_id, miles, safety_index, 100.0e0 - safety_index AS risk_score, expected_loss FROM proxy
