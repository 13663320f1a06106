-- Per-driver aggregates over clean flagged points.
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
)
SELECT * FROM features
