-- Dashboard per-driver summary over raw flagged points.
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
)
SELECT driver_id, rows, n_trips, mean_speed, max_speed, speed_var, km_total, pct_over_limit, pct_excess_speed,
       hard_accel_rate, hard_brake_rate, brake_frequency, night_frac, rush_frac, adverse_frac FROM stats
