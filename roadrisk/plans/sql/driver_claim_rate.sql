-- Observed trips with a claim over observed trips per driver.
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
), labels AS (
    SELECT trim(trip_id, ' ' || chr(9)) AS trip_id, trim(user_id, ' ' || chr(9)) AS user_id,
           CAST(coalesce(claim, 0) AS INTEGER) AS claim, coalesce(severity, 0.0e0) AS severity
    FROM (SELECT DISTINCT trip_id, user_id, claim, severity FROM trip_labels)
),
observed AS (SELECT DISTINCT driver_id, trip_id FROM dflags WHERE trip_id IS NOT NULL),
claimed AS (SELECT DISTINCT trip_id FROM labels WHERE claim > 0)
SELECT o.driver_id, CAST(count(*) AS BIGINT) AS n_trips, CAST(count(c.trip_id) AS BIGINT) AS claims_sum,
       count(c.trip_id) / CAST(count(*) AS DOUBLE) AS driver_claim_rate
FROM observed o LEFT JOIN claimed c ON o.trip_id = c.trip_id GROUP BY o.driver_id
