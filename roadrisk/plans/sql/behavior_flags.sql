-- Dashboard flags on raw points.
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
)
SELECT driver_id AS user_id, trip_id, ts, speed, accel, speed_limit, is_brake, lat, lon, hour, rain, distance_km,
       recorded_at, received_at, over_f AS "over", excess, hard_accel, hard_brake, brake, night, rush, adverse, km
FROM dflags
