-- Per-trip summary over distinct valid uploaded rows.
WITH conformed AS (
    SELECT nullif(trim(user_id, ' ' || chr(9)), '') AS user_id, nullif(trim(trip_id, ' ' || chr(9)), '') AS trip_id,
           ts, speed, accel, speed_limit, is_brake, lat, lon, hour, rain, distance_km,
           recorded_at, received_at
    FROM trip_points
), valid AS (
    SELECT * FROM (SELECT DISTINCT * FROM conformed)
    WHERE user_id IS NOT NULL AND trip_id IS NOT NULL AND speed IS NOT NULL AND speed >= 0
), clean AS (SELECT * FROM valid WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT trip_id, min(user_id) AS user_id, CAST(count(*) AS BIGINT) AS points,
       (max(ts) + 1) * 30.0e0 AS duration_sec,
       avg(speed) * ((max(ts) + 1) * 30.0e0) / 3600.0e0 AS miles,
       avg(CASE WHEN speed > speed_limit THEN 1 ELSE 0 END) AS over_limit_share,
       avg(coalesce(is_brake, 0)) AS brake_share,
       avg(speed) AS speed_mean, coalesce(stddev_samp(speed), 0.0e0) AS speed_std,
       avg(CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END) AS night_share,
       avg(CASE WHEN rain > 0 THEN 1 ELSE 0 END) AS rain_share
FROM clean GROUP BY trip_id
