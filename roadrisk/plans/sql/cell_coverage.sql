-- Distinct 0.01-degree cells touched by clean points.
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
)
SELECT CAST(round_even(lat * 100.0e0, 0) AS BIGINT) AS lat_cell, CAST(round_even(lon * 100.0e0, 0) AS BIGINT) AS lon_cell,
       CAST(count(*) AS BIGINT) AS points, CAST(count(DISTINCT user_id) AS BIGINT) AS drivers
FROM clean GROUP BY 1, 2
