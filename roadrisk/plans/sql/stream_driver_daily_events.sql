-- Per-driver daily event counts by UTC event date (no upload is 21 days late in one pass).
WITH conformed AS (
    SELECT nullif(trim(user_id, ' ' || chr(9)), '') AS user_id, nullif(trim(trip_id, ' ' || chr(9)), '') AS trip_id,
           ts, speed, accel, speed_limit, is_brake, lat, lon, hour, rain, distance_km,
           recorded_at, received_at
    FROM trip_points
), valid AS (
    SELECT * FROM (SELECT DISTINCT * FROM conformed)
    WHERE user_id IS NOT NULL AND trip_id IS NOT NULL AND speed IS NOT NULL AND speed >= 0
), clean AS (SELECT * FROM valid WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND recorded_at IS NOT NULL)
SELECT user_id, CAST(timezone('UTC', recorded_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS points,
       CAST(count(*) FILTER (WHERE speed > speed_limit) AS BIGINT) AS over_limit,
       CAST(count(*) FILTER (WHERE speed > 1.25e0 * speed_limit) AS BIGINT) AS excessive,
       CAST(count(*) FILTER (WHERE accel > 2.5e0) AS BIGINT) AS hard_accel,
       CAST(count(*) FILTER (WHERE accel < -3.0e0) AS BIGINT) AS hard_brake,
       sum(coalesce(distance_km, 0.0e0)) AS km
FROM clean GROUP BY 1, 2
