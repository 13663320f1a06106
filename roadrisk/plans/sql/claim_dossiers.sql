-- What the car recorded on each trip with a claim.
WITH samples AS (
    WITH conformed AS (
        SELECT nullif(trim(user_id, ' ' || chr(9)), '') AS user_id, nullif(trim(trip_id, ' ' || chr(9)), '') AS trip_id,
               ts, speed, accel, speed_limit, is_brake, lat, lon, hour, rain, distance_km,
               recorded_at, received_at
        FROM trip_points
    ), valid AS (
        SELECT * FROM (SELECT DISTINCT * FROM conformed)
        WHERE user_id IS NOT NULL AND trip_id IS NOT NULL AND speed IS NOT NULL AND speed >= 0
    )
    SELECT * FROM valid WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), claims AS (
    SELECT trip_id, nullif(user_id, '') AS user_id, severity FROM (
    WITH labels AS (
        SELECT trim(trip_id, ' ' || chr(9)) AS trip_id, trim(user_id, ' ' || chr(9)) AS user_id,
               CAST(coalesce(claim, 0) AS INTEGER) AS claim, coalesce(severity, 0.0e0) AS severity
        FROM (SELECT DISTINCT trip_id, user_id, claim, severity FROM trip_labels)
    )
    SELECT * FROM labels
    ) WHERE claim > 0
), per_trip AS (
    SELECT trip_id, count(*) AS claims, sum(severity) AS cost, min(user_id) AS named FROM claims GROUP BY trip_id
), recorded AS (
    SELECT trip_id, min(user_id) AS driver, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, max(speed) AS top_speed,
           avg(CASE WHEN speed > speed_limit THEN 1.0e0 ELSE 0.0e0 END) AS over_limit_share
    FROM samples GROUP BY trip_id
), braking AS (
    SELECT * FROM samples WHERE accel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY accel, ts, lat, lon, speed, recorded_at NULLS FIRST) = 1
)
SELECT p.trip_id, coalesce(r.driver, p.named) AS user_id, p.claims, p.cost, r.trip_id IS NOT NULL AS trip_found,
       r.trip_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM claims c WHERE c.trip_id = p.trip_id AND c.user_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM samples s WHERE s.trip_id = c.trip_id AND s.user_id = c.user_id)) AS driver_differs,
       r.started_at, r.ended_at, r.top_speed, r.over_limit_share, b.accel AS braking_accel, b.speed AS braking_speed,
       b.lat AS braking_lat, b.lon AS braking_lon, b.recorded_at AS braking_at
FROM per_trip p LEFT JOIN recorded r USING (trip_id) LEFT JOIN braking b USING (trip_id)
