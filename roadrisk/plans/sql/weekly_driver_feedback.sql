-- Risky events per driver and week, with change, rank and focus.
WITH points AS (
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
    )
    SELECT * FROM flagged
), sums AS (
    SELECT user_id, CAST(date_trunc('week', recorded_at) AS DATE) AS week, count(DISTINCT trip_id) AS trips, sum(coalesce(distance_km, 0)) AS km,
           CAST(sum(excessive_speed) AS BIGINT) AS excessive_speed, CAST(sum(hard_accel) AS BIGINT) AS hard_accel,
           CAST(sum(hard_brake) AS BIGINT) AS hard_brake
    FROM points WHERE recorded_at IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT *, CASE WHEN km > 0 THEN round(100.0e0 * (excessive_speed + hard_accel + hard_brake) / km, 6) ELSE 0.0e0 END AS events_per_100km
    FROM sums
)
SELECT *, events_per_100km - lag(events_per_100km) OVER (PARTITION BY user_id ORDER BY week) AS change,
       CASE WHEN count(*) OVER (PARTITION BY week) > 1
            THEN (rank() OVER (PARTITION BY week ORDER BY events_per_100km DESC) - 1) / CAST(count(*) OVER (PARTITION BY week) - 1 AS DOUBLE) END AS safer_than,
       CASE WHEN greatest(excessive_speed, hard_accel, hard_brake) = 0 THEN NULL
            WHEN excessive_speed >= greatest(hard_accel, hard_brake) THEN 'excessive_speed'
            WHEN hard_accel >= hard_brake THEN 'hard_accel' ELSE 'hard_brake' END AS focus
FROM weeks
