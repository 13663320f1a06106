-- Data-quality report on raw points.
WITH per_col AS (
    SELECT 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls,
       0 AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'trip_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trip_id IS NULL) AS nulls,
       0 AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'ts' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS nulls,
       0 AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'speed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE speed IS NULL) AS nulls,
       count(*) FILTER (WHERE speed < 0 OR speed > 200) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'accel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE accel IS NULL) AS nulls,
       count(*) FILTER (WHERE accel < -20 OR accel > 20) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'speed_limit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE speed_limit IS NULL) AS nulls,
       count(*) FILTER (WHERE speed_limit <= 0) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'is_brake' AS column_name, count(*) AS rows, count(*) FILTER (WHERE is_brake IS NULL) AS nulls,
       count(*) FILTER (WHERE is_brake NOT IN (0, 1)) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lat IS NULL) AS nulls,
       count(*) FILTER (WHERE lat < -90 OR lat > 90) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'lon' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lon IS NULL) AS nulls,
       count(*) FILTER (WHERE lon < -180 OR lon > 180) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'hour' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hour IS NULL) AS nulls,
       count(*) FILTER (WHERE hour < 0 OR hour > 23) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'rain' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rain IS NULL) AS nulls,
       count(*) FILTER (WHERE rain NOT IN (0, 1)) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'distance_km' AS column_name, count(*) AS rows, count(*) FILTER (WHERE distance_km IS NULL) AS nulls,
       count(*) FILTER (WHERE distance_km < 0) AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'recorded_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE recorded_at IS NULL) AS nulls,
       0 AS out_of_bounds FROM trip_points UNION ALL
    SELECT 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE received_at IS NULL) AS nulls,
       0 AS out_of_bounds FROM trip_points
), card AS (
    SELECT count(DISTINCT nullif(trim(user_id, ' ' || chr(9)), '')) AS d, count(DISTINCT nullif(trim(trip_id, ' ' || chr(9)), '')) AS t FROM trip_points
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, nulls / CAST(rows AS DOUBLE) AS null_share,
       nulls / CAST(rows AS DOUBLE) > 0.3e0 AS warn, CAST(out_of_bounds AS BIGINT) AS out_of_bounds,
       CAST(d AS BIGINT) AS distinct_drivers, CAST(t AS BIGINT) AS distinct_trips
FROM per_col, card
