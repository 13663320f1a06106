-- Per driver, mean area context over the cells their clean points visit.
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
),
cells AS (
    SELECT CAST(round_even(lat * 100.0e0, 0) AS BIGINT) AS lat_cell, CAST(round_even(lon * 100.0e0, 0) AS BIGINT) AS lon_cell,
           avg(crime_index) AS crime_index, avg(accident_index) AS accident_index,
           avg(repair_cost_index) AS repair_cost_index, avg(parts_availability_index) AS parts_availability_index
    FROM area_context WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2),
pts AS (SELECT user_id, CAST(round_even(lat * 100.0e0, 0) AS BIGINT) AS lat_cell, CAST(round_even(lon * 100.0e0, 0) AS BIGINT) AS lon_cell FROM clean)
SELECT p.user_id, CAST(count(c.lat_cell) AS BIGINT) AS matched_points,
       avg(c.crime_index) AS crime_index, avg(c.accident_index) AS accident_index,
       avg(c.repair_cost_index) AS repair_cost_index, avg(c.parts_availability_index) AS parts_availability_index
FROM pts p LEFT JOIN cells c ON p.lat_cell = c.lat_cell AND p.lon_cell = c.lon_cell
GROUP BY p.user_id
