-- Seeded sample of up to 2000 located points per driver.
WITH p AS (
    SELECT nullif(trim(user_id, ' ' || chr(9)), '') AS driver_id, trip_id, ts, lat, lon,
           md5('42:' || coalesce(trip_id, '') || ':' || CAST(ts AS VARCHAR)) AS k
    FROM trip_points WHERE nullif(trim(user_id, ' ' || chr(9)), '') IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT driver_id, trip_id, ts, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY k, lat, lon) AS rn FROM p) WHERE rn <= 2000
