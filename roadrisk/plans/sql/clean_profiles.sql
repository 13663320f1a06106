-- Cleaned driver profiles: median age, plausible ages, median and capped mileage.
WITH dedup AS (SELECT DISTINCT * FROM driver_profile),
aged AS (
    SELECT * REPLACE (coalesce(age, (SELECT median(age) FROM dedup)) AS age) FROM dedup
), kept AS (SELECT * FROM aged WHERE age BETWEEN 16 AND 100)
SELECT * REPLACE (
    CASE WHEN coalesce(annual_mileage_declared, (SELECT median(annual_mileage_declared) FROM kept)) IS NULL THEN NULL
         ELSE least(coalesce(annual_mileage_declared, (SELECT median(annual_mileage_declared) FROM kept)), 100000.0e0) END
    AS annual_mileage_declared)
FROM kept
