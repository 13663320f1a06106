-- Cleaned vehicles: median imputation, plausible model years (as of 2026).
WITH dedup AS (SELECT DISTINCT * FROM vehicle_info),
med AS (SELECT median(year) AS my, median(airbags) AS ma, median(sensors) AS ms,
               median(safety_features_count) AS mf FROM dedup)
SELECT vehicle_id, make, model, variant, coalesce(year, my) AS year, coalesce(airbags, ma) AS airbags,
       coalesce(sensors, ms) AS sensors, coalesce(safety_features_count, mf) AS safety_features_count
FROM dedup, med
WHERE coalesce(year, my) BETWEEN 1990 AND 2027
