-- Young and senior flags per cleaned profile row.
WITH dedup AS (SELECT DISTINCT * FROM driver_profile),
aged AS (SELECT * REPLACE (coalesce(age, (SELECT median(age) FROM dedup)) AS age) FROM dedup),
kept AS (SELECT * FROM aged WHERE age BETWEEN 16 AND 100)
SELECT user_id, policy_id, age, CASE WHEN age < 25 THEN 1 ELSE 0 END AS young_driver,
       CASE WHEN age > 65 THEN 1 ELSE 0 END AS senior_driver
FROM kept
