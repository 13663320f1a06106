-- What each driver should pay given how they drive: dashboard flags on raw
-- points, per-driver shares, events per 100 km, average-rank heuristic risk
-- and the capped surcharge premium on a base of 600.
WITH flagged AS (
    SELECT trim(user_id, ' ' || chr(9)) AS driver_id, trip_id,
           CASE WHEN speed > speed_limit THEN 1 ELSE 0 END AS over_f,
           CASE WHEN speed > 1.2e0 * speed_limit THEN 1 ELSE 0 END AS excess,
           CASE WHEN accel > 2.5e0 THEN 1 ELSE 0 END AS hard_accel,
           CASE WHEN accel < -3.0e0 THEN 1 ELSE 0 END AS hard_brake,
           coalesce(is_brake, 0) AS brake,
           CASE WHEN hour >= 22 OR (hour >= 0 AND hour <= 5) THEN 1 ELSE 0 END AS night,
           CASE WHEN rain > 0 THEN 1 ELSE 0 END AS adverse,
           coalesce(distance_km, 0.0e0) AS km
    FROM trip_points
    WHERE nullif(trim(user_id, ' ' || chr(9)), '') IS NOT NULL
), summary AS (
    SELECT driver_id,
           count(DISTINCT trip_id) AS n_trips,
           avg(over_f) AS pct_over_limit, avg(excess) AS pct_excess_speed,
           avg(hard_accel) AS hard_accel_rate, avg(hard_brake) AS hard_brake_rate,
           avg(brake) AS brake_frequency, avg(night) AS night_frac, avg(adverse) AS adverse_frac,
           sum(km) AS km_total,
           sum(excess) + sum(hard_accel) + sum(hard_brake) AS events
    FROM flagged GROUP BY driver_id
), per_km AS (
    SELECT *, CASE WHEN km_total > 0 THEN 100.0e0 * events / km_total ELSE 0.0e0 END AS events_per_100km
    FROM summary
), scored AS (
    SELECT *, round_even((1.5e0 * pct_excess_speed + 0.5e0 * pct_over_limit + hard_accel_rate
                          + hard_brake_rate + 0.3e0 * brake_frequency + 0.2e0 * night_frac
                          + 0.2e0 * adverse_frac + events_per_100km / 50.0e0) * 1e9, 0) / 1e9 AS raw_score
    FROM per_km
), ranked AS (
    SELECT *, (rank() OVER (ORDER BY raw_score)
               + (count(*) OVER (PARTITION BY raw_score) - 1) / 2.0e0 - 1.0e0)
              / greatest(1.0e0, count(*) OVER () - 1.0e0) AS p
    FROM scored
)
SELECT driver_id,
       CAST(n_trips AS BIGINT) AS n_trips,
       events_per_100km,
       round_even(100.0e0 * p * 100.0e0, 0) / 100.0e0 AS risk_score,
       CASE WHEN p > -1 AND p <= 0.2e0 THEN 'Low'
            WHEN p > 0.2e0 AND p <= 0.5e0 THEN 'Medium'
            WHEN p > 0.5e0 AND p <= 0.8e0 THEN 'High'
            WHEN p > 0.8e0 AND p <= 1.1e0 THEN 'Very High' END AS risk_category,
       round_even(600.0e0 * (1.0e0 + least(greatest(0.8e0 * p + 0.2e0 * night_frac + 0.2e0 * adverse_frac
                                                    + 0.4e0 * pct_excess_speed, 0.0e0), 0.5e0)) * 100.0e0, 0)
           / 100.0e0 AS predicted_premium
FROM ranked
