-- The driver feature table for drivers with five or more trips.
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
), features AS (
    SELECT user_id, CAST(count(DISTINCT trip_id) AS BIGINT) AS n_trips,
           avg(speed) AS speed_mean, stddev_samp(speed) AS speed_std, max(speed) AS speed_max,
           avg(accel) AS accel_mean, stddev_samp(accel) AS accel_std,
           avg(speed_over_limit) AS speed_over_limit_mean, CAST(sum(speed_over_limit) AS BIGINT) AS speed_over_limit_sum,
           avg(excessive_speed) AS excessive_speed_mean, CAST(sum(excessive_speed) AS BIGINT) AS excessive_speed_sum,
           avg(hard_accel) AS hard_accel_mean, CAST(sum(hard_accel) AS BIGINT) AS hard_accel_sum,
           avg(hard_brake) AS hard_brake_mean, CAST(sum(hard_brake) AS BIGINT) AS hard_brake_sum,
           avg(night_driving) AS night_driving_mean, avg(rush_hour) AS rush_hour_mean,
           avg(bad_weather) AS bad_weather_mean
    FROM flagged GROUP BY user_id
), labels AS (
    SELECT trim(trip_id, ' ' || chr(9)) AS trip_id, trim(user_id, ' ' || chr(9)) AS user_id,
           CAST(coalesce(claim, 0) AS INTEGER) AS claim, coalesce(severity, 0.0e0) AS severity
    FROM (SELECT DISTINCT trip_id, user_id, claim, severity FROM trip_labels)
), eligible AS (
    SELECT user_id, n_trips FROM features WHERE n_trips >= 5
), trip_owner AS (
    SELECT trip_id, min(user_id) AS owner FROM clean GROUP BY trip_id
), attributed AS (
    SELECT user_id, claim, severity FROM labels WHERE user_id IS NOT NULL
    UNION ALL
    SELECT o.owner, l.claim, l.severity FROM labels l JOIN trip_owner o ON l.trip_id = o.trip_id
    WHERE l.user_id IS NULL
), per_driver AS (
    SELECT user_id, count(*) FILTER (WHERE claim > 0) AS total_claims, sum(severity) AS total_severity
    FROM attributed GROUP BY user_id
), claims AS (
    SELECT e.user_id, e.n_trips,
           CAST(coalesce(p.total_claims, 0) AS BIGINT) AS total_claims,
           coalesce(p.total_severity, 0.0e0) AS total_severity,
           coalesce(coalesce(p.total_claims, 0) / CAST(e.n_trips AS DOUBLE), 0.0e0) AS claim_rate,
           coalesce(coalesce(p.total_severity, 0.0e0) / CAST(e.n_trips AS DOUBLE), 0.0e0) AS severity_per_trip,
           CASE WHEN coalesce(p.total_claims, 0) > 0 THEN 1 ELSE 0 END AS has_any_claim
    FROM eligible e LEFT JOIN per_driver p ON e.user_id = p.user_id
), pdedup AS (SELECT DISTINCT * FROM driver_profile),
paged AS (SELECT * REPLACE (coalesce(age, (SELECT median(age) FROM pdedup)) AS age) FROM pdedup),
pkept AS (SELECT * FROM paged WHERE age BETWEEN 16 AND 100),
prof AS (
    SELECT * REPLACE (
        CASE WHEN coalesce(annual_mileage_declared, (SELECT median(annual_mileage_declared) FROM pkept)) IS NULL THEN NULL
             ELSE least(coalesce(annual_mileage_declared, (SELECT median(annual_mileage_declared) FROM pkept)), 100000.0e0) END
        AS annual_mileage_declared)
    FROM pkept), assign AS (SELECT DISTINCT nullif(trim(user_id, ' ' || chr(9)), '') AS user_id, nullif(trim(vehicle_id, ' ' || chr(9)), '') AS vehicle_id FROM vehicle_assignments),
vdedup AS (SELECT DISTINCT * FROM vehicle_info),
vmed AS (SELECT median(year) AS my, median(airbags) AS ma, median(sensors) AS ms, median(safety_features_count) AS mf FROM vdedup),
vehicles AS (
    SELECT vehicle_id, make, model, variant, coalesce(year, my) AS year, coalesce(airbags, ma) AS airbags,
           coalesce(sensors, ms) AS sensors, coalesce(safety_features_count, mf) AS safety_features_count
    FROM vdedup, vmed WHERE coalesce(year, my) BETWEEN 1990 AND 2027),
rated AS (
    SELECT f.*, coalesce(speed_over_limit_sum / CAST(n_trips AS DOUBLE), 0.0e0) AS speed_over_limit_rate,
           coalesce(excessive_speed_sum / CAST(n_trips AS DOUBLE), 0.0e0) AS excessive_speed_rate,
           coalesce(hard_accel_sum / CAST(n_trips AS DOUBLE), 0.0e0) AS hard_accel_rate,
           coalesce(hard_brake_sum / CAST(n_trips AS DOUBLE), 0.0e0) AS hard_brake_rate,
           coalesce((speed_over_limit_sum + excessive_speed_sum + hard_accel_sum + hard_brake_sum)
                    / CAST(n_trips AS DOUBLE), 0.0e0) AS events_per_trip
    FROM features f WHERE n_trips >= 5
), jv AS (
    SELECT r.user_id, a.vehicle_id, v.make, v.model, v.variant, v.year, 2026.0e0 - v.year AS vehicle_age,
           coalesce(v.airbags, 0.0e0) + coalesce(v.sensors, 0.0e0) + coalesce(v.safety_features_count, 0.0e0) AS total_safety_features
    FROM rated r LEFT JOIN assign a ON r.user_id = a.user_id LEFT JOIN vehicles v ON a.vehicle_id = v.vehicle_id
), cells AS (
    SELECT CAST(round_even(lat * 100.0e0, 0) AS BIGINT) AS lat_cell, CAST(round_even(lon * 100.0e0, 0) AS BIGINT) AS lon_cell,
           avg(crime_index) AS crime_index, avg(accident_index) AS accident_index,
           avg(repair_cost_index) AS repair_cost_index, avg(parts_availability_index) AS parts_availability_index
    FROM area_context WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
), area AS (
    SELECT p.user_id, CAST(count(c.lat_cell) AS BIGINT) AS matched_points, avg(c.crime_index) AS crime_index,
           avg(c.accident_index) AS accident_index, avg(c.repair_cost_index) AS repair_cost_index,
           avg(c.parts_availability_index) AS parts_availability_index
    FROM (SELECT user_id, CAST(round_even(lat * 100.0e0, 0) AS BIGINT) AS lat_cell,
                 CAST(round_even(lon * 100.0e0, 0) AS BIGINT) AS lon_cell FROM clean) p
    LEFT JOIN cells c ON p.lat_cell = c.lat_cell AND p.lon_cell = c.lon_cell GROUP BY p.user_id
), bdf AS (
    SELECT user_id, n_trips, speed_mean, speed_std, speed_max, accel_mean, accel_std,
    speed_over_limit_mean, speed_over_limit_sum, excessive_speed_mean, excessive_speed_sum,
    hard_accel_mean, hard_accel_sum, hard_brake_mean, hard_brake_sum,
    night_driving_mean, rush_hour_mean, bad_weather_mean, speed_over_limit_rate,
    excessive_speed_rate, hard_accel_rate, hard_brake_rate, events_per_trip,
    policy_id, num_drivers, primary_use, annual_mileage_declared, prior_claims_count,
    tickets_count, dui_flag, age, gender, height_cm, years_licensed,
    coverage_level, num_vehicles, good_student, vehicle_id, make, model, variant,
    year, vehicle_age, total_safety_features, matched_points, crime_index,
    accident_index, repair_cost_index, parts_availability_index, total_claims,
    total_severity, claim_rate, severity_per_trip, has_any_claim
    FROM rated
    LEFT JOIN (SELECT * EXCLUDE (first_name, last_name) FROM prof) USING (user_id)
    LEFT JOIN jv USING (user_id)
    LEFT JOIN area USING (user_id)
    LEFT JOIN (SELECT * EXCLUDE (n_trips) FROM claims) USING (user_id)
)
SELECT * FROM bdf
