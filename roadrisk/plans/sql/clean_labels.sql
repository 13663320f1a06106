-- Cleaned trip claim labels.
WITH labels AS (
    SELECT trim(trip_id, ' ' || chr(9)) AS trip_id, trim(user_id, ' ' || chr(9)) AS user_id,
           CAST(coalesce(claim, 0) AS INTEGER) AS claim, coalesce(severity, 0.0e0) AS severity
    FROM (SELECT DISTINCT trip_id, user_id, claim, severity FROM trip_labels)
)
SELECT * FROM labels
