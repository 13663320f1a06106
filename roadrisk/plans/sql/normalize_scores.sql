-- Normalised score feed.
WITH norm AS (
    SELECT nullif(trim(driver_id, ' ' || chr(9)), '') AS driver_id,
           coalesce(risk_probability, risk_score / 100.0e0, 0.0e0) AS risk_probability,
           risk_score AS given_score, risk_category AS given_category, model, scored_at
    FROM score_feed
), normalized AS (
    SELECT driver_id, risk_probability,
           coalesce(given_score, round_even(100.0e0 * least(greatest(risk_probability, 0.0e0), 1.0e0) * 100.0e0, 0) / 100.0e0) AS risk_score,
           coalesce(CASE lower(regexp_replace(given_category, '^\s+|\s+$', '', 'g'))
                        WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
                        WHEN 'very high' THEN 'Very High' END,
                    CASE WHEN risk_probability > -1 AND risk_probability <= 0.2e0 THEN 'Low'
            WHEN risk_probability > 0.2e0 AND risk_probability <= 0.5e0 THEN 'Medium'
            WHEN risk_probability > 0.5e0 AND risk_probability <= 0.8e0 THEN 'High'
            WHEN risk_probability > 0.8e0 AND risk_probability <= 1.1e0 THEN 'Very High' END) AS risk_category,
           model, scored_at
    FROM norm
), current_scores AS (
    SELECT driver_id, risk_probability, risk_score, risk_category, model, scored_at
    FROM (SELECT *, row_number() OVER (PARTITION BY driver_id
                                       ORDER BY scored_at DESC NULLS LAST, risk_probability DESC NULLS LAST,
                                                model ASC NULLS LAST, risk_score DESC NULLS LAST,
                                                risk_category ASC NULLS LAST) AS rn
          FROM normalized WHERE driver_id IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM normalized
