-- Each page's first successful attempt, and whether it ends the run.
WITH checked AS (
    SELECT DISTINCT *,
        coalesce(payload, '') = '' AS is_blank,
        -- json_valid alone lets closing commas, NaN and Infinity pass.
        json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|(?i)nan|inf'
        ) AS is_json
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 3 AND http_status < 400
)
SELECT source, dt, run_id, page, attempt, fetched_at, payload,
    json(CASE WHEN is_json THEN payload ELSE 'null' END)::VARCHAR
        IN ('{}', '[]', 'null', 'false', '""', '0', '0.0', '-0.0') AS is_end
FROM checked
WHERE is_blank OR is_json
QUALIFY row_number() OVER (PARTITION BY source, dt, run_id, page ORDER BY attempt) = 1
