WITH staged AS (SELECT * EXCLUDE (run_id, ingestion_timestamp) FROM {{silver_stage}}),
stored AS (SELECT * EXCLUDE (run_id, ingestion_timestamp) FROM silver_games),
findings AS (
    SELECT dt, 'stored' AS kind FROM stored
    UNION ALL SELECT dt, 'staged' FROM staged
    UNION ALL SELECT dt, 'different' FROM (FROM staged EXCEPT FROM stored)
    UNION ALL SELECT dt, 'shared' FROM (
        SELECT dt, appid FROM staged INTERSECT SELECT dt, appid FROM stored
    )
)
SELECT dt,
    count(*) FILTER (kind = 'stored') AS stored_rows,
    count(*) FILTER (kind = 'staged') AS staged_rows,
    staged_rows - count(*) FILTER (kind = 'shared') AS added_rows,
    stored_rows - count(*) FILTER (kind = 'shared') AS removed_rows,
    count(*) FILTER (kind = 'different') - added_rows AS changed_rows
FROM findings
GROUP BY dt
HAVING staged_rows > 0
