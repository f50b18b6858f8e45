WITH both_sides AS (
    SELECT *, true AS is_stored FROM {{dated_games}}
    UNION ALL
    SELECT *, false FROM {{dated_games silver_games=silver_stage}}
)
SELECT * EXCLUDE (day, is_stored),
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY appid) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM both_sides
QUALIFY row_number() OVER (
    PARTITION BY appid ORDER BY dt DESC, ingestion_timestamp DESC, is_stored DESC
) = 1
