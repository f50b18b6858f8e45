WITH source_keys AS (SELECT dt, appid FROM silver_games),
serving_keys AS (SELECT dt, appid FROM serving_games),
findings AS (
    SELECT dt, 'source' AS kind FROM source_keys
    UNION ALL SELECT dt, 'serving' FROM serving_keys
    UNION ALL SELECT dt, 'missing' FROM (FROM source_keys EXCEPT FROM serving_keys)
    UNION ALL SELECT dt, 'extra' FROM (FROM serving_keys EXCEPT FROM source_keys)
    UNION ALL SELECT dt, 'changed' FROM (
        SELECT dt, appid FROM (FROM serving_games EXCEPT FROM silver_games)
        INTERSECT FROM source_keys
    )
    UNION ALL SELECT dt, 'surplus' FROM (
        FROM serving_keys EXCEPT ALL SELECT DISTINCT * FROM serving_keys
    )
)
SELECT dt,
    count(*) FILTER (kind = 'source') AS source_rows,
    count(*) FILTER (kind = 'serving') AS serving_rows,
    count(*) FILTER (kind = 'missing') AS missing_keys,
    count(*) FILTER (kind = 'extra') AS extra_keys,
    count(*) FILTER (kind = 'changed') AS changed_keys,
    count(*) FILTER (kind = 'surplus') AS surplus_rows,
    bool_and(kind IN ('source', 'serving')) AS in_sync
FROM findings WHERE dt IS NOT NULL GROUP BY dt
