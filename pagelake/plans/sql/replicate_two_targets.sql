SELECT 'main' AS target, dt, count(*) AS row_count,
    CASE WHEN dt IN {{pending_days}} THEN count(*) ELSE 0 END AS rows_written,
    coalesce(sum(ccu), 0)::BIGINT AS ccu_sum
FROM {{replicate_incremental}}
GROUP BY dt
UNION ALL
SELECT 'mirror', dt, count(*), count(*), coalesce(sum(ccu), 0)::BIGINT
FROM silver_games
WHERE dt IS NOT NULL AND EXISTS (FROM table_commits WHERE table_name = 'silver_games')
GROUP BY dt
