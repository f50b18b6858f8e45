SELECT dt, count(*) AS row_count, count(DISTINCT appid) AS games,
    coalesce(sum(ccu), 0)::BIGINT AS ccu_sum,
    {{silver_checkpoint}} AS checkpoint_after_stops,
    CASE
        WHEN EXISTS {{pending_days}}
            THEN (SELECT snapshot_id FROM {{latest_commits}} WHERE table_name = 'silver_games')
        ELSE {{silver_checkpoint}}
    END AS checkpoint_final
FROM {{replicate_incremental}}
GROUP BY dt
