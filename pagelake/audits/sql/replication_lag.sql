WITH pending AS (FROM {{placed_commits}} WHERE place > coalesce(start_place, 0)),
added AS (
    SELECT DISTINCT * FROM file_entries WHERE status = 1 AND data_file.partition.dt IS NOT NULL
)
SELECT table_name, count(DISTINCT snapshot_id) AS commits_behind, count(status) AS files_behind,
    coalesce(sum(data_file.file_size_in_bytes), 0)::BIGINT AS bytes_behind,
    min(committed_at) AS oldest_pending_at,
    coalesce(
        ((SELECT epoch_us(max(committed_at)) FROM table_commits) - epoch_us(min(committed_at)))
            // 1000000,
        0
    ) AS lag_seconds
FROM (SELECT DISTINCT table_name FROM table_commits)
LEFT JOIN pending USING (table_name)
LEFT JOIN added USING (snapshot_id)
GROUP BY table_name
