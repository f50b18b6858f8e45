WITH entries AS (
    SELECT table_name, data_file.partition.dt AS dt, snapshot_id, committed_at, status,
        data_file.file_size_in_bytes AS bytes,
        row_number() OVER (
            PARTITION BY table_name, dt, data_file.file_path
            ORDER BY committed_at DESC, snapshot_id DESC, status DESC, bytes DESC NULLS LAST
        ) = 1 AND status = 1 AS is_live
    FROM file_entries JOIN table_commits USING (snapshot_id)
    WHERE status IN (1, 2)
        AND data_file.file_path IS NOT NULL AND data_file.partition.dt IS NOT NULL
)
SELECT table_name, dt, count(DISTINCT snapshot_id) FILTER (status = 1) AS writes,
    max(committed_at) FILTER (status = 1) AS last_written_at,
    count(*) FILTER (is_live) AS live_files,
    coalesce(sum(bytes) FILTER (is_live), 0)::BIGINT AS live_bytes,
    NOT bool_or(is_live) AS removed
FROM entries GROUP BY table_name, dt
