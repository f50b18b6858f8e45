SELECT DISTINCT c.snapshot_id, s.last_replicated_at, c.table_name, c.committed_at,
    (epoch_us(s.last_replicated_at) - epoch_us(c.committed_at)) // 1000000 AS delay_seconds
FROM table_commits AS c
JOIN replication_state AS s ON s.table_name = c.table_name AND s.last_snapshot_id = c.snapshot_id
WHERE epoch_us(s.last_replicated_at) - epoch_us(c.committed_at) BETWEEN 0 AND 3600000000
