WITH summed AS (
    SELECT log.table_name,
        first(c.snapshot_id ORDER BY committed_at DESC NULLS LAST, c.snapshot_id DESC)
            AS furthest_snapshot_id,
        count(*) FILTER (last_snapshot_id IS NULL) AS resets,
        count(last_snapshot_id) - count(c.snapshot_id) AS unknown_ids
    FROM (SELECT DISTINCT * FROM replication_state) AS log
    LEFT JOIN table_commits AS c
        ON c.table_name = log.table_name AND c.snapshot_id = log.last_snapshot_id
    GROUP BY log.table_name
)
SELECT table_name, last_snapshot_id, furthest_snapshot_id, resets, unknown_ids,
    furthest_snapshot_id IS NOT NULL AND furthest_snapshot_id IS DISTINCT FROM last_snapshot_id
        AS set_back
FROM summed JOIN {{current_checkpoints}} USING (table_name)
