WITH RECURSIVE walk AS (
    SELECT snapshot_id, table_name, parent_id, [snapshot_id] AS visited FROM {{latest_commits}}
    UNION ALL
    SELECT c.snapshot_id, c.table_name, c.parent_id, list_append(w.visited, c.snapshot_id)
    FROM walk AS w
    JOIN table_commits AS c ON c.snapshot_id = w.parent_id AND c.table_name = w.table_name
    WHERE NOT list_contains(w.visited, c.snapshot_id)
)
SELECT snapshot_id, table_name, len(visited) - 1 AS depth,
    snapshot_id IS NOT DISTINCT FROM last_snapshot_id AS is_checkpoint
FROM table_commits
LEFT JOIN walk USING (snapshot_id, table_name)
LEFT JOIN {{current_checkpoints}} USING (table_name)
