WITH log AS (
    SELECT *, false AS is_new FROM replication_state
    UNION ALL
    SELECT table_name, latest_snapshot_id, TIMESTAMPTZ '2026-03-20 06:00:00+00', true
    FROM {{replication_plan}} WHERE action IN ('full', 'incremental')
)
SELECT table_name, last_snapshot_id, last_replicated_at,
    count(*) OVER (PARTITION BY table_name) AS log_rows,
    bool_or(is_new) OVER (PARTITION BY table_name) AS advanced
FROM log
QUALIFY row_number() OVER (
    PARTITION BY table_name ORDER BY last_replicated_at DESC, last_snapshot_id DESC NULLS LAST
) = 1
