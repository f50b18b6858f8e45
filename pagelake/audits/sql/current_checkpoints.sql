SELECT *, last_snapshot_id IS NULL AS first_run
FROM replication_state
QUALIFY row_number() OVER (
    PARTITION BY table_name ORDER BY last_replicated_at DESC, last_snapshot_id DESC NULLS LAST
) = 1
