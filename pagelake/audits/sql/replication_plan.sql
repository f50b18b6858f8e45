WITH days AS (
    SELECT table_name, count(*) AS days FROM {{changed_partitions}} WHERE by_time GROUP BY ALL
)
SELECT table_name, snapshot_id AS latest_snapshot_id, last_snapshot_id AS start_snapshot_id,
    CASE
        WHEN snapshot_id IS NULL THEN 'error'
        WHEN snapshot_id = last_snapshot_id THEN 'up_to_date'
        WHEN table_name IN (SELECT table_name FROM {{placed_commits}} WHERE start_place IS NULL)
            THEN 'full'
        WHEN days.days > 0 THEN 'incremental'
        ELSE 'nothing'
    END AS action,
    coalesce(days.days, 0) AS changed_days
FROM {{latest_commits}}
FULL JOIN {{current_checkpoints}} USING (table_name)
LEFT JOIN days USING (table_name)
