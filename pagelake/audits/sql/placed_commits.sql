-- Each commit with its place in its table's history, and the place of the table's checkpoint.
WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS place
    FROM table_commits LEFT JOIN {{current_checkpoints}} USING (table_name)
)
SELECT *,
    max(place) FILTER (snapshot_id = last_snapshot_id) OVER (PARTITION BY table_name) AS start_place
FROM placed
