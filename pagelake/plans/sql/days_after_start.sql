-- The days to reload when starting after the commit in the one-row table replication_start.
WITH commits AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY committed_at, snapshot_id) AS place
    FROM table_commits WHERE table_name = 'silver_games'
), known_start AS (SELECT place FROM commits SEMI JOIN replication_start USING (snapshot_id))
SELECT data_file.partition.dt AS dt
FROM file_entries JOIN commits USING (snapshot_id)
WHERE status = 1 AND data_file.partition.dt IS NOT NULL AND place > (FROM known_start)
UNION
SELECT dt FROM silver_games
WHERE dt IS NOT NULL AND EXISTS (FROM commits) AND NOT EXISTS (FROM known_start)
