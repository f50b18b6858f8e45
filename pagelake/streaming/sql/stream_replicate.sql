WITH named AS (
    SELECT data_file.partition.dt AS dt
    FROM file_entries JOIN table_commits USING (snapshot_id)
    WHERE table_name = 'silver_games' AND status = 1
)
SELECT * FROM silver_games SEMI JOIN named USING (dt)
UNION ALL
SELECT * FROM serving_games ANTI JOIN named USING (dt)
