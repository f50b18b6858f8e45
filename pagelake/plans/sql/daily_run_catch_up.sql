WITH staged AS {{silver_stage bronze_pages=bronze_rerun_overwrite}},
-- The new commits give a source that had none a history, and with it a full load.
chosen AS (
    FROM {{pending_days}}
    UNION
    SELECT dt FROM silver_games
    WHERE NOT EXISTS (FROM table_commits WHERE table_name = 'silver_games')
)
SELECT * FROM staged
UNION ALL
SELECT * FROM silver_games SEMI JOIN chosen USING (dt) ANTI JOIN staged USING (dt)
UNION ALL
SELECT * FROM serving_games ANTI JOIN chosen USING (dt) ANTI JOIN staged USING (dt)
