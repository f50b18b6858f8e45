WITH loaded AS (
    SELECT * FROM silver_games
    WHERE dt IS NOT NULL AND EXISTS (FROM table_commits WHERE table_name = 'silver_games')
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM serving_games ANTI JOIN loaded USING (dt)
