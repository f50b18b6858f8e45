WITH staged AS {{silver_stage}}
SELECT * FROM staged
UNION ALL
SELECT * FROM silver_games ANTI JOIN staged USING (dt)
