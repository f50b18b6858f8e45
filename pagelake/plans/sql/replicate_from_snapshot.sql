WITH chosen AS {{days_after_start replication_start=replay_start}}
SELECT * FROM silver_games SEMI JOIN chosen USING (dt)
UNION ALL
SELECT * FROM serving_games ANTI JOIN chosen USING (dt)
