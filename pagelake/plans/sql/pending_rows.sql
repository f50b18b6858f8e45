SELECT * FROM silver_games SEMI JOIN {{pending_days}} AS chosen USING (dt)
