SELECT max(last_snapshot_id) AS snapshot_id
FROM {{current_checkpoints}} WHERE table_name = 'silver_games'
