WITH ranks AS (
    SELECT dt, appid, ccu, rank() OVER (PARTITION BY dt ORDER BY ccu DESC) AS player_rank,
        dense_rank() OVER (ORDER BY dt) AS snapshot_no
    FROM {{dated_games}} WHERE ccu >= 0
)
SELECT r.dt, r.appid, r.ccu, r.player_rank, p.player_rank AS previous_rank,
    p.player_rank - r.player_rank AS places_gained
FROM ranks AS r LEFT JOIN ranks AS p ON p.appid = r.appid AND p.snapshot_no = r.snapshot_no - 1
