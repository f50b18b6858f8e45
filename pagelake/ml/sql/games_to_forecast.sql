-- The result of player_forecast without its predictions.
SELECT appid, ccu AS actual_ccu, lag(ccu) OVER (PARTITION BY appid ORDER BY dt) AS last_ccu
FROM {{dated_games}}
WHERE ccu >= 0
QUALIFY last_ccu IS NOT NULL AND dt = max(dt) OVER ()
