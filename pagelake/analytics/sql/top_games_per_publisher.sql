SELECT dt, company,
    row_number() OVER (PARTITION BY dt, company ORDER BY ccu DESC, appid)::INT AS place,
    appid, game_title, ccu
FROM {{dated_games}} JOIN {{dated_credits}} USING (dt, appid)
WHERE role = 'publisher' AND ccu >= 0
QUALIFY place <= 3
