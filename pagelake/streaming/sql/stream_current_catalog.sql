SELECT appid, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days_seen,
    last(game_title ORDER BY dt) AS game_title, last(publisher ORDER BY dt) AS publisher,
    last(price ORDER BY dt) AS price, last(g.ccu ORDER BY dt) AS ccu,
    max(g.ccu) FILTER (g.ccu >= 0) AS peak_ccu,
    first(dt ORDER BY g.ccu DESC, dt) FILTER (g.ccu >= 0) AS peak_dt
FROM {{dated_games}} AS g GROUP BY appid
