-- Each game's row of its greatest day.
FROM {{dated_games}} QUALIFY dt = max(dt) OVER (PARTITION BY appid)
