WITH days AS {{snapshot_days}},
listed AS (
    SELECT appid, dt, snapshot_no - row_number() OVER (PARTITION BY appid ORDER BY dt) AS spell
    FROM {{dated_games}} JOIN days USING (dt)
)
SELECT appid, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days,
    max(dt) = (SELECT max(dt) FROM days) AS ongoing
FROM listed GROUP BY appid, spell
