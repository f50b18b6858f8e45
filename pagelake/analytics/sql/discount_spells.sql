WITH games AS (
    SELECT appid, dt, day, CASE WHEN ccu >= 0 THEN ccu END AS players,
        try_cast(regexp_extract(discount, '^\d{1,3}$') AS INT) AS percent_off,
        coalesce(percent_off BETWEEN 1 AND 100, false) AS discounted
    FROM {{dated_games}}
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY day)
        - row_number() OVER (PARTITION BY appid, discounted ORDER BY day) AS run
    FROM games
), spells AS (
    SELECT appid, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days,
        max(percent_off) AS max_discount, avg(players) AS mean_ccu
    FROM runs WHERE discounted GROUP BY appid, run
)
SELECT *, (
    SELECT avg(players) FROM games AS g
    WHERE g.appid = s.appid AND NOT g.discounted AND s.first_dt::DATE - g.day BETWEEN 1 AND 7
) AS mean_ccu_before
FROM spells AS s
