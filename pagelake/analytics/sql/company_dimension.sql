WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY dt, appid, company) AS roles FROM {{dated_credits}}
)
SELECT company, count(DISTINCT appid) AS games,
    count(DISTINCT appid) FILTER (role = 'developer') AS games_developed,
    count(DISTINCT appid) FILTER (role = 'publisher') AS games_published,
    count(DISTINCT appid) FILTER (roles = 2) AS games_self_published,
    min(dt) AS first_dt, max(dt) AS last_dt
FROM credits GROUP BY company
