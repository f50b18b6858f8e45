WITH credits AS {{dated_credits}},
developers AS (
    SELECT dt, appid, company AS developer,
        count(DISTINCT appid) OVER (PARTITION BY company) AS portfolio
    FROM credits WHERE role = 'developer'
)
SELECT developer, company AS publisher, count(DISTINCT appid) AS games, min(dt) AS first_dt,
    max(dt) AS last_dt, games / portfolio AS developer_share
FROM developers JOIN credits USING (dt, appid)
WHERE role = 'publisher' AND company <> developer
GROUP BY developer, company, portfolio
