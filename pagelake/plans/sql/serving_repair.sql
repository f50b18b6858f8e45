WITH wanted AS (SELECT dt, count(*) AS n FROM silver_games WHERE dt IS NOT NULL GROUP BY dt),
found AS (SELECT dt, count(*) AS n FROM serving_games GROUP BY dt),
differing AS (
    SELECT dt FROM (FROM silver_games EXCEPT ALL FROM serving_games)
    UNION
    SELECT dt FROM (FROM serving_games EXCEPT ALL FROM silver_games)
)
SELECT dt,
    CASE
        WHEN found.n IS NULL THEN 'added'
        WHEN wanted.n IS NULL THEN 'dropped'
        WHEN dt IN (FROM differing) THEN 'reloaded'
        ELSE 'kept'
    END AS action,
    coalesce(found.n, 0) AS rows_before, coalesce(wanted.n, 0) AS rows_after
FROM wanted FULL JOIN found USING (dt)
