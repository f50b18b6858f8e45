WITH games AS {{dated_games}},
days AS (FROM {{snapshot_days}} WHERE previous_dt IS NOT NULL),
after AS (FROM games JOIN days USING (dt)),
before AS (SELECT d.*, g.* EXCLUDE (dt) FROM games AS g JOIN days AS d ON g.dt = d.previous_dt)
SELECT dt, appid, previous_dt,
    CASE WHEN b.day IS NULL THEN 'added' WHEN a.day IS NULL THEN 'removed' ELSE 'edited' END
        AS change,
    CASE WHEN change = 'edited' THEN concat_ws(',',
        CASE WHEN a.game_title IS DISTINCT FROM b.game_title THEN 'game_title' END,
        CASE WHEN a.developer IS DISTINCT FROM b.developer THEN 'developer' END,
        CASE WHEN a.publisher IS DISTINCT FROM b.publisher THEN 'publisher' END,
        CASE WHEN a.owners IS DISTINCT FROM b.owners THEN 'owners' END,
        CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
        CASE WHEN a.initialprice IS DISTINCT FROM b.initialprice THEN 'initialprice' END,
        CASE WHEN a.discount IS DISTINCT FROM b.discount THEN 'discount' END
    ) END AS changed_columns
FROM after AS a FULL JOIN before AS b USING (dt, appid, previous_dt)
WHERE changed_columns IS DISTINCT FROM ''
