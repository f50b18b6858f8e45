SELECT dt, row_number() OVER (ORDER BY dt) AS snapshot_no, lag(dt) OVER (ORDER BY dt) AS previous_dt
FROM (SELECT DISTINCT dt FROM {{dated_games}})
