SELECT appid, dt, ccu, count(*) OVER week AS history_days, avg(ccu) OVER week AS history_mean,
    max(ccu) OVER week AS history_peak, ccu / nullif(avg(ccu) OVER week, 0) AS ratio
FROM {{dated_games}}
WHERE ccu >= 0
WINDOW week AS (
    PARTITION BY appid ORDER BY day
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
