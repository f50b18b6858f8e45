WITH moves AS (
    SELECT appid, day,
        positive - lag(positive) OVER game AS up, negative - lag(negative) OVER game AS down
    FROM {{dated_games}}
    WHERE positive >= 0 AND negative >= 0
    WINDOW game AS (PARTITION BY appid ORDER BY day)
)
SELECT appid, date_trunc('week', day)::DATE AS week_start, count(*) AS steps,
    sum(up)::BIGINT AS positive_gain, sum(down)::BIGINT AS negative_gain,
    count(*) FILTER (up < 0 OR down < 0) AS falls
FROM moves WHERE up IS NOT NULL GROUP BY ALL
