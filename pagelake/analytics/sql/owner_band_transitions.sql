WITH moves AS (
    SELECT appid, lag(owners) OVER (PARTITION BY appid ORDER BY day) AS from_band, owners AS to_band
    FROM {{dated_games}} WHERE regexp_full_match(owners, '[0-9,]+ \.\. [0-9,]+')
)
SELECT from_band, to_band, count(*) AS steps, count(DISTINCT appid) AS games,
    count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share
FROM moves WHERE from_band IS NOT NULL GROUP BY from_band, to_band
