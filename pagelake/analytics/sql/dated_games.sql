SELECT *, try_cast(dt AS DATE) AS day
FROM silver_games
WHERE appid IS NOT NULL AND regexp_full_match(dt, '\d{4}-\d\d-\d\d') AND day >= DATE '0001-01-01'
