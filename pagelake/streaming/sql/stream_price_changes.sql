WITH prices AS (
    SELECT appid, dt, try_cast(price AS BIGINT) AS price
    FROM {{dated_games}} AS g WHERE regexp_full_match(g.price, '\d{1,18}')
)
SELECT appid, dt, lag(dt) OVER game AS previous_dt, lag(price) OVER game AS old_price,
    price AS new_price,
    price < min(price) OVER (game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS new_low
FROM prices
WINDOW game AS (PARTITION BY appid ORDER BY dt)
QUALIFY old_price <> new_price
