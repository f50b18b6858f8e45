WITH games AS (
    SELECT dt, owners, appid, CASE WHEN ccu >= 0 THEN ccu END AS ccu,
        CASE
            WHEN regexp_full_match(price, '0+') THEN 'free'
            WHEN regexp_full_match(price, '\d+') THEN 'paid'
            ELSE 'unknown'
        END AS pricing
    FROM silver_games
)
SELECT grouping(dt, owners, pricing)::INT AS level, dt, owners, pricing, count(*) AS row_count,
    count(DISTINCT appid) AS games, sum(ccu)::BIGINT AS ccu_sum, median(ccu::DOUBLE) AS ccu_median
FROM games GROUP BY CUBE (dt, owners, pricing) HAVING count(*) > 0
