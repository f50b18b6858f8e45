WITH cells AS (
    SELECT dt, column_name, cell::VARCHAR AS cell, cell::BIGINT AS size
    FROM silver_games UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        appid, positive, negative, userscore, average_forever, average_2weeks, median_forever,
        median_2weeks, ccu
    ))
    UNION ALL
    SELECT dt, column_name, cell, length(cell)
    FROM silver_games UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        game_title, developer, publisher, score_rank, owners, price, initialprice, discount
    ))
)
SELECT dt, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(size) AS min_value, max(size) AS max_value
FROM cells GROUP BY ALL
