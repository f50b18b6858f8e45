SELECT dt,
    (SELECT count(*) FROM bronze_pages AS t WHERE t.dt = days.dt) AS bronze_rows,
    (SELECT count(*) FROM silver_games AS t WHERE t.dt = days.dt) AS silver_rows,
    (SELECT count(*) FROM serving_games AS t WHERE t.dt = days.dt) AS serving_rows
FROM (
    SELECT dt FROM bronze_pages UNION SELECT dt FROM silver_games UNION SELECT dt FROM serving_games
) AS days
WHERE dt IS NOT NULL
