WITH days AS (
    SELECT dt, count(*) AS row_count,
        regexp_full_match(dt, '\d{4}-\d\d-\d\d') AND try_cast(dt AS DATE) >= DATE '0001-01-01'
            AS is_date
    FROM silver_games WHERE dt IS NOT NULL GROUP BY dt
)
SELECT CASE WHEN dt = (SELECT max(dt) FROM days WHERE is_date) THEN 2 ELSE 1 END AS run_no,
    dt, row_count AS rows_written, row_count AS target_rows
FROM days
