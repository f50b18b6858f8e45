WITH requests AS (SELECT DISTINCT * FROM fetch_requests),
waits AS (
    SELECT *,
        epoch_us(sent_at) - epoch_us(max(fetched_at) OVER (
            PARTITION BY source, dt, run_id
            ORDER BY page::BIGINT RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
        )) AS since_page,
        epoch_us(sent_at) - epoch_us(max(fetched_at) OVER (
            PARTITION BY source, dt, run_id, page
            ORDER BY attempt::BIGINT RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
        )) AS since_attempt
    FROM requests
)
SELECT source, dt, run_id,
    count(*) AS requests,
    count(*) FILTER (attempt = 1 AND since_page < 60e6) AS early_pages,
    count(*) FILTER (attempt = 2 AND since_attempt < 2e6 OR attempt = 3 AND since_attempt < 4e6)
        AS early_retries,
    count(*) FILTER (attempt > 3) AS extra_attempts,
    count(*) FILTER (http_status = 429) AS throttled
FROM waits
GROUP BY source, dt, run_id
