SELECT to_timestamp(floor(epoch_us(fetched_at) / 600000000) * 600) AS window_start,
    count(*) AS attempts,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400 AND http_status <> 429) AS errors,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
