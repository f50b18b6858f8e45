SELECT source, dt, run_id,
    CASE
        WHEN ended THEN 'complete'
        WHEN count(DISTINCT attempt) FILTER (page = pages AND attempt IN (1, 2, 3)) = 3
            THEN 'failed'
        ELSE 'waiting'
    END AS status,
    pages AS pages_ready, bytes AS bytes_ready
FROM api_responses JOIN {{run_lengths}} USING (source, dt, run_id)
GROUP BY source, dt, run_id, ended, pages, bytes
