SELECT source, dt, run_id,
    CASE WHEN ended THEN 'complete' WHEN bool_or(page = pages) THEN 'failed' ELSE 'cut_off' END
        AS outcome,
    pages AS pages_landed,
    count(*) AS attempts,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (page > pages) AS ignored,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at
FROM (SELECT DISTINCT * FROM api_responses)
JOIN {{run_lengths}} USING (source, dt, run_id)
GROUP BY source, dt, run_id, pages, ended
