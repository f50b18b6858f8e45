WITH runs AS (
    SELECT source, dt, run_id, pages::INT AS page, max(fetched_at) AS ended_at,
        coalesce(list(attempt) FILTER (api_responses.page = pages), []) AS tried
    FROM api_responses JOIN {{run_lengths}} USING (source, dt, run_id)
    WHERE NOT ended
    GROUP BY source, dt, run_id, pages
), untried AS (
    SELECT *, [n FOR n IN [1, 2, 3] IF NOT list_contains(tried, n)][1] AS attempt FROM runs
)
SELECT source, dt, run_id, page, attempt, ended_at + to_seconds([60, 2, 4][attempt]) AS not_before
FROM untried
WHERE attempt IS NOT NULL
