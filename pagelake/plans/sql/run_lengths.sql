-- How many pages and bytes each run landed, and whether an end marker follows them.
WITH lengths AS (
    SELECT source, dt, run_id,
        count(page) AS pages, coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes
    FROM (SELECT DISTINCT source, dt, run_id FROM api_responses)
    LEFT JOIN {{unbroken_answers}} USING (source, dt, run_id)
    GROUP BY ALL
)
SELECT *,
    EXISTS (
        FROM {{page_answers}} AS a
        WHERE a.source = l.source AND a.dt = l.dt AND a.run_id = l.run_id
            AND a.page = l.pages AND a.is_end
    ) AS ended
FROM lengths AS l
