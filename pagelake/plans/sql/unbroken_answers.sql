-- The answers with data from page 0 up to each run's first gap or end marker.
SELECT * FROM {{page_answers}}
WHERE NOT is_end AND page >= 0
QUALIFY row_number() OVER (PARTITION BY source, dt, run_id ORDER BY page) - 1 = page
