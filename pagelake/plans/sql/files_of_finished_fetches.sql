WITH last_runs AS (
    SELECT * FROM {{fetch_run_outcomes}}
    QUALIFY row_number() OVER (PARTITION BY source, dt ORDER BY ended_at DESC, run_id DESC) = 1
)
SELECT object_name, payload FROM {{landed_files}} JOIN last_runs USING (source, dt)
WHERE outcome = 'complete'
