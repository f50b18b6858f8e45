WITH files AS (SELECT * FROM {{landing_name_check}} JOIN landing_files USING (object_name))
SELECT payload, TIMESTAMPTZ '2026-03-20 06:00:00+00' AS ingestion_timestamp,
    DATE '2026-03-20' AS ingestion_date, source, 'manual-1' AS run_id, dt, page,
    object_name AS source_file
FROM files
WHERE page IS NOT NULL AND dt NOT IN (SELECT dt FROM files WHERE verdict = 'no_page')
