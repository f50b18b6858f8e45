-- The result of stream_bronze_ingest without the columns that come from the clock.
SELECT payload, source, 'stream-1' AS run_id, dt, page, object_name AS source_file
FROM {{landing_name_check}} JOIN landing_files USING (object_name)
WHERE page IS NOT NULL
