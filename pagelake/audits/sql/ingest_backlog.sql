WITH landed AS (
    SELECT source, dt, object_name AS source_file, payload AS landed
    FROM {{landing_name_check}} JOIN landing_files USING (object_name)
    WHERE page IS NOT NULL
), ingested AS (
    SELECT source, dt, source_file, arg_max(payload, ingestion_timestamp) AS ingested
    FROM bronze_pages
    GROUP BY ALL
)
SELECT source, dt,
    count(*) FILTER (i.ingested IS NULL) AS new_files,
    count(*) FILTER (l.landed <> i.ingested) AS changed_files,
    count(*) FILTER (l.landed = i.ingested) AS unchanged_files,
    count(*) FILTER (l.landed IS NULL) AS vanished_files
FROM landed AS l FULL JOIN ingested AS i USING (source, dt, source_file)
GROUP BY source, dt
