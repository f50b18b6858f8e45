WITH genres AS (
    SELECT dt, appid, texts[list_position(fields, 'genre')] AS genre
    FROM {{typed_records}} JOIN {{page_entries}} USING (dt, source_file, ingestion_timestamp, page, position)
    QUALIFY row_number() OVER (
        PARTITION BY dt, appid
        ORDER BY ingestion_timestamp DESC, page DESC, source_file DESC, position DESC
    ) = 1
)
SELECT s.*, genre
FROM {{silver_backfill}} AS s
LEFT JOIN genres AS g ON s.dt = g.dt AND s.appid IS NOT DISTINCT FROM g.appid
WHERE s.dt IS NOT NULL
