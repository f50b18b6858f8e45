-- Every entry of the usable pages. Its fields are listed last first, so a search finds the last.
WITH entries AS (
    SELECT dt, run_id, ingestion_timestamp, page, source_file,
        unnest(range(len(json_keys(payload))))::INT AS position,
        unnest(json_keys(payload)) AS entry_key,
        unnest(json_extract(payload, '$.*')) AS entry
    FROM {{page_faults}}
    WHERE reason IS NULL
)
SELECT * EXCLUDE (entry),
    list_reverse(json_keys(entry)) AS fields,
    list_reverse(json_extract(entry, '$.*'))::VARCHAR[] AS literals,
    list_reverse(json_extract_string(entry, '$.*')) AS texts
FROM entries
