SELECT DISTINCT source_file, ingestion_timestamp, dt, page, reason, strlen(payload) AS payload_bytes
FROM {{page_faults}} WHERE reason IS NOT NULL
