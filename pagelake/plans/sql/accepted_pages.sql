SELECT source, dt, run_id, page, attempt, fetched_at, strlen(payload)::INT AS payload_bytes
FROM {{unbroken_answers}}
