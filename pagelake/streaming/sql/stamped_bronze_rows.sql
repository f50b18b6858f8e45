SELECT *, TIMESTAMPTZ '2026-03-20 06:00:00+00' AS ingestion_timestamp FROM {{streamed_bronze_rows}}
