WITH ingested AS {{bronze_ingest}}
SELECT * FROM ingested
UNION ALL
SELECT * FROM bronze_pages ANTI JOIN ingested USING (dt)
