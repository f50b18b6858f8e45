FROM {{ingest_backlog landing_files=rescanned_files}}
