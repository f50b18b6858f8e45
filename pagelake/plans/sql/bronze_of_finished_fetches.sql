FROM {{bronze_ingest landing_files=files_of_finished_fetches}}
