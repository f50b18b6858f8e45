SELECT * EXCLUDE (run_id, page) FROM {{typed_records}}
