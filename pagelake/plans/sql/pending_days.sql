FROM {{days_after_start replication_start=silver_checkpoint}}
