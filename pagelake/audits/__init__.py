"""Pipeline health reports: missing pages, replica drift and replication backlog."""
