"""Load paginated JSON snapshots into day-partitioned tables and keep serving replicas in sync."""

__version__ = "0.1.0"
