"""Batch jobs for the daily load: fetch, land, ingest, stage and replicate."""
