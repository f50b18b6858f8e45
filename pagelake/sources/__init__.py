"""Data sources and sinks: directories, tables, logs and databases."""
