"""The `pagelake` command-line interface for scheduled and manual runs."""
