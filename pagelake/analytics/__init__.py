"""Tables and reports built on the staged catalogue."""
