"""Data sources and sinks: tables, topics, logs and raw input files."""
