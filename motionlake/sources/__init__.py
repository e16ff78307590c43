"""Data sources and sinks: Parquet tables, JSON files, topics and databases."""
