"""Data quality checks for the archive."""
