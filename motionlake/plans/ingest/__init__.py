"""Ingestion queries for uploads, exported files and the message log."""
