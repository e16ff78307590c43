"""Queries that serve the dashboard."""
