"""Health metrics for the platform's own services."""
