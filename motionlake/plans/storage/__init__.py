"""Building and maintaining stored metrics."""
