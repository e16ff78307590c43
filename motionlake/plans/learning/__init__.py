"""Machine learning and similarity search on fleet motion data."""
