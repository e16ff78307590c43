"""Exact and approximate statistics of the readings."""
