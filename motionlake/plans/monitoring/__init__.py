"""Device and sensor monitoring on a stream of readings."""
