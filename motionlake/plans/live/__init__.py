"""Window means computed from the message log as a stream."""
