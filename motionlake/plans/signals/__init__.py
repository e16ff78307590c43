"""Signal processing and motion events."""
