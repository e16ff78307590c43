"""Individual pipeline stages, from raw uploads to window means."""
