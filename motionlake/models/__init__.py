"""Model training and inference on sensor readings."""
