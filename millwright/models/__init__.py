"""Models trained on sensor readings. Training runs on aggregates, and scoring is a plain projection."""
