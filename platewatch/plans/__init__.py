"""Query plans: pure DataFrame -> DataFrame functions over inspection data."""
