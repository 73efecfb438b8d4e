"""Machine learning models trained on price movements."""
