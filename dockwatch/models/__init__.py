"""Models trained on stored historical data."""
