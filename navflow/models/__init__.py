"""Models trained on reader navigation data."""
