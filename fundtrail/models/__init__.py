"""Models trained on holdings and raw tables."""
