"""Models trained on cohort data."""
