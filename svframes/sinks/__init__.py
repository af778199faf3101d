"""Output writers. None of them overwrites or deletes existing data."""
