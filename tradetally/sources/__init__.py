"""Data sources: stored tables, landing files, saved responses and the rate service."""
