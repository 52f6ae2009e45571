"""End-to-end batch jobs for ingesting, loading, appending and merging data."""
