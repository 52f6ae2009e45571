"""Data sinks: catalog tables, restartable Parquet tables, rate files and scratch space."""
