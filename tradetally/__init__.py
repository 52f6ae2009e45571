"""Exchange-rate ingestion, event loading and USD volume analytics for marketplaces, built on Spark."""

__version__ = "0.1.0"
