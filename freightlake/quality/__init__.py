"""Data quality checks for errors in the source feed and records dropped by each layer."""
