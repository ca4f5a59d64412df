"""Data quality checks for the source exports and the gold layer."""
