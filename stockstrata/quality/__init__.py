"""Data quality checks on the raw sources and the gold layer."""
