"""Parquet tables on shared storage, published to the session catalog."""
