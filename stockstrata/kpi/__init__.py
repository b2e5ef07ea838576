"""Measures and report pages for the demand, purchasing, stock and quality dashboards."""
