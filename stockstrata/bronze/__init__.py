"""Bronze layer: delivered CSV files loaded as string columns, plus delivery audits."""
