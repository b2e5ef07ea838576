"""Column expressions for data cleaning, dates, measures and CSV parsing."""
