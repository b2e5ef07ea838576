"""Business constants shared across layers."""

from datetime import date

# Default as-of date for jobs that are not given a run date.
REPORTING_DATE = date(2025, 12, 31)

# Currency of inventory prices, and the target currency of exchange rates.
COMPANY_CURRENCY = "EUR"

# Range of the date dimension. Reports by period exclude dates outside it.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2035, 12, 31)

# The unknown member of every dimension, used for rows with no matching dimension record.
UNKNOWN_KEY = -1
UNKNOWN_CODE = "UNKNOWN"
NO_BATCH = "NO_BATCH"

# Ingestion timestamp column of raw rows.
LOADED_AT = "ingestion_ts"

# Partition column of incrementally merged silver tables.
MONTH_KEY = "month_key"
