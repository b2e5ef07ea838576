"""Cleaning rules that convert raw extract strings to keys, numbers and dates.

Rules never raise, regardless of ANSI mode: unparseable values become null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]

# Widths of the ERP system's material and supplier numbers, and its type for quantities and prices.
MATERIAL_WIDTH = 18
SUPPLIER_WIDTH = 10
QUANTITY_TYPE = "decimal(18,4)"

_MANTISSA_PATTERN = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT_PATTERN = _MANTISSA_PATTERN + r"[eE]([+-]?[0-9]++)\s*\z"
_QUANTITY_DIGITS = 18
# Spark's cast treats zero with a large exponent as an overflow.
_ZERO_PATTERN = r"\A\s*[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]+\s*\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])\z"


def text(value: Column) -> Column:
    """Return the value unchanged."""
    return value


def code(value: Column) -> Column:
    """Trim leading and trailing spaces, preserving case, tabs and leading zeros."""
    return F.trim(value)


def material_number(value: Column) -> Column:
    """Zero-pad or truncate a code to the material number width."""
    return F.lpad(code(value), MATERIAL_WIDTH, "0")


def supplier_number(value: Column) -> Column:
    """Zero-pad or truncate a code to the supplier number width."""
    return F.lpad(code(value), SUPPLIER_WIDTH, "0")


def number(value: Column) -> Column:
    """Parse a quantity or price, rounding half away from zero to four decimal places."""
    # Fast path: most values contain only digits and a decimal point, so they can skip the regex.
    is_plain = F.ltrim(value, F.lit("0123456789.")) == ""
    # Exponents beyond this limit always overflow or underflow, and rescaling could stall a task.
    max_exponent = F.length(value) + _QUANTITY_DIGITS
    exponent = F.regexp_extract(value, _EXPONENT_PATTERN, 1).try_cast("double")
    return (
        F.when(
            is_plain | value.rlike(_MANTISSA_PATTERN + r"\s*\z"),
            value.try_cast(QUANTITY_TYPE),
        )
        .when(value.rlike(_ZERO_PATTERN) | (exponent < -max_exponent), 0)
        .when(exponent <= max_exponent, value.try_cast(QUANTITY_TYPE))
    )


def whole_number(value: Column) -> Column:
    """Parse an integer with an optional sign."""
    return value.try_cast("int")


def day(value: Column) -> Column:
    """Parse a yyyyMMdd date. Casting an ISO string is twice as fast as parsing with a format."""
    iso = F.concat_ws("-", value.substr(1, 4), value.substr(5, 2), value.substr(7, 2))
    return F.when(value.rlike(_DATE_PATTERN), iso.try_cast("date"))


def month(value: Column) -> Column:
    """Parse a yyyyMM period as the first day of the month."""
    year = whole_number(value.substr(1, 4))
    month_number = whole_number(value.substr(5, 2))
    return F.when(
        value.rlike(_MONTH_PATTERN), F.make_date(year, month_number, F.lit(1))
    )


def with_pushdown_barrier(columns: Sequence[Column]) -> Column:
    """Wrap named columns in a generator so that ``select`` evaluates each only once per row.

    Predicate pushdown inlines a projected expression at every reference to its column, so a filter
    on a date key would parse the date a dozen times. Spark does not push filters on a generator's
    output below the generator.
    """
    return F.inline(F.array(F.struct(*columns)))


# Rules that return null for invalid input.
PARSING_RULES = (number, whole_number, day, month)

# Rules that produce dates and fiscal periods, which most reports filter on.
PERIOD_RULES = (whole_number, day, month)

# Rules whose output values share a prefix of leading zeros.
PADDING_RULES = (material_number, supplier_number)
