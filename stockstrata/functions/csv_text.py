"""Column expressions for parsing CSV text.

Headers vary between files from the same source, so field positions can differ per row.
``from_csv`` supports neither per-row positions nor counting the fields in a record.

A line break always ends a record. Fields may be double-quoted, with embedded quotes escaped by
doubling. An unterminated quoted field extends to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_HEADER_PATTERN = rf"\A{BYTE_ORDER_MARK}?(?:[^\S\n]*+\n)*+([^\n]*?)(?:\r?\n|\z)"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_NEXT_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN})?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def has_content(line: Column) -> Column:
    """Check whether a line contains any non-whitespace characters."""
    return line.rlike(r"\S")


def header_line(file_text: Column) -> Column:
    """Return the first non-blank line without the BOM, or an empty string if there is none."""
    return F.regexp_extract(file_text, _HEADER_PATTERN, 1)


def split_body_lines(file_text: Column) -> Column:
    """Return the lines after the header, including blank lines."""
    body = F.regexp_replace(file_text, _HEADER_PATTERN, "")
    return F.split(body, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving the quotes in each field."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_NEXT_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape embedded quotes."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def get_field_value(fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position; null if empty, missing or at position 0."""
    field = F.get(fields, position - 1)
    return F.when(~field.isin("", '""', '"'), unquote(field))


def clean_column_name(header_field: Column) -> Column:
    """Normalize a header field to lowercase letters, digits and underscores."""
    stripped = F.regexp_replace(header_field, r"(?U)\A\s+|\s+\z", "")
    return F.regexp_replace(F.translate(F.lower(stripped), " ", "_"), "[^a-z0-9_]", "")
