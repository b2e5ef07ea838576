"""Tests for cleaning rules and CSV parsing expressions. The corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockstrata.functions import cleaning, csv_text
from stockstrata.operators.combine import literal_rows

CASES = {
    cleaning.code: {
        " a ": "a",
        "  ": "",
        "a\t": "a\t",
        "007": "007",
        "a\u00a0": "a\u00a0",
    },
    cleaning.material_number: {
        " 42 ": "42".zfill(18),
        " ": "0" * 18,
        "9" * 18 + "1": "9" * 18,
    },
    cleaning.supplier_number: {"7": "0000000007", "12345678901": "1234567890"},
    cleaning.number: {
        " 2.00005\t": Decimal("2.0001"),
        "-0.00005": Decimal("-0.0001"),
        "1.5E+2": 150,
        **dict.fromkeys(
            ["1e-99999", "1e-100000", "-7e-" + "9" * 400, "0e999999999"], 0
        ),
        "5" + "0" * 300 + "e-301": Decimal("0.5"),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "99999999999999.99995": None,
        **dict.fromkeys(
            ["12.5-", "2,417.5", "n/a", "", "NaN", "1d", "\u0663", "1e999999999"]
        ),
    },
    cleaning.whole_number: {
        " +03 ": 3,
        "-1": -1,
        "7.5": None,
        "7.": None,
        "3000000000": None,
    },
    cleaning.day: {
        "20240229": date(2024, 2, 29),
        "99991231": date(9999, 12, 31),
        **dict.fromkeys(
            ["20250229", "00000000", "2025-3-4", "2025011 ", "20250101\n", "2025011"]
        ),
    },
    cleaning.month: {
        "202412": date(2024, 12, 1),
        **dict.fromkeys(["202413", "202400", "000001", "2024-7", "20241 ", "20241201"]),
    },
}


def apply_rule(spark, rule, values) -> list:
    df = literal_rows(spark, [[value] for value in values], "value string")
    return [row[0] for row in df.select(rule(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_parses_or_returns_null_without_raising(spark, sql_settings, rule, ansi):
    sql_settings({"spark.sql.ansi.enabled": ansi})
    cases = {**CASES[rule], None: None}
    assert dict(zip(cases, apply_rule(spark, rule, cases))) == cases


def test_number_matches_python_decimal_on_short_strings(spark):
    def parse_decimal(text: str) -> Decimal | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = Decimal(text)
        return (
            value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(value) < 10**14
            else None
        )

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("05.-+e ", repeat=length)
    ]
    results = zip(texts, apply_rule(spark, cleaning.number, texts))
    assert [
        (text, value) for text, value in results if value != parse_decimal(text)
    ] == []


def unquoted_fields(line):
    return F.transform(csv_text.split_fields(line), csv_text.unquote)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\é\t'), min_size=1, max_size=5), min_size=25
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply_rule(spark, unquoted_fields, buffer.getvalue().splitlines()) == records


def test_long_field_with_unclosed_quote_extends_to_end_of_line(spark):
    long_field = "x," * 200_000
    assert apply_rule(spark, unquoted_fields, [f'1,"{long_field}']) == [
        ["1", long_field]
    ]


def test_header_is_first_non_blank_line(spark):
    texts = ["\ufeff \r\n\nA,B\r\n1,2", "A", "\n\n", ""]
    assert apply_rule(spark, csv_text.header_line, texts) == ["A,B", "A", "", ""]


def test_column_names_are_sanitized(spark):
    names = apply_rule(
        spark, csv_text.clean_column_name, ["\tSold To (#) ", "Größe", "#"]
    )
    assert names == ["sold_to_", "gre", ""]
