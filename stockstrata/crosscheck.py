"""Reference SQL queries for cross-checking job results in DuckDB.

Each query is stored in a ``sql`` directory next to its job and is written for clarity, not scale.
Queries read the landing tables by name and can reference any other query as a table.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

# Macros that queries can apply to a column; @ is the placeholder for that column.
_SQL_MACROS = {
    "as_code": "trim(@, ' ')",
    "as_material": "lpad(trim(@, ' '), 18, '0')",
    "as_supplier": "lpad(trim(@, ' '), 10, '0')",
    "as_number": (
        r"try_cast(regexp_extract(@, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
        " AS DECIMAL(18,4))"
    ),
    "as_int": r"try_cast(regexp_extract(@, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)",
    "as_day": r"if(@ ~ '\d{8}' AND @ >= '0001', try_strptime(@, '%Y%m%d')::DATE, NULL)",
    "as_month": r"if(@ ~ '\d{6}' AND @ >= '0001', try_strptime(@ || '01', '%Y%m%d')::DATE, NULL)",
    "as_date_key": "strftime(@, '%Y%m%d')::INTEGER",
    "as_key_month": "make_date(@ // 10000, @ // 100 % 100, 1)",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")


def get_query(name: str) -> str:
    """Return the named query with its dependencies as CTEs, so it only needs the landing tables."""
    queries = _load_sql_files()
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
        deps[current] = [
            table for table in dict.fromkeys(table_refs) if table in queries
        ]
        pending += [table for table in deps[current] if table not in deps]
    ctes = (
        f"{cte} AS (\n{queries[cte]})" for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def expand_macros(sql: str) -> str:
    """Expand the cleaning and date conversion macros in a query."""
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), sql
    )


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: expand_macros(file.read_text("utf-8")) for file in files}
