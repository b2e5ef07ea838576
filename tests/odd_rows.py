"""Generate a small landing area with many duplicates, ties, nulls and unparseable values.

All data is synthetic, including the corrupted values and malformed CSV files.
"""

from __future__ import annotations

from random import Random

from stockstrata.functions import cleaning
from stockstrata.sources import definitions
from stockstrata.sources.definitions import Source
from tests.landing import LandingBuilder, parse_utc

_LONG_NUMBER = "123456789012345678"
_UNPARSEABLE_NUMBERS = ("12.5-", "2,417.5", "n/a", " ", "1e14", "\u0663")
_PLANTS = (["P1", "P2"], [" P1 ", "p1", "P1\t", " ", "UNKNOWN", "P9"])

# (typical values, edge cases), looked up by column name with the cleaning rule as a fallback.
_SAMPLE_VALUES = {
    cleaning.material_number: (
        ["1", "2", "3"],
        [
            " 1 ",
            "000000000000000002",
            "  ",
            "1\u00a0",
            "x7",
            "9",
            _LONG_NUMBER + "9",
            _LONG_NUMBER + "0",
            _LONG_NUMBER,
        ],
    ),
    cleaning.supplier_number: (["7", "8"], [" 0000000007", " ", "12345678901"]),
    cleaning.number: (
        ["0", "1", "3", "12.5", "40", "250.125"],
        ["-7", " 2.00005\t", "-0.00005", "1E2", "+.5", *_UNPARSEABLE_NUMBERS],
    ),
    cleaning.whole_number: (
        ["1", "2", "11"],
        ["02", " +3 ", "0", "13", "7.5", "3000000000"],
    ),
    cleaning.day: (
        ["20250105", "20250214", "20250901", "20251231", "20260115"],
        [
            "20240229",
            "20250230",
            "00000000",
            "2025-01-05",
            " 20250105",
            "20040101",
            "99991231",
        ],
    ),
    cleaning.month: (
        ["202407", "202410", "202412", "202501", "202504", "202601", "202603"],
        ["200401", "205212", "202513", "2025-1", "20251", " 202501"],
    ),
    cleaning.code: (["A", "B"], [" A", "a", "  ", "UNKNOWN", "NO_BATCH"]),
    cleaning.text: (["T1", "T2"], ["T1 ", 'a "b", c', "商事", "\U0001f600", "\uffe5"]),
    "werks": _PLANTS,
    "werk": _PLANTS,
    "bwkey": _PLANTS,
    "lfgja": (["2024", "2025"], ["2004", "2026", "999", "FY25"]),
    "ebeln": (
        ["4500000001", "4500000002", "4500010003"],
        [" 4500000001", "04500000001", " "],
    ),
    "ebelp": (["10", "20", "30", "40", "50", "60"], ["10 ", "010"]),
    "belnr": ([str(number) for number in range(20)], ["1 "]),
    "prueflos": ([f"L{number}" for number in range(40)], ["L1 ", "l1", " "]),
    "bwart": (["101"], ["102", "122", "101 "]),
    "shkzg": (["S", "S", "H"], ["h", "H "]),
    "art": (["01", "04"], ["1", "01 "]),
    "kurst": (["M"], [" M", "m", "B"]),
    "xchar": (["X"], ["x", "X ", " "]),
    "vcode": (["A", "A1", "R1"], ["r", "X", " R"]),
}
_LOAD_TIMES = (
    "2024-03-31T23:59:59.999999",
    "2024-04-01T00:00",
    "2024-04-01T23:00",
    "2025-01-01T00:00",
    "2025-10-01T00:00",
)
_SHARED_TABLES = {
    "stock_levels": ["MARD", "MCHB", "MARDH", "MCHBH", "mard"],
    "valuation": ["MBEW", "MBEWH", "MBEWH", "OTHER"],
}
_ROW_COUNTS = {"mara": 25, "marc": 25, "ekko": 12, "stock_levels": 200, "ekbe": 40}
_MAPPING_SHEET_HEADER = "source_table,source_column,business_name,include_in_gold\n"


def _generate_row(rng: Random, source: Source) -> dict[str, str | None]:
    def sample_value(column: str) -> str | None:
        typical, edge_cases = (
            _SAMPLE_VALUES.get(column) or _SAMPLE_VALUES[source.columns[column]]
        )
        return rng.choice(rng.choices([typical, edge_cases, [None]], [75, 18, 7])[0])

    row = {column: sample_value(column) for column in source.columns}
    if source.name in _SHARED_TABLES:
        row["tabname"] = rng.choice(_SHARED_TABLES[source.name])
    return row


def _generate_csv(rng: Random, source: Source, n_missing_columns: int) -> str:
    def format_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = "," in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    columns = rng.sample(list(source.columns), len(source.columns) - n_missing_columns)
    format_header = rng.choice([str.upper, str.title, " {}*".format])
    lines = [",".join(format_field(format_header(column)) for column in columns)]
    for _ in range(20):
        row = _generate_row(rng, source)
        fields = [*(format_field(row[column]) for column in columns), "surplus"]
        lines.append(
            ",".join(fields[: len(columns) + rng.choices([0, -1, 1], [8, 1, 1])[0]])
        )
    lines.insert(rng.randrange(3), " \t")
    return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)


def _deliver_edge_case_files(landing: LandingBuilder) -> None:
    landing.deliver("eket.csv", "")
    landing.deliver("eket.csv", "\ufeff \r\n\n")
    landing.deliver("eket.CSV", "ebeln\n1\n")
    landing.deliver("eket.csv", "ebeln,A b,a_b\n1,2,3\n")
    landing.deliver("eket.csv", "ebeln,,#\n1,2,3\n")
    landing.deliver("eket.csv", "ebeln,ebelp,menge\n1,1,5\n", folder="archive")
    landing.deliver("Header Only (1).csv", "a,b\r\n", folder="ibp")
    landing.deliver(".csv", "Ingestion TS,source_file_,load_batch,1\nw,x,y,z\n")
    quoted_csv = 'Qty,Note,"Sold To#"\n1,"unclosed, to the end\n,,\n2,"a""b",c'
    landing.deliver("plan.csv", quoted_csv, "ibp")
    landing.deliver("PLAN.csv", "note,extra\n 007 ,x\n")
    initial_rules = [
        "plan,Qty,quantity,1",
        "plan,Note,remark,1",
        "plan,Sold To#,market,0",
        "plan,absent,never.delivered `here`,1",
        "plan,,nameless,1",
        "Plan,qty,other table,1",
    ]
    revised_rules = [
        "plan,sold to,market,",
        "plan,SOLD TO,market, +1",
        "plan,sold to,zone,1",
        "plan,extra,remark,1",
        "plan,#,Remark,1",
        "plan,qty,quantity,2",
    ]
    for rules, arrived_at in (
        (initial_rules, "2024-01-01"),
        (revised_rules, "2025-01-01"),
    ):
        landing.deliver(
            "sheet.csv", _MAPPING_SHEET_HEADER + "\n".join(rules), "mapping", arrived_at
        )


def _deliver_planning_exports(landing: LandingBuilder, rng: Random) -> None:
    exports = {
        "history": definitions.DEMAND_ACTUAL,
        "outlook": definitions.DEMAND_FORECAST,
    }
    for name, source in exports.items():
        for n_missing_columns, arrived_at in zip((0, 0, 1), _LOAD_TIMES):
            text = _generate_csv(rng, source, n_missing_columns)
            landing.deliver(f"planning_{name}.csv", text, "ibp", arrived_at)
        rules = (
            f"planning_{name},{c},{source.business_names.get(c, c)},1"
            for c in source.columns
        )
        landing.deliver(
            f"{name}.csv", _MAPPING_SHEET_HEADER + "\n".join(rules), "mapping"
        )


def fill_with_edge_case_rows(landing: LandingBuilder, seed: int = 7) -> LandingBuilder:
    rng = Random(seed)
    for table in definitions.LANDED_TABLES:
        rows = [
            _generate_row(rng, table)
            | {"ingestion_ts": parse_utc(rng.choice(_LOAD_TIMES))}
            for _ in range(_ROW_COUNTS.get(table.name, 150))
        ]
        landing.add(table.name, *rows)
        landing.add(table.name, *rng.sample(rows, 5))
    for name in ("EKET", "QAVE", "MARCH", "LFA1", "CKMLCR"):
        for n_missing_columns in (0, 0, 1):
            text = _generate_csv(rng, getattr(definitions, name), n_missing_columns)
            for _ in range(rng.choice([1, 2])):
                landing.deliver(
                    f"{name}.csv", text, arrived=rng.choice(_LOAD_TIMES[:2])
                )
    _deliver_edge_case_files(landing)
    for table in (definitions.TCURR, definitions.MARM):
        for loaded_at in _LOAD_TIMES[:2]:
            landing.add(
                table.name,
                *(_generate_row(rng, table) for _ in range(20)),
                loaded=loaded_at,
            )
    _deliver_planning_exports(landing, rng)
    return landing
