"""Small edge-case input tables with nulls, ties, duplicates and malformed values.

All data is synthetic, including the corrupted text. Values are sampled from small pools
so that keys collide and each rule's boundary cases are exercised many times.
"""

from __future__ import annotations

import datetime as dt
from random import Random

from smeltery.sources.feeds import (
    CATEGORIES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LANDING,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_CHANGES,
    Feed,
)

_IDS = [*range(-1, 30), 2**40]
_CUSTOMER_NUMBERS = [f"K{number}" for number in range(25)]
_PRODUCTS = [f"P-{number}" for number in range(7)]
_DATES = ["2020-01-01", "2022-12-31", "2023-01-01", "2024-02-29"]
_EDGE_CASE_DATES = [
    "2023-02-29",
    "",
    "unknown",
    " 2020-01-01",
    "2020-1-1",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31",
]
_EDGE_CASE_NAMES = [
    "",
    "  ",
    " Ann ",
    "\tAnn",
    "n/a",
    "￿",
    "\U0001f6b2",
    'a,"b"\\',
    "two\nlines",
    "x" * 51,
]
_DAYS = [
    "20201231",
    "20221231",
    "20230101",
    "20230120",
    "20240105",
    "20240229",
    "20240630",
    "20240701",
]
_EDGE_CASE_DAYS = [
    "0",
    "00000000",
    "5489",
    " 20230101",
    "202301011",
    "20230229",
    "20231301",
    "-2023011",
    "soon",
]
_EDGE_CASE_INTEGERS = [
    "0",
    "-10",
    "-7",
    "+3",
    " 20\t",
    "007",
    "900",
    "99999",
    "2147483648",
    "12.50",
    "1,299",
    "",
    "5\x01",
]

# Maps each column to (typical values, edge-case values).
_VALUES = {
    "cst_id": (_IDS, []),
    "cst_key": (_CUSTOMER_NUMBERS, ["", "  ", " K1", "k1"]),
    "cst_firstname": (["Ann", "ANN", "Anne", "Zoë", "Zoe"], _EDGE_CASE_NAMES),
    "cst_lastname": (["Lee", "Leigh", "Li"], [*_EDGE_CASE_NAMES, "y" * 50 + "  "]),
    "cst_marital_status": (["S", "M"], ["s ", " m", "", "X"]),
    "cst_gndr": (["F", "M", None], ["f", " M ", "", "Male"]),
    "cst_create_date": (_DATES, _EDGE_CASE_DATES),
    "prd_id": (range(12), [2**40]),
    "prd_key": (
        [f"AA-BB-{number}" for number in _PRODUCTS],
        ["CC-DD-P-1", "AA_BB+P-2", "EE-FF-Q", "AA", ""],
    ),
    "prd_nm": (["Trail fork", "Race wheel"], _EDGE_CASE_NAMES),
    "prd_cost": ([3, 5, 8], [0, -4, 2**31 - 1]),
    "prd_line": (["M ", "R ", "S ", "T "], ["m", "", "X"]),
    "prd_start_dt": (_DATES, _EDGE_CASE_DATES),
    "prd_end_dt": (_DATES, ["open"]),
    "sls_order_nm": ([f"O{number}" for number in range(50)], ["", "o1"]),
    "sls_prd_key": (_PRODUCTS, ["", "p-1", "P-1 ", "Q", "gone"]),
    "sls_cust_id": (
        list(map(str, _IDS)),
        [" 7 ", "007", "77", "78", "guest", str(2**63)],
    ),
    "sls_order_dt": (_DAYS, _EDGE_CASE_DAYS),
    "sls_ship_dt": ([*_DAYS, "0"], _EDGE_CASE_DAYS),
    "sls_due_dt": (_DAYS, _EDGE_CASE_DAYS),
    "sls_sales": (["10", "20", "40"], [*_EDGE_CASE_INTEGERS, "-2147483648"]),
    "sls_quantity": (["1", "2"], [*_EDGE_CASE_INTEGERS, "-1"]),
    "sls_price": (["10", "20"], [*_EDGE_CASE_INTEGERS, "-2147483648"]),
    "cid": (
        _CUSTOMER_NUMBERS,
        ["NASK1", "NA-K2", "NA", "NAX", "nasK3", "K-4", "K–5", " K6"],
    ),
    "bdate": (
        ["1980-02-01", "1980-02-02"],
        ["1923-12-31", "1924-01-01", "2025-02-01", "2025-02-02", *_EDGE_CASE_DATES],
    ),
    "gen": (["F", "M", "Female", "Male"], [" male ", "fEmAlE", "", "other"]),
    "cntry": (["DE", "Germany", "US", "USA "], ["us", " France ", "", " "]),
    "id": (["AA_BB", "CC_DD", "GG_HH"], ["EE_FF "]),
    "cat": (["Bikes", " Parts "], ["", "\tParts"]),
    "subcat": (["Road", "Forks", None], [" "]),
    "maintenance": (["Yes", "No "], [""]),
}
_ROW_COUNTS = {
    CUSTOMERS: 90,
    PRODUCTS: 60,
    SALES: 700,
    DEMOGRAPHICS: 45,
    LOCATIONS: 30,
    CATEGORIES: 5,
}
_NEW_YEAR = dt.datetime(2025, 1, 1)


def generate_edge_case_tables(seed: int = 0) -> dict[Feed, list[tuple]]:
    rng = Random(seed)
    tables = {
        feed: _with_duplicates(rng, [_generate_row(rng, feed) for _ in range(num_rows)])
        for feed, num_rows in _ROW_COUNTS.items()
    }
    change_logs = {
        CUSTOMER_CHANGES: _generate_changes(rng, CUSTOMERS, 70),
        SALES_CHANGES: _generate_changes(rng, SALES, 250),
    }
    return tables | change_logs | {LANDING: _generate_landing_records(rng)}


def csv_record(row: tuple) -> str:
    """Serialize a row as a CSV record with minimal quoting."""

    def format_field(value: str) -> str:
        needs_quotes = value == "" or any(character in value for character in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join("" if value is None else format_field(str(value)) for value in row)


def _generate_row(rng: Random, feed: Feed) -> tuple:
    def sample_value(typical: list, edge_cases: list):
        return rng.choice(
            rng.choices([typical, edge_cases or typical, [None]], weights=[85, 10, 5])[
                0
            ]
        )

    return tuple(sample_value(*_VALUES[column]) for column in feed.columns)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_changes(rng: Random, feed: Feed, num_changes: int) -> list[tuple]:
    changes = []
    for change_id in range(0, 3 * num_changes, 3):
        changed_at = _NEW_YEAR + dt.timedelta(
            hours=rng.randrange(60), seconds=rng.choice([0, 0, 1])
        )
        captured_at = changed_at + dt.timedelta(
            seconds=rng.choice([-5, 2.5, 3600, 3600.000001, 200_000])
        )
        changes.append(
            (
                change_id,
                rng.choice("IIIIUUUDDi"),
                changed_at,
                captured_at,
                *_generate_row(rng, feed),
            )
        )
    return _with_duplicates(rng, changes)


def _generate_landing_records(rng: Random) -> list[tuple]:
    files = [("crm_unheard_of", ["1,2"]), ("crm_unheard_of", [])]
    for feed in FEEDS:
        first, second = (
            [
                csv_record(_generate_row(rng, feed))
                for _ in range(_ROW_COUNTS[feed] // 8 + 2)
            ]
            for _ in range(2)
        )
        malformed = [
            second[0],
            "",
            f"{second[0]},extra",
            'stray"quote',
            '"unclosed',
            f"x{second[1]}",
            "z" * 51 + first[0],
        ]
        files += [
            (feed.name, records)
            for records in (
                first,
                malformed,
                second,
                first,
                second[::-1],
                malformed,
                [],
            )
        ]
    return [
        (file_id, feed, _NEW_YEAR, 1 + index * (1 + file_id % 2), text)
        for file_id, (feed, records) in enumerate(files)
        for index, text in enumerate([f'header" {file_id}', *records])
    ]
