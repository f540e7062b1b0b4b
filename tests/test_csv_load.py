"""Tests for loading CSV files into the bronze layer. The malformed files are synthetic."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest

from smeltery import MalformedRecordError, load_bronze
from smeltery.plans.audits import bronze_audit, source_audit
from smeltery.plans.bronze import bronze_quarantine_table, bronze_table
from smeltery.sources.csv_files import UNPARSED, parse_simple_lines, write_csv
from smeltery.sources.feeds import FEEDS, LOCATIONS, PRODUCTS, Feed
from tests.awkward import csv_record
from tests.support import row_multiset, make_raw_df, settings

SINGLE_LINE_VALUES = [
    None,
    "",
    " ",
    " a ",
    "\t",
    "#",
    "\\",
    "\\N",
    "null",
    '"',
    '""',
    'a"b',
    ",",
    '","',
    "\U0001f6b2",
    "\x01",
]
MULTILINE_VALUES = [
    *("\n", "\r", "\r\n", "\x00", "\uffff"),
    *("a\n\nb", 'a"\n"b', "a\nlooks,valid\nb", ",\n,", "a\nK1,\r\nK2,US\nb"),
]


@pytest.fixture
def csv_files(tmp_path):
    """Return a function that writes one CSV file per feed, defaulting to a header-only file."""

    def write_files(contents: dict[Feed, str]) -> dict[str, str]:
        paths = {feed.name: str(tmp_path / f"{feed.name} (1).csv") for feed in FEEDS}
        for feed in FEEDS:
            Path(paths[feed.name]).write_bytes(contents.get(feed, "header\n").encode())
        return paths

    return write_files


@pytest.fixture
def as_if_many_lines(monkeypatch):
    monkeypatch.setattr("smeltery.operators.ordering.FEW_ROWS", 0)


@pytest.mark.usefixtures("as_if_many_lines")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "values",
    [SINGLE_LINE_VALUES, SINGLE_LINE_VALUES + MULTILINE_VALUES],
    ids=["plain", "line breaks"],
)
def test_values_are_preserved_across_file_splits(
    spark, warehouse, csv_files, values, line_end
):
    rows = [*product([*values, "K1"], repeat=2), ("CID", "CNTRY"), ("CID", "CNTRY")]
    paths = csv_files({LOCATIONS: line_end.join(["CID,CNTRY", *map(csv_record, rows)])})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        load_bronze(warehouse, paths, strict=True)
    assert row_multiset(warehouse.read(bronze_table(LOCATIONS))) == row_multiset(rows)


def test_simple_parser_leaves_only_ambiguous_lines_unparsed(spark, csv_files):
    rows = [*product(["K1"], SINGLE_LINE_VALUES), *product(SINGLE_LINE_VALUES, ["K1"])]
    path = csv_files(
        {LOCATIONS: "\n".join(["CID,CNTRY", *map(csv_record, rows), "K1,one,too many"])}
    )[LOCATIONS.name]
    unparsed_df = (
        parse_simple_lines(spark, path, LOCATIONS.schema)
        .select(f"{UNPARSED}.line")
        .dropna()
    )
    possible_continuations = [
        csv_record(row) for row in rows if {"", '"', '""', ",", '","'} & set(row)
    ]
    assert row_multiset(unparsed_df) == row_multiset(
        (line,) for line in ["CID,CNTRY", "K1,one,too many", *possible_continuations]
    )


@pytest.mark.parametrize(
    "most_bytes", [2**24, 1000], ids=["kept whole", "too large to keep"]
)
def test_long_multiline_value_is_parsed_as_one_record(
    spark, warehouse, csv_files, monkeypatch, most_bytes
):
    monkeypatch.setattr("smeltery.sources.csv_files._HOPELESS_BYTES", most_bytes)
    long_record = csv_record(("K2", "x\n" + "K9,US\n" * 50_000 + "y"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        load_bronze(
            warehouse,
            csv_files(
                {LOCATIONS: "\n".join(["header", "K1,DE", long_record, "K3,US"])}
            ),
        )
    assert row_multiset(warehouse.read(bronze_table(LOCATIONS))) == row_multiset(
        [("K1", "DE"), ("K3", "US")]
    )
    rejected_df = warehouse.read(bronze_quarantine_table(LOCATIONS)).select(
        "line_no", "record_text", "reason"
    )
    assert row_multiset(rejected_df) == row_multiset(
        [(3, long_record if most_bytes > len(long_record) else 'K2,"x', "too_long")]
    )


@pytest.mark.parametrize("header", ["column1,column2", '"two\nK1,lines\n",x'])
def test_header_resembling_data_row_is_skipped(warehouse, csv_files, header):
    for _ in range(2):
        load_bronze(
            warehouse,
            csv_files({LOCATIONS: f"{header}\nK1,DE\ncolumn1,column2\n"}),
            append=True,
            strict=True,
        )
    assert row_multiset(warehouse.read(bronze_table(LOCATIONS))) == row_multiset(
        [("K1", "DE"), ("column1", "column2")] * 2
    )


def test_csv_export_and_load_round_trip(spark, warehouse, csv_files, tmp_path):
    rows = list(product(SINGLE_LINE_VALUES + MULTILINE_VALUES, repeat=2))
    write_csv(make_raw_df(spark, LOCATIONS, rows), str(tmp_path / "export"))
    load_bronze(
        warehouse,
        csv_files({}) | {LOCATIONS.name: str(tmp_path / "export")},
        strict=True,
    )
    assert row_multiset(warehouse.read(bronze_table(LOCATIONS))) == row_multiset(rows)


def test_malformed_records_are_quarantined_with_line_numbers(warehouse, csv_files):
    lines = [
        "any,header",
        f' +7 ,key,"two\nlines",003,{"M".ljust(60)},,""',
        "1,too,few",
        '2,stray"quote,,,,,',
        "",
        "3,key,,2147483648,,,",
        f"4,{'x' * 51},,,,,",
        "5,last,,,,,",
    ]
    load_bronze(warehouse, csv_files({PRODUCTS: "\n".join(lines)}))
    assert row_multiset(warehouse.read(bronze_table(PRODUCTS))) == row_multiset(
        [
            (7, "key", "two\nlines", 3, "M".ljust(50), None, ""),
            (5, "last", None, None, None, None, None),
        ]
    )
    assert row_multiset(
        warehouse.read(bronze_quarantine_table(PRODUCTS)).select("line_no", "reason")
    ) == row_multiset(
        [
            (4, "field_count"),
            (5, "bad_syntax"),
            (6, "field_count"),
            (7, "bad_integer"),
            (8, "too_long"),
        ]
    )


@pytest.mark.usefixtures("as_if_many_lines")
@pytest.mark.parametrize("stray", ['a,b"', '"a,b', 'a"a,b'])
def test_unbalanced_quote_does_not_affect_subsequent_records(
    warehouse, csv_files, stray
):
    rows = [("K1", "plain"), ("K2", "two\nlines"), ("K3", "plain"), ("K4", "two\nmore")]
    load_bronze(
        warehouse,
        csv_files({LOCATIONS: "\n".join(["header", stray, *map(csv_record, rows)])}),
    )
    assert row_multiset(warehouse.read(bronze_table(LOCATIONS))) == row_multiset(rows)
    assert row_multiset(
        warehouse.read(bronze_quarantine_table(LOCATIONS)).select("record_text")
    ) == row_multiset([(stray,)])


def test_loads_overwrite_append_or_fail_atomically(warehouse, csv_files):
    def count_bronze_rows() -> int:
        return warehouse.read(bronze_table(LOCATIONS)).count()

    valid_contents = {LOCATIONS: "header\nK1,DE\n"}
    load_bronze(warehouse, csv_files(valid_contents))
    assert {name.split(".")[0] for name in warehouse.snapshot().tables} == {"bronze"}
    load_bronze(warehouse, csv_files(valid_contents), append=True)
    assert count_bronze_rows() == 2
    with pytest.raises(
        MalformedRecordError, match="crm_prd_info: field_count in line 2"
    ):
        load_bronze(
            warehouse,
            csv_files(valid_contents | {PRODUCTS: "header\n1,2\n"}),
            strict=True,
        )
    assert count_bronze_rows() == 2
    load_bronze(warehouse, csv_files(valid_contents))
    assert count_bronze_rows() == 1
