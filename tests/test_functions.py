"""Unit tests for column expressions. The malformed values are synthetic."""

from __future__ import annotations

import datetime as dt
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from smeltery.functions.csv import field_values
from smeltery.functions.dates import age_on, iso_date
from smeltery.functions.numbers import parse_integer, repair_amount, repair_price
from smeltery.functions.text import (
    canonicalise,
    decode,
    exceeds_length,
    strip_prefix,
    trim_or_unknown,
)
from smeltery.silver.reading import FIRST_PARSE_ERROR, loose_dates, parse_values, typed
from smeltery.sources.feeds import SALES
from tests.awkward import csv_record
from tests.support import row_multiset, make_raw_df, record, settings


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_date_or_none(year: int, month: int, day: int) -> dt.date | None:
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("kind", "bits"), [("int", 31), ("bigint", 63)])
def test_parse_integer_accepts_only_ascii_integers_in_range(spark, kind, bits, ansi):
    def reference_parse(text: str) -> int | None:
        match = re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
        return int(text) if match and -(2**bits) <= int(text) < 2**bits else None

    boundary_values = [
        str(sign * 2**bits + offset) for sign in (1, -1) for offset in (-1, 0, 1)
    ]
    texts = [
        *generate_all_strings("07+-. \n\x01\x7f٣e", 4),
        *boundary_values,
        "0" * 30 + "5",
        "\x0b5\x0c",
        "\xa05",
        "5\x1f",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_texts(spark, lambda text: parse_integer(text, kind), texts) == {
            text: reference_parse(text) for text in texts
        }


DATE_PART_COMBINATIONS = list(
    product(
        [0, 1, 999, 1582, 1900, 2000, 2023, 2024, 9999],
        [*range(14), 99],
        [*range(33), 99],
    )
)


def test_iso_date_requires_valid_date_in_exact_format(spark):
    expected = {
        f"{year:04}-{month:02}-{day:02}": parse_date_or_none(year, month, day)
        for year, month, day in DATE_PART_COMBINATIONS
    }
    expected |= dict.fromkeys(
        [None, "", "2020", "2020-1-1", " 2020-01-01", "2020-01-01\n", "2020-01-01T00"]
    )
    assert apply_to_texts(spark, iso_date, expected) == expected


def test_integer_encoded_dates_are_parsed_nulled_or_rejected(spark):
    dates = {
        f"{year:04}{month:02}{day:02}": parse_date_or_none(year, month, day)
        for year, month, day in DATE_PART_COMBINATIONS
    }
    expected = {text: date or "bad_date" for text, date in dates.items()}
    expected |= dict.fromkeys(
        [None, "0", "00000000", "-0000000", "5489", " 20230101", "202301011"]
    )
    expected |= dict.fromkeys(
        [" 2030101", "+2030101", "-2030101", "2030101 "], "bad_date"
    )
    expected |= dict.fromkeys(["", "soon", "2023-1-1", "202301011200"], "bad_integer")
    parsed_df = parse_values(
        SALES,
        make_raw_df(
            spark, SALES, [record(SALES, sls_due_dt=text) for text in expected]
        ),
    )
    date = when(isnull(FIRST_PARSE_ERROR), col(typed("sls_due_dt")))
    actual = parsed_df.select("sls_due_dt", FIRST_PARSE_ERROR, date).collect()
    assert {text: error or date for text, error, date in actual} == expected


def test_amount_and_price_are_repaired_from_raw_values(spark):
    # Raw amount, quantity and price, then the repaired amount and price.
    cases = [
        (100, 2, 50, 100, 50),
        (None, 2, 50, 100, 50),
        (0, 2, 50, 100, 50),
        (-100, 2, 50, 100, 50),
        (90, 2, 50, 100, 50),
        (100, 2, -50, 100, 50),
        (100, 2, None, 100, 50),
        (101, 2, 0, 0, 50),
        (100, 0, 50, 0, 50),
        (100, 0, None, 100, None),
        (100, None, 50, 100, 50),
        (0, 2, None, None, 0),
        (-7, 2, None, None, -3),
        (None, 2, None, None, None),
        (-(2**31), -1, -(2**31), -(2**31), 2**31),
        (1, 2**31 - 1, 2**31 - 1, (2**31 - 1) ** 2, 2**31 - 1),
    ]
    df = spark.createDataFrame(
        [case[:3] for case in cases], "amount int, quantity int, price int"
    )
    raw_cols = list(map(col, df.columns))
    assert row_multiset(
        df.select(*raw_cols, repair_amount(*raw_cols), repair_price(*raw_cols))
    ) == row_multiset(cases)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            trim_or_unknown,
            {None: "n/a", "": "n/a", "  ": "n/a", " a b ": "a b", "\ta\xa0": "\ta\xa0"},
        ),
        (
            lambda code: decode(code, {"S": "Single"}),
            {"S": "Single", " s ": "Single", "\tS": "n/a", None: "n/a"},
        ),
        (
            lambda text: canonicalise(text, {"US": "States"}),
            {"US ": "States", " us": "us", " ": "n/a", None: "n/a"},
        ),
        (
            lambda key: strip_prefix(key, "NA", 3),
            {"NASK1": "K1", "NAX": "", "NA": "", "nasK": "nasK", None: None},
        ),
        (
            lambda text: exceeds_length(text, 2),
            {"ab": False, "ab   ": False, "éé": False, "ab\t": True, " ab": True},
        ),
    ],
    ids=["trim", "decode", "canonicalise", "prefix", "length"],
)
def test_text_rules(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


def test_age_counts_completed_years(spark):
    expected = {
        "2000-01-31": 25,
        "2000-02-01": 25,
        "2000-02-02": 24,
        "2025-02-01": 0,
        None: None,
    }
    assert (
        apply_to_texts(
            spark, lambda text: age_on(iso_date(text), dt.date(2025, 2, 1)), expected
        )
        == expected
    )


def test_csv_values_round_trip(spark):
    values = [None, "", " ", "a", ",", '"', '""', "\\", "\r\n", 'x",y', "\U0001f6b2"]
    expected = {
        csv_record(row): list(row)
        for field_count in (1, 2, 3)
        for row in product(values, repeat=field_count)
    }
    expected[csv_record(('q"' * 100_000,))] = ['q"' * 100_000]
    assert apply_to_texts(spark, field_values, expected) == expected


def test_malformed_csv_parses_to_null(spark):
    malformed_records = [
        '"',
        'a"b',
        '"a"b',
        ' "a"',
        '"a" ',
        'a,"b',
        '"""',
        "a\nb",
        "a\n",
        "a\r",
    ]
    assert apply_to_texts(spark, field_values, malformed_records) == dict.fromkeys(
        malformed_records
    )


def test_loose_dates_parses_common_formats(spark):
    texts_by_date = {
        dt.date(1999, 1, 8): [
            *(
                "1999-01-08",
                " 1999-1-8 ",
                "1999/01/08",
                "1999.01.08",
                "19990108",
                "990108",
                "1999.008",
                "J2451187",
            ),
            *(
                "1/8/1999",
                "01-08-99",
                "January 8, 1999",
                "1999-Jan-08",
                "Jan-08-1999",
                "08-Jan-99",
                "8jan1999",
            ),
            *(
                "Friday, 8 January 1999",
                "1999-01-08 04:05:06",
                "1999-01-08T04:05:06.7+02:00",
                "Jan 8 1999 4:05 pm",
            ),
            *(
                "Fri Jan 8 04:05:06 1999 PST",
                "1999-01-08 04:05 -08",
                "1999-01-08 Europe/Paris",
                "4:05 on 8 Jan 99 AD",
            ),
            *(
                "Fri, 08 Jan 1999 04:05:06 +0100",
                "19990108T040506Z",
                "y1999m01d08",
                "1999-01-08 allballs",
            ),
            *(
                f"1999-01-08 04:05:06{zone}"
                for zone in (" AEST", " MSK", "+05:30:15", " America/Port-au-Prince")
            ),
            *(
                "1999-01-08 04:05 PST8PDT",
                "1999-01-08 04:05 UTC+3",
                "1999-01-08 04:05 CET DST",
            ),
        ],
        dt.date(2069, 12, 31): ["12/31/69"],
        dt.date(1970, 1, 1): ["1/1/70", "epoch"],
        dt.date(2025, 1, 31): ["Yesterday"],
        dt.date.min: ["-infinity"],
        dt.date.max: ["Infinity"],
        None: [
            None,
            "",
            "unknown",
            "2023-02-30",
            "13/1/2020",
            "0000-01-01",
            "1999",
            "1999-01-08 25:00",
            "1999.367",
        ],
    }
    expected = {text: date for date, texts in texts_by_date.items() for text in texts}
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            loose_dates(dt.date(2025, 2, 1))(df, "text")
            .select("text", typed("text"))
            .collect()
        )
        == expected
    )


def test_loose_dates_accepts_extended_years_and_rejects_unknown_time_zones(spark):
    expected = {
        "12345-01-08": 12345,
        "Jan 8, 5874897": 5874897,
        "5874898-01-08": None,
        "1999-01-08 04:05 XYZ": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_df = loose_dates(dt.date(2025, 2, 1))(df, "text")
    assert dict(parsed_df.select("text", F.year(typed("text"))).collect()) == expected
