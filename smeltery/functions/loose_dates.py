"""Lenient parsing of the date formats that SQL databases accept, for sources that don't follow ``yyyy-MM-dd``.

Ambiguous numeric dates are parsed month-first. A weekday, a time of day and a time zone are
accepted and ignored. One- and two-digit years map to 1970 through 2069. ``-infinity`` and
``infinity`` map to 0001-01-01 and 9999-12-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    date_add,
    date_from_unix_date,
    get,
    length,
    lit,
    lower,
    make_date,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

from smeltery.functions.dates import calendar_date, day_literal

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
DAYS_FROM_TODAY = {"yesterday": -1, "today": 0, "now": 0, "tomorrow": 1}
SPECIAL_DATES = {
    "-infinity": dt.date.min,
    "epoch": dt.date(1970, 1, 1),
    "infinity": dt.date.max,
}
JULIAN_DAY_OF_EPOCH = 2_440_588
LAST_YEAR = 5_874_897

# Common time zone abbreviations, in alphabetical order.
ZONE_ABBREVIATIONS = """
    acdt acsst acst act acwst adt aedt aesst aest aft akdt akst almst almt amst amt anast anat arst art ast awsst awst
    azost azot azst azt bdst bdt bnt bort bot bra brst brt bst btt cadt cast cct cdt cest cet cetdst chadt chast chut
    ckt clst clt cot cst cxt davt ddut easst east eat edt eest eet eetdst egst egt est fet fjst fjt fkst fkt fnst fnt
    galt gamt gest get gft gilt gmt gyt hkt hst ict idt iot irkst irkt irt ist jayt jst kdt kgst kgt kost krast krat
    kst lhdt lhst ligt lint lkt magst magt mart mawt mdt mest mesz met metdst mez mht mmt mpt msd msk mst must mut mvt
    myt ndt nft novst novt npt nst nut nzdt nzst nzt omsst omst pdt pet petst pett pgt pht pkst pkt pmdt pmst pont pst
    pwt pyst pyt ret sadt sast sct sgt taht tft tjt tkt tmt tot trut tvt uct ulast ulat ut utc uyst uyt uzst uzt vet
    vlast vlat volt vut wadt wakt wast wat wdt west wet wetdst wft wgst wgt xjt yakst yakt yapt yekst yekt z zulu
""".split()

_MONTH_NAME = (
    "(jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_WEEKDAY = r"\b(?:(?:sun|mon|fri)(?:day)?|tue(?:s|sday)?|wed(?:s|nesday)?|thu(?:r|rs|rsday)?|sat(?:urday)?)\b"
_MINUTES = r":[0-5]?\d(?::(?:[0-5]?\d|60)(?:\.\d+)?)?"
_CLOCK = (
    rf"(?:(?:0?\d|1[0-2]){_MINUTES}\s*[ap]m|(?:[01]?\d|2[0-3]){_MINUTES}|24:00(?::00)?)"
)
_COMPACT_CLOCK = r"(?:[01]\d|2[0-3])[0-5]\d[0-5]\d(?:\.\d+)?"
_OFFSET = r"(?:1[0-5]|0?\d)(?::[0-5]?\d(?::[0-5]?\d)?|[0-5]\d)?"
_ABBREVIATION = f"(?:{'|'.join(ZONE_ABBREVIATIONS)})"
_ZONE = rf"(?:[+-] ?{_OFFSET}|[a-z]+/[a-z][\w/+-]*|(?=[a-z]){_ABBREVIATION}(?:[+-]?{_OFFSET}(?:[a-z]{{3,5}})?)?)"
_TIME = rf"(?:(?:(?<=\d)t|\s+|\A){_CLOCK}|(?<=\d)[t ]{_COMPACT_CLOCK}){_ZONE}?(?!\S)"
_IGNORED = rf"{_TIME}|(?<=\s){_ZONE}(?!\S)|{_WEEKDAY}|\b(?:ad|allballs|at|dst|on)\b"
_YEAR = r"(\d{1,7})"
_LONG_YEAR = r"(\d{3,7})"
_TWO = r"(\d\d?)"

# Patterns for dates with separators normalized to single spaces, each with a replacement giving year, month, day.
_DATE_FORMATS = (
    (f"{_LONG_YEAR} {_TWO} {_TWO}", "$1 $2 $3"),
    (f"{_TWO} {_TWO} {_YEAR}", "$3 $1 $2"),
    (r"(\d{2,7})(\d\d)(\d\d)", "$1 $2 $3"),
    (f"y{_LONG_YEAR} ?m{_TWO} ?d{_TWO}", "$1 $2 $3"),
    (f"{_LONG_YEAR} ?{_MONTH_NAME} ?{_TWO}", "$1 $2 $3"),
    (f"{_TWO} ?{_MONTH_NAME} ?{_YEAR}", "$3 $2 $1"),
    (f"{_MONTH_NAME} ?{_TWO} {_YEAR}", "$3 $1 $2"),
    (f"{_MONTH_NAME} {_LONG_YEAR} {_TWO}", "$2 $1 $3"),
    (f"{_LONG_YEAR} {_TWO} {_MONTH_NAME}", "$1 $3 $2"),
)


def normalize_date_text(text: Column) -> Column:
    """Normalize text to lowercase date tokens separated by single spaces."""
    stripped = regexp_replace(lower(text), _IGNORED, " ")
    return trim(regexp_replace(stripped, r"[\s,]+|(?<=\w)[-/.][\s,]*(?=\w)", " "))


def extract_date_parts(normalized: Column) -> Column:
    """Extract ``[year, month, day, era]`` strings from ``normalize_date_text`` output, or null if no format matches."""
    candidates = []
    for date_pattern, replacement in _DATE_FORMATS:
        pattern = rf"\A{date_pattern}(?: ?(bc))?\z"
        candidates.append(
            when(
                normalized.rlike(pattern),
                regexp_replace(normalized, pattern, f"{replacement} $4"),
            )
        )
    return split(coalesce(*candidates), " ")


def date_parts_to_numbers(parts: Column) -> Column:
    """Convert ``extract_date_parts`` output to ``[year, month, day]`` integers."""
    year_text, month_text, day_text, era = (get(parts, index) for index in range(4))
    raw_year = year_text.cast("int")
    year = (
        when(era == "bc", when(raw_year.between(1, 4713), 1 - raw_year))
        .when(length(year_text) <= 2, 1970 + (raw_year + 30) % 100)
        .when(raw_year.between(1, LAST_YEAR), raw_year)
    )
    month_from_name = array_position(lit(list(MONTHS)), substring(month_text, 1, 3))
    month = when(month_from_name > 0, month_from_name.cast("int")).otherwise(
        month_text.cast("int")
    )
    return when(parts.isNotNull(), array(year, month, day_text.cast("int")))


def parse_loose_date(
    normalized: Column, numeric_parts: Column, today: dt.date
) -> Column:
    """Parse a date from ``normalize_date_text`` and ``date_parts_to_numbers`` output. Return null if unparseable."""
    keyword_dates = SPECIAL_DATES | {
        keyword: today + dt.timedelta(days) for keyword, days in DAYS_FROM_TODAY.items()
    }
    from_keywords = (
        when(normalized == keyword, day_literal(date))
        for keyword, date in keyword_dates.items()
    )
    from_parts = calendar_date(*(get(numeric_parts, index) for index in range(3)))
    return coalesce(
        from_parts,
        _from_day_of_year(normalized),
        _from_julian_day(normalized),
        *from_keywords,
    )


def _from_day_of_year(normalized: Column) -> Column:
    year = substring(normalized, 1, 4).try_cast("int")
    day = substring(normalized, 6, 3).try_cast("int")
    date = date_add(make_date(year, lit(1), lit(1)), day - 1)
    return when(
        normalized.rlike(r"\A(?!0000)\d{4} \d{3}\z") & day.between(1, 366), date
    )


def _from_julian_day(normalized: Column) -> Column:
    julian_day = regexp_extract(normalized, r"\A(?:j|jd|julian) ?(\d{1,7})\z", 1)
    return when(
        julian_day != "",
        date_from_unix_date(julian_day.try_cast("int") - JULIAN_DAY_OF_EPOCH),
    )
