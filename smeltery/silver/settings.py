"""User-configurable cleansing settings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from smeltery.silver.reading import DateParser, iso_dates, loose_dates


@dataclass(frozen=True)
class Cleansing:
    """Settings for a cleansing job.

    ``load_time`` timestamps the rows and is the cutoff for future birth dates. It defaults to the
    current UTC time. With ``strict``, an unparseable value fails the job instead of being
    quarantined. ``loose_dates`` accepts date formats beyond ``yyyy-MM-dd``.
    """

    load_time: dt.datetime | None = None
    strict: bool = False
    loose_dates: bool = False

    def timed(self, default: dt.datetime | None = None) -> Cleansing:
        """Return a copy with ``load_time`` resolved, falling back to ``default`` and then to the current UTC time."""
        return replace(
            self,
            load_time=self.load_time
            or default
            or dt.datetime.now(dt.UTC).replace(tzinfo=None),
        )

    @property
    def dates(self) -> DateParser:
        return loose_dates(self.load_time.date()) if self.loose_dates else iso_dates
