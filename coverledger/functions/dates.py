"""Date parsing and calendar helpers shared by checks, cleaning, staging and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Parse window of the input dates: text outside it counts as unparseable (the limits of a
# nanosecond timestamp, which is what the upstream tooling parses dates into).
PARSE_WINDOW = (dt.date(1677, 9, 22), dt.date(2262, 4, 11))

# Plausible business dates: from this day up to as_of plus ten calendar years.
EARLIEST_PLAUSIBLE = dt.date(1900, 1, 1)
PLAUSIBLE_YEARS_AHEAD = 10


def parse_date(text: Column, window: tuple[dt.date, dt.date] = PARSE_WINDOW) -> Column:
    """Strict parse: exactly yyyy-MM-dd naming a real day inside ``window``, else NULL."""
    # A cast is many times faster than a parse by format. It allows other spellings and spaces, which the
    # pattern and the length rule out (the pattern's end also matches before a line break).
    parsed = text.try_cast("date")
    ok = (F.length(text) == 10) & text.rlike(DATE_PATTERN) & parsed.between(F.lit(window[0]), F.lit(window[1]))
    return F.when(ok, parsed)


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The as-of day as a date literal; None means the current day of the session."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def latest_plausible(as_of: dt.date | str | None) -> Column:
    """as_of plus ten calendar years (a 29 February moves to the 28th)."""
    return F.add_months(as_of_date(as_of), 12 * PLAUSIBLE_YEARS_AHEAD)


def implausible(parsed: Column, as_of: dt.date | str | None) -> Column:
    """True when a parsed date is NULL, before 1900-01-01 or after as_of plus ten years."""
    return (
        parsed.isNull()
        | (parsed < F.lit(EARLIEST_PLAUSIBLE))
        | (parsed > latest_plausible(as_of))
    )


def month_label(d: Column) -> Column:
    """Calendar month of a date as 'yyyy-MM' text."""
    return F.date_format(d, "yyyy-MM")


def to_date_param(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
