"""Date rules: strict parsing of text dates and calendar features.

Text dates are parsed with ``try_to_date`` behind a shape check, so a value
either is a real calendar date in the stated layout or becomes NULL; nothing
throws under ANSI mode and text is never compared as a date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.text import col

# Shape checks for the layouts the feeds use, keyed by Spark datetime pattern.
LAYOUT_SHAPES: dict[str, str] = {
    "MM-dd-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

US_DATE = "MM-dd-yyyy"


def _lit_date(d: str | dt.date | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def parse_date(c: Column | str, pattern: str = US_DATE) -> Column:
    """Text in exactly ``pattern`` forming a real date, else NULL."""
    c = col(c)
    parsed = F.try_to_date(c, pattern)
    shape = LAYOUT_SHAPES.get(pattern)
    return parsed if shape is None else F.when(c.rlike(shape), parsed)


def parse_timestamp(c: Column | str, pattern: str) -> Column:
    c = col(c)
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    shape = LAYOUT_SHAPES.get(pattern)
    return parsed if shape is None else F.when(c.rlike(shape), parsed)


def parse_dates(c: Column | str, patterns: Sequence[str]) -> Column:
    """First pattern that parses strictly wins."""
    return F.coalesce(*[parse_date(c, p) for p in patterns])


def reformat_date(c: Column | str, source: str = US_DATE, target: str = "yyyy-MM-dd") -> Column:
    """Text date in ``source`` layout rendered as text in ``target`` layout."""
    return F.date_format(parse_date(c, source), target)


def parse_mixed_dates(c: Column | str, default_year: int = 1999) -> Column:
    """Month-first dates by position, any one-character separator.

    A 5-character value is month (1-2) and day (4-5) in ``default_year``;
    otherwise year is characters 7-10.  Each slice must be ASCII digits and the
    three must form a real date, else NULL."""
    c = col(c)
    month = F.substring(c, 1, 2)
    day = F.substring(c, 4, 2)
    year = F.when(F.length(c) == 5, F.lit(f"{default_year:04d}")).otherwise(F.substring(c, 7, 4))
    ok = month.rlike(r"^[0-9]{2}\z") & day.rlike(r"^[0-9]{2}\z") & year.rlike(r"^[0-9]{4}\z")
    text = F.concat_ws("-", year, month, day)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def timestamp_to_date(c: Column | str) -> Column:
    return col(c).cast("date")


def format_date(c: Column | str, pattern: str = US_DATE) -> Column:
    return F.date_format(col(c), pattern)


def days_between(end: Column | str | dt.date, start: Column | str | dt.date) -> Column:
    """Signed days from ``start`` to ``end``."""
    return F.datediff(_lit_date(end) if not isinstance(end, Column) else end, _lit_date(start))


def months_since(c: Column | str, start: str | dt.date = "2021-01-01") -> Column:
    """Whole months from a first-of-month ``start`` plus (day - 1) / 31,
    rounded to 8 places."""
    d = col(c)
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    whole = (F.year(d) - s.year) * 12 + (F.month(d) - s.month)
    return F.round(whole + (F.dayofmonth(d) - 1) / F.lit(31.0), 8)


def shift_months(c: Column | str, n: int) -> Column:
    """Move ``n`` months, clamping the day to the target month's last day."""
    return F.add_months(col(c), n)


def shift_days(c: Column | str, n: int) -> Column:
    return F.date_add(col(c), n)


def next_weekday(c: Column | str, day: str = "Sun") -> Column:
    """First such weekday strictly after the date."""
    return F.next_day(col(c), day)


def iso_week(c: Column | str) -> Column:
    return F.weekofyear(col(c))


def date_parts(c: Column | str) -> dict[str, Column]:
    """Month, year, day of week (Sunday 1), day of year and day of month."""
    d = col(c)
    return {
        "month": F.month(d),
        "year": F.year(d),
        "dayofweek": F.dayofweek(d),
        "dayofyear": F.dayofyear(d),
        "day": F.dayofmonth(d),
    }


def in_trailing_months(c: Column | str, as_of: str | dt.date, n: int) -> Column:
    """True when the date lies from ``as_of`` minus ``n`` months to ``as_of``."""
    end = _lit_date(as_of)
    return col(c).between(F.add_months(end, -n), end)


def load_stamps(as_of: str | dt.date | None = None) -> dict[str, Column]:
    """Load date and load timestamp: the clock, or a pinned ``as_of`` date."""
    if as_of is None:
        return {"load_dt": F.current_date(), "load_ts": F.current_timestamp()}
    day = _lit_date(as_of)
    return {"load_dt": day, "load_ts": day.cast("timestamp")}
