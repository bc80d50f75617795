"""Strict birth date parsing, age calculation and UTC date conversion."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd"
COMMON_FORMATS = (
    ISO_FORMAT,
    "MM/dd/yyyy",
    "yyyyMMdd",
    "dd.MM.yyyy",
    "yyyy-MM-dd HH:mm:ss",
)

# The date range of a nanosecond timestamp. Birth dates outside it are treated as data entry errors.
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

_DATE_FIELDS = ("yyyy", "MM", "dd")
_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Parse a date, returning null unless the string matches the format exactly and is a valid date in range.

    A format consists of ``yyyy``, ``MM`` and ``dd``, optionally ``HH``, ``mm`` and ``ss``, and separators. Spark's
    built-in parsers accept padding and partial dates, so the string is validated against a regex first.
    """
    if not all(date_format.count(name) == 1 for name in _DATE_FIELDS):
        raise ValueError(
            f"date format {date_format!r} must contain each of yyyy, MM and dd once"
        )
    pattern = re.sub(
        "|".join(_FIELD_PATTERNS),
        lambda match: _FIELD_PATTERNS[match.group()],
        re.escape(date_format),
    )
    fields = [
        F.substring(text, date_format.index(name) + 1, len(name))
        for name in _DATE_FIELDS
    ]
    iso_text = text if date_format == ISO_FORMAT else F.concat_ws("-", *fields)
    is_valid = text.rlike(rf"\A{pattern}\z") & iso_text.between(
        EARLIEST_DATE.isoformat(), LATEST_DATE.isoformat()
    )
    return F.when(is_valid, iso_text.try_cast("date"))


def parse_date_with_formats(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format, or return null if none matches."""
    return F.coalesce(*[parse_date(text, date_format) for date_format in date_formats])


def age_in_years(dob: Column, as_of: Column) -> Column:
    """Return the age on the ``as_of`` date. In non-leap years, a 29 February birthday falls on 1 March."""
    years = F.year(as_of) - F.year(dob)
    return years - (F.add_months(as_of, -12 * years) < dob).cast("int")


def has_reached_age(dob: Column, years: int, as_of: date) -> Column:
    """Check whether the age on the ``as_of`` date is at least ``years``, using a single comparison with a constant."""
    return dob <= F.add_months(F.lit(as_of), -12 * years)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
