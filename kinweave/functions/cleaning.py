"""Cleaning rules for the columns of a person record."""

from collections.abc import Callable
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinweave.functions.dates import ISO_FORMAT, parse_date_with_formats
from kinweave.functions.reuse import built_once
from kinweave.functions.text import (
    is_null_token,
    filter_chars,
    null_if_empty,
    null_if_token,
    upper_initial,
)

# Surname prefixes and generational suffixes that relatives write inconsistently, and placeholder surnames used
# for unnamed people.
SURNAME_PREFIXES = ("MC", "MAC", "DE", "VAN", "VON", "LA", "LE", "DI")
SURNAME_SUFFIXES = ("JR", "SR", "II", "III", "IV", "V", "JUNIOR", "SENIOR")
PLACEHOLDER_SURNAMES = ("BABY", "INFANT", "VOID", "UNKNOWN")


def clean_letters(text: Column) -> Column:
    """Normalize to uppercase ASCII and keep only letters: ``O'Brién`` becomes ``OBRIEN``."""
    return filter_chars(text, ascii_uppercase, folded=True)


def strip_affixes(surname: Column) -> Column:
    """Remove one prefix, then the longest suffix of the remainder."""
    return F.regexp_replace(
        surname,
        rf"\A(?:{'|'.join(SURNAME_PREFIXES)})|(?:{'|'.join(SURNAME_SUFFIXES)})\z",
        "",
    )


def clean_last_name(text: Column) -> Column:
    """Keep only the letters of a surname and strip its prefix and suffix: ``McDonald Jr.`` becomes ``DONALD``."""
    return strip_affixes(clean_letters(text))


def clean_middle_name(text: Column) -> Column:
    """Return the middle initial."""
    return F.substring(clean_letters(text), 1, 1)


def clean_alphanumeric(text: Column) -> Column:
    """Normalize to uppercase ASCII and keep only letters and digits: ``12 Élan St. #4`` becomes ``12ELANST4``."""
    return filter_chars(text, ascii_uppercase + digits, folded=True)


def clean_digits(text: Column) -> Column:
    """Keep only the ASCII digits of the raw value."""
    return filter_chars(text, digits)


def is_placeholder(last_name: Column) -> Column:
    """Check whether a cleaned surname is a placeholder for an unnamed person. Returns false for null."""
    return last_name.isin(*PLACEHOLDER_SURNAMES).eqNullSafe(True)


_TEXT_CLEANERS: dict[str, Callable[[Column], Column]] = {
    "last_name": clean_last_name,
    "middle_name": clean_middle_name,
    "ssn": clean_digits,
    "sex": upper_initial,
    "phone": clean_digits,
    "zip": clean_digits,
    "city": clean_alphanumeric,
    "state": clean_alphanumeric,
    "address": clean_alphanumeric,
}


@built_once
def cleaned(name: str, dob_formats: tuple[str, ...] = (ISO_FORMAT,)) -> Column:
    """Return the cleaned value of the raw person column ``name``. Null tokens and empty results become null."""
    raw = F.col(name)
    if name == "id":
        return null_if_token(raw)
    if name == "dob":
        return parse_date_with_formats(raw, dob_formats)
    return null_if_empty(F.when(~is_null_token(raw), _TEXT_CLEANERS[name](raw)))
