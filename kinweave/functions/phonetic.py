"""Phonetic encoding of surnames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinweave.functions.text import translate

# The Soundex consonant groups and their digits.
SOUNDEX_GROUPS = {
    "BFPV": "1",
    "CGJKQSXZ": "2",
    "DT": "3",
    "L": "4",
    "MN": "5",
    "R": "6",
}
CODE_LENGTH = 4


def sound_code(name: Column) -> Column:
    """Return the first character plus three zero-padded consonant digits, or null for null or empty input.

    This differs from Spark's ``soundex`` in two ways: the first character is never collapsed into a run of equal
    digits, and H and W end a run as vowels do. PFISTER encodes to P123 and ASHCRAFT to A226.
    """
    letter_to_digit = {
        letter: digit for letters, digit in SOUNDEX_GROUPS.items() for letter in letters
    }
    encoded = translate(
        F.substr(name, F.lit(2)),
        letter_to_digit | dict.fromkeys(SOUNDEX_GROUPS.values(), "0"),
    )
    digits = F.array_join(F.regexp_extract_all(encoded, F.lit(r"([1-6])\1*+"), 1), "")
    return F.when(
        name != "", F.rpad(F.concat(F.substring(name, 1, 1), digits), CODE_LENGTH, "0")
    )
