"""Null token handling, upper-casing and Unicode folding as native Spark expressions.

Spark has no Unicode normalisation, but the part of it that affects cleaned text operates on one code point at a time.
It is therefore precomputed from the Unicode database as a translation table and applied with ``translate``.
"""

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinweave.functions.reuse import built_once

# Strings that spreadsheets and export tools write for missing values. Matched exactly, without trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# No character beyond the first two Unicode planes has a case mapping or decomposes into ASCII.
FOLDED_CODE_POINTS = range(0x20000)


@built_once
def _null_token_literals() -> list[Column]:
    return [F.lit(token) for token in NULL_TOKENS]


@cache
def _build_upper_case_table() -> dict[str, str]:
    return {
        char: char.upper()[0]
        for char in map(chr, FOLDED_CODE_POINTS)
        if char.upper() != char
    }


@cache
def _build_folding_table() -> dict[str, str]:
    """Map characters to their ASCII letters and digits after NFKD and upper-casing, omitting empty or no-op results."""
    non_alnum = re.compile("[^A-Z0-9]")
    foldings = (
        (char, non_alnum.sub("", unicodedata.normalize("NFKD", char).upper()))
        for char in map(chr, FOLDED_CODE_POINTS)
    )
    return {char: folded for char, folded in foldings if folded not in ("", char)}


def translate(text: Column, mapping: dict[str, str]) -> Column:
    """Replace characters one-to-one using ``mapping``. Trailing entries may map to "" to delete the character."""
    return F.translate(text, "".join(mapping), "".join(mapping.values()))


def is_null_token(text: Column) -> Column:
    """Return whether the text is one of ``NULL_TOKENS``."""
    return text.isin(_null_token_literals())


def null_if_token(text: Column) -> Column:
    """Replace any of the ``NULL_TOKENS`` with null."""
    return F.when(~is_null_token(text), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def upper_initial(text: Column) -> Column:
    """Return the first character of the text in upper case."""
    return translate(F.substring(text, 1, 1), _build_upper_case_table())


def filter_chars(text: Column, alphabet: str, folded: bool = False) -> Column:
    """Drop every character outside an alphabet of ASCII letters and digits, optionally after folding the text.

    Folding converts lower-case, accented, full-width and ligature characters to upper-case ASCII. Nearly all input is
    already ASCII and takes a fast path of one table lookup per character, several times faster than a regex.
    """
    to_upper = {
        char: char.upper()
        for char in string.ascii_lowercase
        if folded and char.upper() in alphabet
    }
    to_drop = {
        char: ""
        for char in map(chr, range(128))
        if char not in alphabet and char not in to_upper
    }
    fallback = F.regexp_replace(
        _fold_to_ascii(text) if folded else text, f"[^{alphabet}]+", ""
    )
    return F.when(
        F.octet_length(text) == F.length(text), translate(text, to_upper | to_drop)
    ).otherwise(fallback)


def _fold_to_ascii(text: Column) -> Column:
    single_char_folds = {
        char: folded
        for char, folded in _build_folding_table().items()
        if len(folded) == 1
    }
    multi_char_folds = {
        char: folded
        for char, folded in _build_folding_table().items()
        if len(folded) > 1
    }
    expansion_map = F.str_to_map(
        F.lit(",".join(f"{char}:{folded}" for char, folded in multi_char_folds.items()))
    )
    expanded = F.array_join(
        F.transform(
            F.split(text, ""),
            lambda char: F.coalesce(F.try_element_at(expansion_map, char), char),
        ),
        "",
    )
    needs_expansion = translate(text, dict.fromkeys(multi_char_folds, "")) != text
    return translate(
        F.when(needs_expansion, expanded).otherwise(text), single_char_folds
    )
