"""Comparison patterns: the 14 features of a pair, discretized into levels and bit-packed into one integer.

The level bounds are fixed, based on the differences that matter between relatives, so the distributions of two pair
tables can be compared.
"""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinweave.functions.comparison import (
    BOTH_DATES_MISSING,
    BOTH_TEXTS_MISSING,
    DAYS_PER_CENTURY,
    EDIT_DISTANCE_SOURCES,
    UNKNOWN,
)
from kinweave.schemas import FEATURES

# Age gaps in centuries: twins born around midnight, then the typical gaps of siblings, partners and parents.
_AGE_GAPS = (
    1.5 / DAYS_PER_CENTURY,
    0.0075,
    0.03,
    0.06,
    0.10,
    0.14,
    0.18,
    0.24,
    0.32,
    0.40,
    0.50,
)
_AGE_BOUNDS = (
    *(-gap for gap in reversed(_AGE_GAPS)),
    *_AGE_GAPS,
    1.0,
    BOTH_DATES_MISSING,
)
_DISTANCE_BOUNDS = (BOTH_TEXTS_MISSING, 0.0, 0.125, 0.25, 0.4, 0.6, 1.0)


def _get_level_bounds(feature: str) -> tuple[float, ...]:
    if feature in EDIT_DISTANCE_SOURCES:
        return _DISTANCE_BOUNDS
    if feature == "age_diff":
        return _AGE_BOUNDS
    return (UNKNOWN, 0, 1) if feature.endswith("agecategory") else (UNKNOWN, 0)


# The inclusive upper bound of every level except the last. Each missing-value sentinel has its own level.
LEVEL_BOUNDS = {feature: _get_level_bounds(feature) for feature in FEATURES}

_BIT_WIDTHS = [len(bounds).bit_length() for bounds in LEVEL_BOUNDS.values()]
_BIT_OFFSETS = [0, *accumulate(_BIT_WIDTHS[:-1])]


def encode_comparison_pattern() -> Column:
    """Encode the 14 feature columns as a single ``pattern`` column."""
    shifted_levels = []
    for (feature, bounds), offset in zip(
        LEVEL_BOUNDS.items(), _BIT_OFFSETS, strict=True
    ):
        level = F.when(F.col(feature) <= bounds[0], 0)
        for index, bound in enumerate(bounds[1:], 1):
            level = level.when(F.col(feature) <= bound, index)
        shifted_levels.append(
            F.shiftleft(level.otherwise(len(bounds)).cast("long"), offset)
        )
    return sum(shifted_levels).alias("pattern")


def decode_pattern_levels() -> Column:
    """Decode the ``pattern`` column into an array of 14 levels in ``FEATURES`` order."""
    fields = zip(_BIT_OFFSETS, _BIT_WIDTHS, strict=True)
    return F.array(
        *[
            F.shiftright("pattern", offset).bitwiseAND(2**bits - 1).cast("double")
            for offset, bits in fields
        ]
    )
