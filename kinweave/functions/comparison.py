"""The similarity score and the 14 features of a record pair.

A pair is one row that holds each person column twice, as ``from_<column>`` and ``to_<column>``. Features are never
null: a missing value is encoded as a sentinel outside the feature's range, so that a model can learn from it.
"""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinweave.functions.dates import has_reached_age
from kinweave.functions.reuse import built_once
from kinweave.schemas import FEATURES

# Missing-value sentinels.
BOTH_TEXTS_MISSING = -1.0
BOTH_DATES_MISSING = 10.0
ONE_MISSING = 100.0
UNKNOWN = -1

DAYS_PER_CENTURY = 36_525
MAX_AGE_GAP_DAYS = 20_088
MAX_NAME_DISTANCE = 0.5
ADULT_AGE = 18
SENIOR_AGE = 51
MAX_SCORE = 5

# The person columns used by the similarity score.
SCORED_ATTRIBUTES = ("last_name", "middle_name", "dob", "city", "state")

EDIT_DISTANCE_SOURCES = {
    "edit_dist_ln": "last_name",
    "edit_dist_phone_num": "phone",
    "edit_dist_mn": "middle_name",
    "edit_dist_zip": "zip",
    "edit_dist_city": "city",
    "edit_dist_mail_address": "address",
}
CONTINUOUS_FEATURES = (*EDIT_DISTANCE_SOURCES, "age_diff")


def get_missing_sentinels(feature: str) -> tuple[float, ...]:
    """Return the sentinel values that a feature uses for missing input."""
    if feature in EDIT_DISTANCE_SOURCES:
        return BOTH_TEXTS_MISSING, ONE_MISSING
    if feature == "age_diff":
        return BOTH_DATES_MISSING, ONE_MISSING
    return (UNKNOWN,)


def normalized_edit_distance(a: Column, b: Column) -> Column:
    """Return the Levenshtein distance divided by the longer length, from 0 to 1. Two empty strings have distance 1."""
    return (
        F.when(a.isNull() & b.isNull(), BOTH_TEXTS_MISSING)
        .when(a.isNull() | b.isNull(), ONE_MISSING)
        .when(a == b, (a == "").cast("double"))
        .otherwise(F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b)))
    )


def age_difference(a: Column, b: Column) -> Column:
    """Return the first birth date minus the second in centuries, clamped to [-1, 1]."""
    return (
        F.when(a.isNull() & b.isNull(), BOTH_DATES_MISSING)
        .when(a.isNull() | b.isNull(), ONE_MISSING)
        .otherwise(
            F.least(
                F.lit(1.0), F.greatest(F.lit(-1.0), F.datediff(a, b) / DAYS_PER_CENTURY)
            )
        )
    )


def indicator(condition: Column) -> Column:
    """Encode a condition as 1 for true, 0 for false and -1 for null."""
    return F.coalesce(condition.cast("int"), F.lit(UNKNOWN))


def encode_sex(sex: Column) -> Column:
    """Encode sex as 0 for M, 1 for F and -1 for anything else."""
    return F.when(sex == "M", 0).when(sex == "F", 1).otherwise(UNKNOWN)


def age_category(dob: Column, as_of: date) -> Column:
    """Bucket age as 0 for under 18, 1 for 18 to 50, 2 for over 50 and -1 for a null birth date."""
    return (
        F.when(dob.isNull(), UNKNOWN)
        .when(has_reached_age(dob, SENIOR_AGE, as_of), 2)
        .when(has_reached_age(dob, ADULT_AGE, as_of), 1)
        .otherwise(0)
    )


@built_once
def ends(name: str) -> tuple[Column, Column]:
    """Return the ``from_`` and ``to_`` columns of a person attribute."""
    return F.col(f"from_{name}"), F.col(f"to_{name}")


def _attribute_equals(name: str) -> Column:
    a, b = ends(name)
    return a == b


@built_once
def score_points() -> dict[str, Column]:
    """Return the five similarity score components, each 1 or 0. Two null names match; other nulls do not."""
    match_conditions = {
        "last_name_point": normalized_edit_distance(*ends("last_name"))
        <= MAX_NAME_DISTANCE,
        "middle_name_point": normalized_edit_distance(*ends("middle_name"))
        <= MAX_NAME_DISTANCE,
        "age_point": F.abs(F.datediff(*ends("dob"))) <= MAX_AGE_GAP_DAYS,
        "state_point": _attribute_equals("state"),
        "city_point": _attribute_equals("city"),
    }
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in match_conditions.items()
    }


@built_once
def similarity_score() -> Column:
    """Return the sum of the five score components. The score is symmetric."""
    return reduce(add, score_points().values()).cast("double").alias("similarity_score")


@built_once
def pair_features(as_of: date) -> tuple[Column, ...]:
    """Return the 14 feature columns in ``FEATURES`` order, with ages computed on the ``as_of`` date."""
    features = {
        name: normalized_edit_distance(*ends(source))
        for name, source in EDIT_DISTANCE_SOURCES.items()
    }
    features["age_diff"] = age_difference(*ends("dob"))
    features["sex_diff"] = indicator(~_attribute_equals("sex"))
    features["ssn_match"] = indicator(_attribute_equals("ssn"))
    features["state_match"] = indicator(_attribute_equals("state"))
    for prefix, sex, dob in zip(
        ("record1", "record2"), ends("sex"), ends("dob"), strict=True
    ):
        features[f"{prefix}_sex"] = encode_sex(sex)
        features[f"{prefix}_agecategory"] = age_category(dob, as_of)
    return tuple(features[name].alias(name) for name in FEATURES)
