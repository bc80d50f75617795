"""Test the data cleaning rules. All malformed strings and identity numbers are synthetic."""

import random
import re
import sys
import unicodedata
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kinweave.functions.cleaning import cleaned
from kinweave.functions.dates import (
    COMMON_FORMATS,
    age_in_years,
    has_reached_age,
    parse_date,
    to_utc_date,
)
from kinweave.functions.text import FOLDED_CODE_POINTS, NULL_TOKENS
from kinweave.operators import quality
from kinweave.operators.normalize import (
    normalize,
    find_rejected_records,
    deduplicate_records,
)
from kinweave.schemas import RAW_RECORD_SCHEMA
from tests import brute_force
from tests.builders import to_multiset, make_df, person

EXAMPLES = {
    "last_name": {
        "O'Brien": "OBRIEN",
        "McDonald": "DONALD",
        "Groß": "GROSS",
        "Müller": "MULLER",
        "de la Cruz": "LACRUZ",
        "DellaRosa": "LLAROSA",
        "Smith Jr": "SMITH",
        "Johnson III": "JOHNSON",
        "SMITHIIII": "SMITHI",
        "Romanov": "ROMANO",
        "Lee": "E",
        "Dii": "I",
        "Div": None,
        "Van": None,
        "V": None,
        "Иванов": None,
        "Ｑｕｉﬁ\n": "QUIFI",
        "Null": "NULL",
        " NA": "NA",
    },
    "middle_name": {"jo": "J", " 3élan": "E", "ﬂo": "F", "-": None},
    "sex": {"male": "M", " male": " ", "ßx": "S", "женский": "Ж", "😀": "😀"},
    "address": {
        "12 Élan St. #4": "12ELANST4",
        "7½ Łąka №3": "712AKANO3",
        "𝟗 😀": "9",
        "#": None,
    },
    "phone": {"(555) 010-0001": "5550100001", "５５５": None},
    "zip": {"12345-6789": "123456789"},
    "id": {" 007 ": " 007 ", "Null": "Null"},
    "dob": {
        "1980-02-29": date(1980, 2, 29),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
        **dict.fromkeys(
            [
                "1981-02-29",
                "1677-09-21",
                "2262-04-12",
                "1980",
                "1980-2-3",
                "1980-02-03\n",
                " 1980-02-03",
            ]
        ),
    },
}


def normalize_text(text: str) -> str:
    return re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFKD", text).upper())


def clean_values(spark, column: str, texts) -> dict:
    return dict(
        make_df(spark, [(text,) for text in texts], f"{column} string")
        .select(column, cleaned(column))
        .collect()
    )


@pytest.mark.parametrize("column", EXAMPLES)
def test_cleans_known_values(spark, column):
    expected = {**EXAMPLES[column], **dict.fromkeys([*NULL_TOKENS, None])}
    assert clean_values(spark, column, expected) == expected


def test_ascii_folding_matches_unicode_normalization_for_every_character(spark):
    characters = [
        chr(code_point)
        for code_point in FOLDED_CODE_POINTS
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn")
    ]
    random.Random(1).shuffle(characters)
    texts = [
        "".join(characters[start : start + 40])
        for start in range(0, len(characters), 40)
    ]
    assert clean_values(spark, "city", texts) == {
        text: normalize_text(text) or None for text in texts
    }


def test_code_points_above_folded_range_need_no_folding():
    remaining_chars = "".join(
        map(chr, range(FOLDED_CODE_POINTS.stop, sys.maxunicode + 1))
    )
    assert normalize_text(remaining_chars) == ""
    assert remaining_chars.upper() == remaining_chars


def test_drops_placeholder_records_and_keeps_null_last_names(spark):
    names = ["Baby", "Devoid", "un-known", "Infant Jr", None, "NA", "Babyl"]
    raw_df = make_df(
        spark,
        [person(str(i), last_name=name) for i, name in enumerate(names)],
        RAW_RECORD_SCHEMA,
    )
    assert to_multiset(normalize(raw_df).select("id", "last_name")) == Counter(
        [("4", None), ("5", None), ("6", "BABYL")]
    )
    assert to_multiset(quality.count_placeholders(raw_df)) == Counter(
        [("BABY", 1, 0), ("VOID", 1, 1), ("UNKNOWN", 1, 0), ("INFANT", 1, 1)]
    )


def test_only_present_columns_are_cleaned(spark):
    raw_df = make_df(
        spark,
        [("900-00-0001", "Baby", "03/02/1980")],
        "ssn_formatted string, remark string, dob string",
    )
    assert normalize(raw_df, COMMON_FORMATS).first().asDict() == {
        "ssn": "900000001",
        "remark": "Baby",
        "dob": date(1980, 3, 2),
    }


def test_id_uniqueness_is_enforced_after_cleaning(spark):
    rows = [
        person("1", last_name="Pfell"),
        person("1", last_name="PFELL "),
        person("01", last_name="Pfell"),
        person("2", last_name="Quib"),
        person("2", last_name="Quib", city="Velm"),
        person(None, last_name="Quib"),
        person("NULL", last_name="Quib"),
        person("3"),
    ]
    records_df = normalize(make_df(spark, rows, RAW_RECORD_SCHEMA))
    accepted_df = deduplicate_records(records_df)
    assert sorted(row.id for row in accepted_df.collect()) == ["01", "1", "3"]
    assert to_multiset(
        find_rejected_records(records_df, accepted_df).select("id", "reason")
    ) == Counter({("2", "conflicting_id"): 2, (None, "missing_id"): 1})
    assert to_multiset(quality.find_id_issues(records_df)) == Counter(
        [("1", 2, 1, "repeated"), ("2", 2, 2, "conflicting"), (None, 2, 1, "missing")]
    )


def test_date_formats_are_parsed_strictly(spark):
    dob = date(1980, 3, 2)
    expected = {
        "1980-03-02": (1, dob),
        "03/02/1980": (2, dob),
        "19800302": (3, dob),
        "02.03.1980": (4, dob),
        "1980-03-02 23:59:59": (5, dob),
        **dict.fromkeys(
            [
                "02x03x1980",
                "1980-03-02 24:00:00",
                "13/02/1980",
                "19800230",
                "１９８００３０２",
                "",
            ],
            (None, None),
        ),
    }
    parsed_df = quality.detect_birth_date_formats(
        make_df(spark, [(text,) for text in [*expected, None]], "dob string")
    )
    assert {
        row.dob_text: (row.format_no, row.dob) for row in parsed_df.collect()
    } == expected


def test_date_format_requires_year_month_and_day(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parse_date(F.col("dob"), "yyyy-MM")


@pytest.mark.parametrize(
    "day", [date(2018, 2, 28), date(2018, 3, 1), date(2020, 2, 29)]
)
def test_ages_around_leap_days(spark, day):
    birth_dates = [
        date(year, 2, 27) + timedelta(days)
        for year in (2000, 2002, 2030)
        for days in range(4)
    ]
    dob = F.col("dob")
    ages_df = make_df(
        spark, [(birth_date,) for birth_date in birth_dates], "dob date"
    ).select(dob, age_in_years(dob, F.lit(day)), has_reached_age(dob, 18, day))
    expected = {
        birth_date: brute_force.compute_age(birth_date, day)
        for birth_date in birth_dates
    }
    assert to_multiset(ages_df) == Counter(
        (birth_date, age, age >= 18) for birth_date, age in expected.items()
    )


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        datetime(2023, 10, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    dates_df = make_df(spark, [(ts,) for ts in timestamps], "moment timestamp").select(
        to_utc_date(F.col("moment"))
    )
    assert to_multiset(dates_df) == Counter((ts.date(),) for ts in timestamps)
