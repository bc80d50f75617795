"""Column names and table schemas shared across the library."""

from collections.abc import Iterable

PERSON_COLUMNS = (
    "id",
    "last_name",
    "middle_name",
    "ssn",
    "sex",
    "dob",
    "phone",
    "zip",
    "city",
    "state",
    "address",
)
PERSON_ATTRIBUTES = PERSON_COLUMNS[1:]

PAIR_KEY = ("from_id", "to_id")
LABEL_COLUMNS = (*PAIR_KEY, "relationship")

# For father and mother, from_id is the parent. The other relationships are symmetric.
RELATIONSHIPS = ("father", "mother", "partner", "sibling", "twins")
PARENT_RELATIONSHIPS = ("father", "mother")
SIBLING_RELATIONSHIPS = ("sibling", "twins")

# Model features, in the order used by both the pair table and the feature vector.
FEATURES = (
    "edit_dist_ln",
    "edit_dist_phone_num",
    "edit_dist_mn",
    "edit_dist_zip",
    "edit_dist_city",
    "age_diff",
    "sex_diff",
    "ssn_match",
    "state_match",
    "edit_dist_mail_address",
    "record1_sex",
    "record2_sex",
    "record1_agecategory",
    "record2_agecategory",
)
PAIR_COLUMNS = (*PAIR_KEY, "similarity_score", *FEATURES)

RAW_RECORD_SCHEMA = ", ".join(f"{name} string" for name in PERSON_COLUMNS)
RECORD_SCHEMA = RAW_RECORD_SCHEMA.replace("dob string", "dob date")
LABEL_SCHEMA = ", ".join(f"{name} string" for name in LABEL_COLUMNS)
CHANGE_SCHEMA = f"change_id bigint, change_kind string, changed_at timestamp, received_at timestamp, {RAW_RECORD_SCHEMA}"


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from the source."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing)}")
