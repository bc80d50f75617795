"""Builders for small test datasets. All names, numbers and addresses in the tests are synthetic."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinweave.schemas import CHANGE_SCHEMA, LABEL_SCHEMA, PERSON_COLUMNS, RECORD_SCHEMA
from kinweave.settings import ComparisonSettings

AS_OF = date(2024, 1, 1)
SETTINGS = ComparisonSettings(as_of=AS_OF)
NARROW_WINDOW_SETTINGS = ComparisonSettings(
    size_threshold=0, max_block_size=30, window_size=6, overlap=3, as_of=AS_OF
)
FEED_START = datetime(2023, 10, 1, tzinfo=UTC)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_records_df(spark: SparkSession, records) -> DataFrame:
    return make_df(spark, records, RECORD_SCHEMA)


def make_labels_df(spark: SparkSession, labels) -> DataFrame:
    return make_df(spark, labels, LABEL_SCHEMA)


def make_changes_df(spark: SparkSession, changes) -> DataFrame:
    return make_df(spark, changes, CHANGE_SCHEMA)


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def snapshot_parquet_files(folder) -> dict[str, tuple[int, int]]:
    """Map each Parquet file under ``folder`` to its inode and modification time, to detect rewrites."""
    return {
        str(path): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*.parquet")
    }


def person(person_id, **values) -> dict:
    return {**dict.fromkeys(PERSON_COLUMNS), "id": person_id, **values}


def make_change(
    change_id: int,
    person_id,
    hour: float = 0,
    kind: str = "upsert",
    delay: float = 0,
    **values,
) -> dict:
    changed_at = FEED_START + timedelta(hours=hour)
    return {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
        **person(person_id, **values),
    }


def generate_records(count: int, seed: int = 1) -> list[dict]:
    """Generate stored records with null, empty and dirty values. Cardinality is low so that records share blocks."""
    rng = random.Random(seed)
    value_pools = {
        "last_name": [
            "OSTRAND",
            "OSTRANT",
            "OSTRANDER",
            "PFELL",
            "PFEL",
            "QUIB",
            "Ünal",
            "😀X",
            "",
            None,
        ],
        "middle_name": ["A", "B", "AB", "", None],
        "ssn": ["900000001", "900000002", "", None],
        "sex": ["M", "F", "F", "u", "", None],
        "dob": [
            date(1900, 1, 1),
            date(1973, 1, 1),
            date(1973, 1, 2),
            date(2006, 1, 1),
            date(2006, 1, 2),
            None,
        ],
        "phone": ["5550100", "5550199", "", None],
        "zip": ["00417", "00418", "9", None],
        "city": ["VELM", "VELMA", "", None],
        "state": ["QB", "ZD", None],
        "address": ["1ELMROW", "1ELMROWAPT2", "1ELMRO|", "7FENWAY", "", None],
    }
    return [
        person(
            rng.choice(["", "K-", "k-"]) + str(i),
            **{field: rng.choice(pool) for field, pool in value_pools.items()},
        )
        for i in range(count)
    ]


def generate_households(count: int, seed: int = 1) -> tuple[list[dict], list[tuple]]:
    """Generate raw records for households of a mother and two children, along with their mother and sibling labels."""
    rng = random.Random(seed)
    records, labels = [], []
    for household_id in range(count):
        shared_fields = {
            "last_name": rng.choice(["Ostrand", "Pfell", "Quibble", "Tarnow"]),
            "phone": f"555-{rng.randrange(10**7):07d}",
            "zip": f"{rng.randrange(10**5):05d}",
            "city": "Velm",
            "state": "QB",
            "address": f"{rng.randrange(10**4)} {rng.choice(['Elm', 'Fen', 'Orchard'])} Row",
        }
        mother_birth_year = rng.randrange(1940, 1985)
        mother_id, son_id, daughter_id = (
            f"{seed}-{household_id}-{member}" for member in range(3)
        )
        for person_id, sex, year in (
            (mother_id, "F", mother_birth_year),
            (son_id, "M", mother_birth_year + 25),
            (daughter_id, "F", mother_birth_year + 28),
        ):
            records.append(
                person(
                    person_id,
                    sex=sex,
                    dob=f"{year}-0{rng.randrange(1, 10)}-15",
                    **shared_fields,
                )
            )
        labels += [(mother_id, son_id, "mother"), (mother_id, daughter_id, "mother")]
        labels += [(son_id, daughter_id, "sibling"), (daughter_id, son_id, "sibling")]
    return records, labels


def count_shuffled_rows(spark: SparkSession, action) -> int:
    """Run ``action`` and return the total number of shuffle records written by its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }

    def get_shuffle_write_records(stage_id: int) -> int:
        try:
            return status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        except Py4JJavaError as error:
            # In a long session the status store evicts skipped stages first, and those wrote no shuffle records.
            if "No stage with id" not in str(error):
                raise
            return 0

    return sum(map(get_shuffle_write_records, stage_ids))
