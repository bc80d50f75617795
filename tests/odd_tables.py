"""Copy the test tables and append edge-case rows. All malformed values are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    "NULL",
    "|",
    "a_b",
    "😀" * 7,
    "\uffff",
    "\n",
    '"',
    "\\",
    ",",
    "É",
    "x" * 300,
    "0",
)
EDGE_CASE_DATES = (
    None,
    date(1, 1, 1),
    date(987, 6, 5),
    date(1973, 1, 1),
    date(2006, 1, 1),
    date(9999, 12, 31),
)
EDGE_CASE_ID_FORMATS = ("😀{}", "\uffff{}", " {}", '{}"\n,', "{}\\")

PERSON_ID_COLUMNS = ("id", "from_id", "to_id")
NUMERIC_KEY_COLUMNS = ("change_id", "file_id")
PRESERVED_COLUMNS = (
    "changed_at",
    "received_at",
    "line_no",
    "tenant",
    "file_name",
    "field_delimiter",
    "source_columns",
)
KEYLESS_TABLES = ("raw_records", "train_records", "train_labels", "registry_labels")
KEYED_TABLES = (
    "registry",
    "tenant_records",
    "search_records",
    "record_changes",
    "extract_files",
    "extract_lines",
)


def _mutate_row(row: dict, schema: pa.Schema, has_key: bool) -> dict:
    """Return a copy of the row with new keys and some values replaced. Deterministic, so duplicates stay duplicates."""
    rng, mutated = random.Random(repr(row)), dict(row)
    for name, value in row.items():
        if name in NUMERIC_KEY_COLUMNS:
            mutated[name] = -value - 1
        elif (
            name in PERSON_ID_COLUMNS
            and value is not None
            and (has_key or rng.random() < 0.95)
        ):
            mutated[name] = (
                random.Random(value).choice(EDGE_CASE_ID_FORMATS).format(value)
            )
        elif name == "change_kind":
            mutated[name] = rng.choice([value, value, value, "Upsert", ""])
        elif name not in PRESERVED_COLUMNS and rng.random() < 0.25:
            mutated[name] = rng.choice(
                EDGE_CASE_DATES
                if pa.types.is_date(schema.field(name).type)
                else EDGE_CASE_TEXTS
            )
    return mutated


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Write each person table with its original rows plus a mutated copy of each row."""
    for name in (*KEYLESS_TABLES, *KEYED_TABLES):
        table = pq.read_table(source_dir / f"{name}.parquet")
        mutated_rows = [
            _mutate_row(row, table.schema, name in KEYED_TABLES)
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(mutated_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
