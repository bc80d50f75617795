"""Build SQL literal lists and small DataFrames from constant values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LiteralValue = str | int | float


def _to_sql_literal(value: LiteralValue) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(int(value))


def to_sql_list(values: Iterable[LiteralValue]) -> str:
    """Format the values as comma-separated SQL literals."""
    return ", ".join(map(_to_sql_literal, values))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[LiteralValue]], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame whose rows are inlined in the query plan, so it needs no Python worker."""
    values = ", ".join(f"({to_sql_list(row)})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS fixed({', '.join(columns)})")


def fill_missing_keys(
    df: DataFrame, key: str, values: Iterable[LiteralValue], count_cols: Sequence[str]
) -> DataFrame:
    """Reindex a report to exactly one row per key value, filling ``count_cols`` with zero for missing keys."""
    keys_df = create_literal_df(df.sparkSession, [(value,) for value in values], [key])
    return keys_df.join(df, key, "left").select(
        *[
            F.coalesce(name, F.lit(0)).alias(name) if name in count_cols else name
            for name in df.columns
        ]
    )
