"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "ru", "ta", "po"),
    "bb": ("zé", "qu", "sch", "ür", "fy", "dix", "èg"),
}
# Column names that the operators use for their own internal or output columns.
CLASHING_COLUMNS = (
    "score keep kept size copies copy rows doc doc_key unit text_key count digest leaks lines removed removed_lines "
    "lang_pred held_out bytes owner spans label features words node home band vector payload original _salt"
).split()
# Two texts with the same MD5 hash, taken from published collision examples.
MD5_COLLISION_TEXTS = (
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", "aa", None),
        (9003, " \t\n\r ", None, "web"),
        (None, generate_text(9004, 40), "aa", "web"),
        (9005, generate_text(9005, 30_000), None, None),
        (9006, "x" * 70_000, "aa", "web"),
        (9007, generate_text(9007, 40), "aa", "books"),
        (9007, generate_text(9007, 40), "aa", "books"),
        (9007, generate_text(9008, 40, "bb"), "bb", "books"),
        (9009, "12 34 !!! \U0001f600 \x00", "bb", "books"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang, source]) rows and add the clashing columns."""
    padded_rows = [(*row, "aa", "web")[:4] if len(row) == 2 else row for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA).coalesce(3)
    )
