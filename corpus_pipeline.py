"""Prepare a training corpus: keep readable documents, remove repeats and benchmark leaks, and mix the sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables, and processes the
full output of the previous stage. All but the last return only the columns of ``documents``. Every stage returns empty
output for empty input, accepts nulls in any column and processes texts of any length without truncation.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///corpus
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.scratch import discarding_scratch, new_scratch_path
from kinweave.llm.decontamination import find_leaks, split_completion_items
from kinweave.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    fit_language_models,
    identify_languages,
    read_vocabulary,
)
from kinweave.llm.lines import dedup_lines
from kinweave.llm.mixing import apply_mix, plan_mix
from kinweave.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kinweave.llm.words import WORD_PATTERN

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65
SOURCE_WEIGHTS = (1, 2, 3)

logger = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the documents' existing labels and set ``lang`` to the predicted language.

    Documents with no letters or a low-confidence prediction, such as a tie, are dropped. Duplicate rows are kept or
    dropped together. If no document is labeled, a warning is logged and all documents that contain a letter are kept.
    """
    docs, models = docs.select(*DOCUMENT_COLUMNS), fit_language_models(
        docs, read_vocabulary()
    )
    if not models.languages:
        logger.warning(
            "no document has both a text and a language, so none can be identified"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(docs, models)
    is_confident = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    # Wrap the prediction in a generator so that Spark does not evaluate it a second time for the filter.
    predicted_lang = F.explode(F.array(F.when(is_confident, F.col("lang_pred"))))
    return (
        predictions_df.withColumn("lang", predicted_lang)
        .filter(F.col("lang").isNotNull())
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line (less for short lines) and documents left with no words.

    ``n_chars`` is recomputed. Null and blank texts are kept unchanged. Duplicate rows are treated identically.
    """
    deduplicated_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    return (
        deduplicated_df.filter(
            (F.col("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (80% overlap of five-word shingles).

    Texts with no words are not grouped and are always kept. Duplicate rows are reduced to one.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, shingle_words=5, min_percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null texts are kept; duplicate rows are treated identically."""
    benchmark_items_df = split_completion_items(
        spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return (
        find_leaks(docs.select(*DOCUMENT_COLUMNS), benchmark_items_df)
        .filter(F.size("leaks") == 0)
        .drop("leaks")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample the sources to weights of 1, 2 and 3 in turn; ``copy`` numbers the copies from 1.

    A null source is ordered last. Duplicate rows are treated identically.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the scratch directory for the next stage to read."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with discarding_scratch():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixed corpus")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
