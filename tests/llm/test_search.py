"""Tests for nearest-neighbour search and benchmark leak detection against brute-force search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinweave.llm import decontamination, neighbours
from kinweave.llm.code_index import WORD_BITS, WORDS, CodeIndex
from kinweave.llm.decontamination import find_leaks, split_completion_items
from kinweave.llm.words import shingle_hashes, word_hashes
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_probing_finds_every_code_within_radius():
    rng = np.random.default_rng(0)
    codes = rng.integers(
        1 << neighbours.SUBSTRING_BITS,
        size=(700, neighbours.NUM_SUBSTRINGS),
        dtype=np.uint16,
    )
    queries = codes[:30] ^ np.uint16(5)
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    radius = np.sort(distances, axis=1)[:, 4:5] + 3
    assert (
        neighbours.MultiIndex(codes).search(queries, 5, 3) == (distances <= radius)
    ).all()


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    dot_products = vectors[query_ids] @ vectors.T
    dot_products[np.arange(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (query, int(n))
        for query, row in zip(query_ids, dot_products, strict=True)
        for n in np.argsort(-row)[:20]
    }
    assert len(results) == len(ground_truth)
    assert [row.score for row in results] == pytest.approx(
        [vectors[r.query_id] @ vectors[r.vec_id] for r in results]
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_recall_on_stored_embeddings(spark, small_dir):
    embedding_rows = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    results = neighbours.embedding_neighbours(spark, small_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20)) > 0.9


def test_recall_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1), sigma=0.5)
    vectors[::3] = 4 * vectors[1] + rng.normal(size=(1000, 24), scale=0.02)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    results = neighbours.find_nearest_neighbours(
        df, df.filter(df.vec_id % 50 == 0), shard_rows=400, block_queries=25
    )
    assert compute_recall(results.collect(), vectors, range(0, 3000, 50)) > 0.9


@pytest.mark.parametrize("bits", [7, 14, 17])
def test_code_index_returns_exactly_the_cells_within_radius(spark, bits):
    rng = np.random.default_rng(bits)
    codes = np.repeat(rng.random((20, 3, WORD_BITS)) < 0.5, 20, axis=0) ^ (
        rng.random((400, 3, WORD_BITS)) < 0.05
    )
    packed_codes = (codes @ (1 << np.arange(WORD_BITS))).tolist()
    schema = ", ".join(f"{name} long" for name in ("cell", "band", "rows", *WORDS))
    df = spark.createDataFrame(
        [(n, n % 2, 1, *code_words) for n, code_words in enumerate(packed_codes)],
        schema,
    )
    index = CodeIndex(df, bits)
    queries = df.filter(F.col("cell") % 7 == 0).select(
        F.col("cell").alias("query_id"), "band", *WORDS
    )
    distances = (codes[:, None] ^ codes).sum(axis=(2, 3)) + 1000 * (
        np.arange(400)[:, None] + np.arange(400) & 1
    )
    results = index.cells_within(
        queries.withColumn("radius", F.col("query_id") % 20)
    ).collect()
    assert {row.query_id: sorted(row.cells) for row in results} == {
        query: np.flatnonzero(distances[query] <= query % 20).tolist()
        for query in range(0, 400, 7)
    }
    slack = [
        row.radius - 2 - np.sort(distances[row.query_id])[3]
        for row in index.with_radius(queries, 4, 2).collect()
    ]
    assert len(slack) == 58 and min(slack) == np.median(slack) == 0


def test_clustered_queries_probe_few_cells_regardless_of_index_size(spark, monkeypatch):
    original_tiles = neighbours._tiles
    probe_counts = []

    def tiles_spy(df, probes, *sizes):
        probe_counts.append(probes.count())
        return original_tiles(df, probes, *sizes)

    monkeypatch.setattr(neighbours, "_tiles", tiles_spy)
    for count in (16_000, 32_000):
        rng = np.random.default_rng(count)
        vectors = np.repeat(
            rng.normal(size=(count // 40, 32)), 40, axis=0
        ) + rng.normal(0, 0.08, (count, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = spark.createDataFrame(
            pa.table({"vec_id": np.arange(count), "embedding": list(vectors)})
        )
        results = neighbours.find_nearest_neighbours(
            df, df.filter(df.vec_id % 100 == 0), shard_rows=250
        ).collect()
        assert compute_recall(results, vectors, range(0, count, 100)) > 0.99
    assert probe_counts[0] < 160 * 3 and probe_counts[1] < 2.3 * probe_counts[0]


def test_duplicate_vector_ties_are_broken_by_smallest_id(spark):
    df = spark.createDataFrame(
        [(n, [1.0, 2.0] if n % 3 else [-1.0, n / 900]) for n in range(900)],
        VECTOR_SCHEMA,
    )
    results = neighbours.find_nearest_neighbours(
        df, df.filter(df.vec_id.isin(2, 800)), k=3
    ).orderBy("query_id", "rank")
    assert [row.vec_id for row in results.collect()] == [1, 4, 5, 1, 2, 4]


def test_handles_edge_case_vectors_and_ties(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0]),
        (5, [-1e100, 0.0]),
        (6, [1e-200, 0.0]),
    ]
    invalid_rows = [
        (7, None),
        (8, []),
        (9, [0.0, 0.0]),
        (10, [1.0, None]),
        (11, [np.nan, 1.0]),
        (12, [np.inf, 1.0]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(
            [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], VECTOR_SCHEMA
        )
    )
    results = neighbours.find_nearest_neighbours(
        df, df.filter((df.vec_id == 1) | (df.vec_id > 6))
    ).collect()
    assert sorted(map(tuple, results)) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 6, 1e-200),
        (1, 4, 5, -1e100),
    ]
    assert neighbours.find_nearest_neighbours(df.limit(0), df).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 1.5, 2.5])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(decontamination, "BLOCK_POSTINGS", 4)
    rng = np.random.default_rng(0)
    weights = rng.random((30, 400)) ** 3 * (
        rng.random((30, 400)) < np.linspace(0.02, 0.9, 30)[:, None]
    )
    terms, items = np.nonzero(weights)
    index = decontamination._build_index(terms, items, weights[terms, items])
    for _ in range(20):
        query = np.sort(rng.choice(30, 10, replace=False))
        scores = weights[query].sum(axis=0)
        expected = {
            item: score for item, score in enumerate(scores) if score >= threshold
        }
        assert dict(
            decontamination._block_max_wand(index, query, threshold)
        ) == pytest.approx(expected)


@pytest.mark.parametrize("shard_words", [500_000, 30])
def test_detects_leaks_at_any_position_without_false_positives(spark, shard_words):
    question = generate_text(1, 20, "bb")
    answer = generate_text(2, 20, "bb")
    short_question = generate_text(3, 8, "bb")
    rows = [
        (1, question, answer),
        (1, question, answer),
        (2, short_question, "Fydix"),
        (3, None, None),
        (4, "Oh", "so"),
    ]
    items = spark.createDataFrame(rows, "item_id long, question string, answer string")
    altered_question = " ".join(
        "changed" if i == 9 else word for i, word in enumerate(question.split())
    )
    expected = {
        f"{generate_text(4, 5000)} {question}\n{answer} {generate_text(5, 33)}": [1],
        f"{altered_question}  {answer} {short_question} FYDIX": [1, 2],
        f"{generate_text(6, 77)} {answer}": [1],
        f"{short_question} {generate_text(7, 20)}": [],
        f"{generate_text(8, 9)} oh SO": [4],
        "so oh": [],
        " ".join(reversed(f"{question} {answer}".split())): [],
    }
    docs = make_documents_df(spark, [*enumerate(expected), *make_edge_case_rows()])
    results = find_leaks(docs, items, shard_words=shard_words).collect()
    assert len(results) == len(expected) + len(make_edge_case_rows())
    assert all(
        [leak.item_id for leak in row.leaks] == expected.get(row.text, [])
        for row in results
    )
    assert find_leaks(docs.limit(0), items).count() == 0
    assert all(row.leaks == [] for row in find_leaks(docs, items.limit(0)).collect())


def test_leak_criteria_depend_on_each_items_fields_and_length(spark):
    question = generate_text(1, 200, "bb")
    answer = generate_text(2, 30, "bb")
    long_item = generate_text(3, 2005, "bb")
    short_question = generate_text(4, 8, "bb")
    short_answer = generate_text(5, 6, "bb")
    rows = [(1, question, answer), (2, short_question, short_answer)]
    expected = {
        f"{generate_text(6, 500)} {answer} {generate_text(7, 500)}": [1],
        f"{short_question} {generate_text(8, 3000)} {short_answer}": [],
        f"{short_question} {generate_text(8, 10)} {short_answer}": [2],
    }
    for extra_rows, expected_leaks in (([], []), ([(3, long_item, None)], [3])):
        expected[f"{generate_text(9, 1000)} {long_item}"] = expected_leaks
        items = spark.createDataFrame(
            rows + extra_rows, "item_id long, question string, answer string"
        )
        results = find_leaks(
            make_documents_df(spark, list(enumerate(expected))), items
        ).collect()
        assert {
            row.text: [leak.item_id for leak in row.leaks] for row in results
        } == expected


def test_retrieval_matches_reference_bm25_over_all_passages(spark):
    def get_trigrams(words: list[str]) -> list[tuple]:
        return list(zip(words, words[1:], words[2:], strict=False))

    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(list("abcdefg"), rng.integers(3, 40))) for _ in range(60)
    ]
    words = rng.choice(list("abcdefg"), 700).tolist()
    counts = [Counter(get_trigrams(text.split())) for text in texts]
    mean_words = np.mean([len(t.split()) for t in texts])
    expected = {}
    for item_id, term_counts in enumerate(counts):
        length_norm, weights = (
            1.2 * (0.25 + 0.75 * (term_counts.total() + 2) / mean_words),
            {},
        )
        for term, count in term_counts.items():
            doc_freq = sum(term in other for other in counts)
            weights[term] = (
                math.log(1 + (60 - doc_freq + 0.5) / (doc_freq + 0.5))
                * count
                * 2.2
                / (count + length_norm)
            )
        for start in range(0, 640, 64):
            score = sum(
                weights.get(term, 0)
                for term in set(get_trigrams(words)[start : start + 128])
            )
            if score >= 0.4 * sum(weights.values()):
                expected[start, item_id] = score / sum(weights.values())

    rows = [(item_id, text, None) for item_id, text in enumerate(texts)]
    items = spark.createDataFrame(rows, "item_id long, question string, answer string")
    entries = decontamination._select_texts_to_index(items).withColumns(
        {"entry": F.col("item_id"), "shard": F.lit(0)}
    )
    indexes, _ = decontamination._load_shard(
        entries, decontamination._build_bm25_postings(entries, 60, mean_words)
    )
    terms = shingle_hashes(word_hashes(" ".join(words).encode()), 3).view(np.int64)
    candidates = decontamination._retrieve_candidates(
        decontamination.InvertedIndex(*indexes[3, 64]), terms, 64, 0.4
    )
    assert len(expected) > 50 and {
        (start, entry): score for start, entry, score in candidates
    } == pytest.approx(expected)


def test_completion_items_are_split_in_half(spark):
    items = spark.createDataFrame(
        [(1, "a b\nc"), (2, None), (3, "")], "item_id long, text string"
    )
    assert sorted(map(tuple, split_completion_items(items).collect())) == [
        (1, "a b", "c"),
        (2, None, None),
        (3, "", ""),
    ]


def test_reports_every_verbatim_benchmark_match(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    verbatim_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    report = decontamination.benchmark_leaks(spark, small_dir).collect()
    reported_pairs = {
        (row.doc_id, item_id) for row in report for item_id in row.item_ids
    }
    assert (
        verbatim_pairs
        and verbatim_pairs <= reported_pairs
        and len(reported_pairs) <= 1.2 * len(verbatim_pairs)
    )
