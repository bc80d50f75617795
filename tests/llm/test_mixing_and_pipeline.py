"""Tests for source mixing and the end-to-end corpus pipeline."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from kinweave.llm import mixing
from kinweave.llm.words import WORD_PATTERN
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    capacities = [1000, 400, 400, 70, 10]
    allocations = [300, 200, 399, 7, 5]
    outcomes = []
    for _ in range(3000):
        node = pa.table(
            {
                "full_stake": capacities,
                "stake": allocations,
                "draw": rng.random(5),
                "nodes": [2] * 5,
                "n": range(5),
            }
        )
        outcomes.append(mixing._pivotal_sample(node).sort_by("n")["stake"].to_pylist())
    outcomes = np.array(outcomes)
    assert (outcomes.sum(axis=1) == sum(allocations)).all()
    assert (((outcomes > 0) & (outcomes < capacities)).sum(axis=1) <= 1).all()
    assert outcomes.mean(axis=0) / capacities == pytest.approx(
        np.divide(allocations, capacities), abs=0.03
    )


def test_sources_reach_targets_with_tree_reduction(spark):
    # In code point order, the weights are Z=1, a=2, b=3, null=1. Source b is capped at 30 words; the rest splits 1:2:1.
    sizes = {
        "Z": [1 + n % 20 for n in range(300)],
        "a": [10] * 100,
        "b": [4, 6],
        None: [7] * 70,
    }
    rows = [
        (hash((s, n)), "w " * size, "aa", s)
        for s, doc_sizes in sizes.items()
        for n, size in enumerate(doc_sizes)
    ]
    docs = make_documents_df(spark, rows)
    plan = mixing.plan_mix(docs, fan_in=8).collect()
    for source, target in {"Z": 1155, "a": 2310, "b": 30, None: 1155}.items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / sum(sizes[source])
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sum(sizes[source]), target)
        }
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(sizes[source]) / 2 + 0.01
        )
        assert {row.copies for row in source_rows} <= {np.floor(rate), np.ceil(rate)}
    assert Counter(mixing.plan_mix(docs.repartition(5), fan_in=8).collect()) == Counter(
        plan
    )


def test_mix_with_explicit_weights_handles_edge_cases(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    plan = mixing.plan_mix(docs, {"books": 1, "web": 1})
    mixed = mixing.apply_mix(docs, plan)
    assert set(mixed.columns) == set(docs.columns)
    assert Counter(
        (row.doc_id, row.text, row.copy) for row in mixed.collect()
    ) == Counter(
        (row[0], row[1], copy)
        for row in make_edge_case_rows()
        if row[3]
        for copy in (1, 2, 3)
    )


def compute_redistributed_targets(sizes: dict) -> dict:
    """Allocate all words by cyclic weights 1, 2, 3, capping each source at 3x its size and redistributing the excess."""
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_source_mix_matches_reference_redistribution(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    doc_sizes = {
        doc.doc_id: len(re.findall(WORD_PATTERN, doc.text or "")) for doc in docs
    }
    ids_by_source = {
        source: [doc.doc_id for doc in docs if doc.source == source]
        for source in {d.source for d in docs}
    }
    source_sizes = {
        source: sum(doc_sizes[doc_id] for doc_id in ids)
        for source, ids in ids_by_source.items()
    }
    actual = {row.doc_id: row for row in mixing.source_mix(spark, tiny_dir).collect()}
    assert {doc_id: row.size for doc_id, row in actual.items()} == doc_sizes
    for source, target in compute_redistributed_targets(source_sizes).items():
        source_rows = [actual[doc_id] for doc_id in ids_by_source[source]]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken <= 3 * row.size and row.taken % max(row.size, 1) == 0
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.01
        )


def run_stages(spark, docs, tmp_path) -> dict[str, list]:
    items = spark.createDataFrame(
        [(1, generate_text(77, 30)), (2, None)], "item_id long, text string"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert tuple(
            docs.columns[:5]
        ) == corpus_pipeline.DOCUMENT_COLUMNS and docs.columns[5:] in ([], ["copy"])
        results[name] = docs.collect()
    return results


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    boilerplate = generate_text(50, 12)
    rows = [
        (doc_id, f"{boilerplate}\n{generate_text(doc_id, 200)}") for doc_id in range(10)
    ]
    rows += [
        (20, rows[3][1]),
        (21, f"{generate_text(4, 200)} some more words"),
        (22, f"{generate_text(22, 90)} {generate_text(77, 30)}"),
    ]
    results = run_stages(
        spark, make_documents_df(spark, rows + make_edge_case_rows()), tmp_path
    )
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert ids["language_id"] == Counter(
        [*range(10), 20, 21, 22, None, 9005, 9006, 9007, 9007, 9007]
    )
    assert ids["language_id"] - ids["line_dedup"] == Counter([20])
    assert [row.doc_id for row in results["line_dedup"] if boilerplate in row.text] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert ids["line_dedup"] - ids["near_dedup"] == Counter([21, 9007])
    assert ids["near_dedup"] - ids["decontamination"] == Counter([22])
    assert (
        ids["source_mix"][9007] == 6
        and ids["source_mix"].keys() <= ids["decontamination"].keys()
    )


def test_pipeline_deduplicates_lines_across_documents(spark, tiny_dir):
    input_texts = {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()
    }
    output_texts = {
        row.doc_id: row.text for row in corpus_pipeline.run(spark, tiny_dir).collect()
    }
    line_counts = Counter(
        line
        for text in output_texts.values()
        for line in text.split("\n")
        if line.strip()
    )
    assert len(output_texts) > len(input_texts) / 3 and max(line_counts.values()) == 1
    assert all(
        set(text.split("\n")) <= set(input_texts[doc_id].split("\n"))
        for doc_id, text in output_texts.items()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_edge_cases(spark, tiny_dir, stage):
    output_ids = {
        row.doc_id
        for row in stage(
            spark, make_documents_df(spark, make_edge_case_rows()), tiny_dir
        ).collect()
    }
    assert output_ids >= {None, 9001, 9003, 9006, 9007, 9009}


def test_language_filter_does_not_empty_unlabelled_corpus(spark, tiny_dir):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 20), None, "web"),
            (2, "12 34", None, "web"),
            (3, None, "aa", "web"),
        ],
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs, tiny_dir
        ).collect()
    ] == [1]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert not any(run_stages(spark, make_documents_df(spark, []), tmp_path).values())
