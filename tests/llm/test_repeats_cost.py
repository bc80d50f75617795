"""Tests for the disk usage of substring deduplication: anchors are packed for the shuffle, intermediate tables deleted."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from kinweave.distributed.scratch import get_scratch_dir
from kinweave.llm import repeats
from tests.builders import to_multiset, make_df


def generate_random_texts(count: int) -> list[str]:
    """Generate reproducible texts of 2,000 random letters and spaces."""
    rng = random.Random(1)
    return ["".join(rng.choices("abcdefghij ", k=2000)) for _ in range(count)]


def test_bucketed_anchors_are_smaller_than_input_text():
    texts = [text.encode() for text in generate_random_texts(200)]
    batch = pa.record_batch({"doc_id": list(range(200)), "bytes": texts})
    assert sum(
        bucketed.nbytes
        for bucketed in repeats._bucket_runs_by_anchor(iter([batch]), 50, 8)
    ) < sum(map(len, texts))


def test_only_repeats_table_remains_in_scratch_dir(spark):
    first, second = generate_random_texts(2)
    docs = make_df(
        spark, [(1, first), (2, second + first[:60])], "doc_id long, text string"
    )
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    deduplicated = repeats.remove_repeated_substrings(docs).selectExpr(
        "doc_id", "string(kept)"
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert set(to_multiset(deduplicated)) == {(1, first), (2, second)}
