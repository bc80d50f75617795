"""Tests that the forest's lookup fast path matches full tree traversal and avoids traversal for most rows."""

import numpy as np
import pyarrow as pa
import pytest

from kinweave.functions import trees


def make_skewed_tree(tree_no: int, depth: int) -> list[dict]:
    """Build a tree where leaf n covers values of ``a`` in (n - 1, n] and leaf row counts decrease as n grows."""
    nodes = [{"node_no": 2 * depth, "row_count": 1, "probability": 1.0}]
    for level in range(depth):
        split = {
            "feature": "a",
            "threshold": float(level),
            "left_node": 2 * level + 1,
            "right_node": 2 * level + 2,
        }
        nodes.append(
            {"node_no": 2 * level, "row_count": 10_000, "probability": 0.5, **split}
        )
        nodes.append(
            {
                "node_no": 2 * level + 1,
                "row_count": 1000 - level,
                "probability": level / depth,
            }
        )
    null_split = dict.fromkeys(("feature", "threshold", "left_node", "right_node"))
    return [{"tree_no": tree_no, **null_split, **node} for node in nodes]


def test_traverses_only_rows_outside_largest_leaves(monkeypatch):
    traversal_counts = []
    original_steps = trees._steps
    monkeypatch.setattr(
        trees,
        "_steps",
        lambda *args: traversal_counts.append(args[1].size) or original_steps(*args),
    )
    nodes = pa.Table.from_pylist(
        [node for tree_no in range(1, 41) for node in make_skewed_tree(tree_no, 80)]
    )
    features = np.column_stack([np.append(np.arange(80.0), np.nan), np.zeros(81)])
    probabilities, contributions = trees.walk_trees(
        features, trees.pack_trees(nodes, ("a", "b")), with_effects=True
    )
    assert probabilities == pytest.approx(np.arange(81) / 80)
    assert (
        contributions[:, 0] == pytest.approx(probabilities - 0.5)
        and not contributions[:, 1].any()
    )
    assert sum(traversal_counts) == 40 * (81 - 64)


def test_low_cardinality_batch_uses_one_lookup_and_matches_single_row_scores(
    monkeypatch,
):
    nodes = [
        {**node, "feature": node["feature"] and "ab"[tree_no % 2]}
        for tree_no in range(1, 41)
        for node in make_skewed_tree(tree_no, 80)
    ]
    packed_trees = trees.pack_trees(pa.Table.from_pylist(nodes), ("a", "b"))
    distinct_rows = np.array([[3.0, 70], [75, 5], [9, 9]])
    single_row_results = [
        trees.walk_trees(row[None], packed_trees, with_effects=True)
        for row in distinct_rows
    ]
    lookup_counts = set()
    original_lookup = trees._shortcut_numbers
    monkeypatch.setattr(
        trees,
        "_shortcut_numbers",
        lambda *args: lookup_counts.add(len(args[0])) or original_lookup(*args),
    )
    features = np.tile(distinct_rows, (6000, 1))
    probabilities, contributions = trees.walk_trees(
        features, packed_trees, with_effects=True
    )
    assert lookup_counts == {1}
    assert probabilities == pytest.approx(features.mean(axis=1) / 80)
    assert (probabilities == trees.walk_trees(features, packed_trees)[0]).all()
    for index, (probability, contribution) in enumerate(single_row_results):
        assert (probabilities[index::3] == probability).all() and (
            contributions[index::3] == contribution
        ).all()
