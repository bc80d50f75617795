"""Walk many rows down many decision trees at once, inside a task.

A feature matters to a forest only through which of the forest's own thresholds it exceeds. Each value is therefore
replaced by that count, its *level*.

Most rows end in one of a tree's 64 fullest leaves, its *shortcuts*. A table tells for each level of each feature which
shortcuts admit it, as the bits of one integer. The one bit that survives all features names the row's leaf, and only
a row without such a bit is walked down that tree. This is exact.

A node is one integer that holds its left child, the level that it tests and the feature. Adding a row's level to it
carries into the child's number just when the row goes right, so a step takes two lookups and no branch. A leaf is its
own child.
"""

import math
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# This code travels with the job, so executors need numpy and pyarrow but no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_BITS, LEVEL_BITS = 4, 24
# The tables of so many trees and the state of so many rows stay in the processor's cache.
TREES_PER_STEP, ROWS_PER_STEP = 32, 1024
# So do the nodes of so many trees, with the few of so many rows that have to be walked down them.
TREES_PER_WALK, ROWS_PER_WALK = 8, 16_384
MAX_SHORTCUTS = 64
# Features with few levels share a table of at most so many combinations.
SHARED_TABLE_ROWS = 512
# More tables are merged for the rows at hand, as long as so many of those share a combination on average.
ROWS_PER_COMBINATION = 16

# The features of each table, the tables of each step, and for every tree the leaf and the effects of each shortcut.
# The slot after a tree's shortcuts holds its root.
Shortcuts = tuple[list[list[int]], list[list[np.ndarray]], np.ndarray, np.ndarray]
# The sorted thresholds of each feature, the nodes, their probabilities, the roots, the greatest depth and shortcuts.
PackedTrees = tuple[
    list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, int, Shortcuts
]


def pack_trees(nodes: pa.Table, features: tuple[str, ...]) -> PackedTrees:
    """Lay out a table of tree nodes so that the two children of every node are neighbours."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    links = nodes.select(["tree_no", "node_no", "left_node", "right_node"]).columns
    tree, number, left, right = (
        column.fill_null(-1).to_numpy().astype(np.int64) for column in links
    )
    feature = pc.index_in(nodes["feature"], pa.array(features)).fill_null(-1).to_numpy()
    threshold = nodes["threshold"].to_numpy()
    key = tree << 32 | number
    thresholds = []
    level = np.full(len(key), (1 << LEVEL_BITS) - 1)
    for column in range(len(features)):
        own, level[feature == column] = np.unique(
            threshold[feature == column], return_inverse=True
        )
        thresholds.append(own)

    inner = np.flatnonzero(left >= 0)
    roots = np.flatnonzero(number == 0)
    children = np.searchsorted(
        key, tree[inner, None] << 32 | np.column_stack([left[inner], right[inner]])
    )
    order = np.concatenate([roots, children.ravel()])
    place = np.argsort(order)
    first_child = place.copy()
    first_child[inner] = place[children[:, 0]]
    packed = (
        first_child << LEVEL_BITS | ((1 << LEVEL_BITS) - 1 - level)
    ) << FEATURE_BITS | np.maximum(feature, 0)

    depth, frontier = 0, roots
    while len(
        frontier := children[
            np.searchsorted(inner, frontier[left[frontier] >= 0])
        ].ravel()
    ):
        depth += 1
    probabilities = nodes["probability"].to_numpy()[order]
    sizes = [len(own) + 1 for own in thresholds]

    leaves = np.flatnonzero(left < 0)
    leaves = leaves[np.lexsort((-nodes["row_count"].to_numpy()[leaves], tree[leaves]))]
    tree_of = tree[roots].searchsorted(tree[leaves])
    rank = np.arange(len(leaves)) - tree_of.searchsorted(tree_of)
    ends = np.repeat(place[roots, None], MAX_SHORTCUTS + 1, axis=1)
    fullest = rank < MAX_SHORTCUTS
    ends[tree_of[fullest], rank[fullest]] = place[leaves[fullest]]
    parents = np.concatenate([place[roots], place[inner].repeat(2)])
    shortcuts = _build_shortcuts(
        ends, parents, feature[order], level[order], probabilities, sizes
    )
    return (
        thresholds,
        packed[order],
        probabilities,
        np.arange(len(roots)),
        depth,
        shortcuts,
    )


def _build_shortcuts(
    ends: np.ndarray,
    parents: np.ndarray,
    feature: np.ndarray,
    level: np.ndarray,
    probabilities: np.ndarray,
    sizes: list[int],
) -> Shortcuts:
    """Climb from the ``ends`` to their roots, gathering the levels that lead to each and the effects on the way."""
    trees, at = len(ends), ends.flatten()
    lowest, effects = np.zeros((len(at), len(sizes)), np.int64), np.zeros(
        (len(at), len(sizes))
    )
    # A slot that holds a root admits no level.
    highest = np.where(at[:, None] < trees, -1, sizes)
    while len(slots := np.flatnonzero(at >= trees)):
        child = at[slots]
        at[slots] = parent = parents[child]
        cell = (slots, feature[parent])
        is_right = (child - trees) % 2 == 1
        lowest[cell] = np.maximum(
            lowest[cell], np.where(is_right, level[parent] + 1, 0)
        )
        highest[cell] = np.where(
            is_right, highest[cell], np.minimum(highest[cell], level[parent])
        )
        effects[cell] += probabilities[child] - probabilities[parent]

    groups: list[list[int]] = [[]]
    for column in np.argsort(sizes).tolist():
        if (
            groups[-1]
            and math.prod(sizes[own] for own in groups[-1]) * sizes[column]
            > SHARED_TABLE_ROWS
        ):
            groups.append([])
        groups[-1].append(column)
    lowest, highest = (
        bounds.reshape(*ends.shape, -1)[:, :MAX_SHORTCUTS]
        for bounds in (lowest, highest)
    )

    def table(group: list[int], step: slice) -> np.ndarray:
        bits = ~np.zeros((1, len(ends[step])), np.uint64)
        for column in group:
            levels = np.arange(sizes[column])[:, None, None]
            admitted = (lowest[step, :, column] <= levels) & (
                levels <= highest[step, :, column]
            )
            bits = (
                bits[:, None]
                & np.packbits(admitted, axis=2, bitorder="little").view("<u8")[..., 0]
            )
            bits = bits.reshape(-1, bits.shape[2])
        return bits

    steps = [
        slice(first, first + TREES_PER_STEP)
        for first in range(0, trees, TREES_PER_STEP)
    ]
    return (
        groups,
        [[table(group, step) for group in groups] for step in steps],
        ends.ravel(),
        effects,
    )


def to_feature_matrix(features: tuple[pa.Array, ...]) -> np.ndarray:
    """The feature columns side by side. A null is greater than every threshold."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in features]
    )


def _steps(
    cells: np.ndarray,
    row_starts: np.ndarray,
    reached: np.ndarray,
    nodes: np.ndarray,
    depth: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Level by level, for each walk of a row down a tree: the cell that is tested, and the node that it leads to."""
    for _ in range(depth):
        node = nodes.take(reached, mode="wrap")
        tested = node & ((1 << FEATURE_BITS) - 1)
        tested += row_starts
        node += cells.take(tested, mode="wrap")
        reached = np.right_shift(node, FEATURE_BITS + LEVEL_BITS, out=node)
        yield tested, reached


def _merge_tables(
    combinations: list[np.ndarray],
) -> list[tuple[dict[int, np.ndarray], np.ndarray]]:
    """Runs of tables in which the rows have few combinations: the entries of those in each table, and each row's."""
    runs = []
    members = []
    numbers = np.zeros_like(combinations[0])
    examples = None
    for table, own in enumerate(combinations):
        _, *merged = np.unique(
            own * len(own) + numbers, return_index=True, return_inverse=True
        )
        if members and len(merged[0]) * ROWS_PER_COMBINATION > len(own):
            runs.append((members, examples, numbers))
            members, (_, *merged) = [], np.unique(
                own, return_index=True, return_inverse=True
            )
        members, (examples, numbers) = [*members, table], merged
    runs.append((members, examples, numbers))
    return [
        ({table: combinations[table][rows] for table in tables}, own)
        for tables, rows, own in runs
    ]


def _shortcut_numbers(
    tables: list[np.ndarray], combinations: list[np.ndarray]
) -> np.ndarray:
    """For each tree of a step and each row, the shortcut that admits all its levels, or else ``SHORTCUTS``."""
    numbers = np.empty((tables[0].shape[1], len(combinations[0])), np.uint8)
    for first_row in range(0, numbers.shape[1], ROWS_PER_STEP):
        rows = slice(first_row, first_row + ROWS_PER_STEP)
        bits = tables[0].take(combinations[0][rows], axis=0, mode="wrap")
        for table, own in zip(tables[1:], combinations[1:], strict=True):
            bits &= table.take(own[rows], axis=0, mode="wrap")
        bits -= np.uint64(1)
        numbers[:, rows] = np.bitwise_count(bits).T
    return numbers


def _find_shortcuts(
    levels: np.ndarray, trees: PackedTrees
) -> Iterator[tuple[int, np.ndarray]]:
    """For each step, its first tree and its ``_shortcut_numbers``."""
    thresholds, *_, (groups, tables, _, _) = trees
    sizes = np.array([len(own) + 1 for own in thresholds])
    runs = _merge_tables(
        [np.ravel_multi_index(levels.T[own], sizes[own]) for own in groups]
    )
    for step, own in enumerate(tables):
        merged = [
            reduce(
                np.bitwise_and, (own[at].take(used, axis=0) for at, used in run.items())
            )
            for run, _ in runs
        ]
        yield step * TREES_PER_STEP, _shortcut_numbers(
            merged, [combination for _, combination in runs]
        )


def _accumulate_votes(
    cells: np.ndarray,
    numbers: np.ndarray,
    first_tree: int,
    trees: PackedTrees,
    votes: np.ndarray,
) -> None:
    """Add the probabilities of the leaves that the rows reach in the trees of one step."""
    _, nodes, probabilities, _, depth, (_, _, ends, _) = trees
    for first in range(0, len(numbers), TREES_PER_WALK):
        few, offset = numbers[first : first + TREES_PER_WALK], first_tree + first
        missed = [np.flatnonzero(own == MAX_SHORTCUTS) for own in few]
        counts = [len(own) for own in missed]
        reached = np.arange(offset, offset + len(few)).repeat(counts)
        for _, below in _steps(
            cells.ravel(),
            np.concatenate(missed) * cells.shape[1],
            reached,
            nodes,
            depth,
        ):
            reached = below
        walked = probabilities.take(reached, mode="wrap")
        for tree, (start, stop) in enumerate(pairwise(np.cumsum([0, *counts]))):
            leaves = probabilities.take(
                ends.reshape(-1, MAX_SHORTCUTS + 1)[offset + tree]
            ).take(few[tree], mode="wrap")
            leaves[missed[tree]] = walked[start:stop]
            votes += leaves


def _accumulate_contributions(
    cells: np.ndarray,
    numbers: np.ndarray,
    first_tree: int,
    trees: PackedTrees,
    votes: np.ndarray,
    effects: np.ndarray,
) -> None:
    """Like ``_add_votes``, and add the changes of probability on the way to those leaves to the tested features."""
    _, nodes, probabilities, roots, depth, (_, _, ends, end_effects) = trees
    first_slots = roots[first_tree : first_tree + len(numbers)] * (MAX_SHORTCUTS + 1)
    shortcuts = [
        (probabilities[ends[at : at + MAX_SHORTCUTS + 1]], end_effects[at:])
        for at in first_slots
    ]
    for first_row in range(0, len(cells), ROWS_PER_STEP):
        rows = slice(first_row, first_row + ROWS_PER_STEP)
        own_votes = votes[rows]
        own_effects = effects[rows]
        walks = np.flatnonzero(numbers[:, rows] == MAX_SHORTCUTS)
        tree = walks // len(own_votes)
        row = walks - tree * len(own_votes)
        reached = tree + first_tree
        walked = probabilities.take(reached, mode="wrap")
        for tested, below in _steps(
            cells[rows].ravel(), row * cells.shape[1], reached, nodes, depth
        ):
            above = walked
            walked = probabilities.take(below, mode="wrap")
            own_effects += np.bincount(
                tested, walked - above, own_effects.size
            ).reshape(own_effects.shape)
        bounds = pairwise(tree.searchsorted(np.arange(len(numbers) + 1)).tolist())
        for own, (chances, changes), (start, stop) in zip(
            numbers[:, rows], shortcuts, bounds, strict=True
        ):
            leaves = chances.take(own, mode="wrap")
            leaves[row[start:stop]] = walked[start:stop]
            own_votes += leaves
            own_effects += changes.take(own, axis=0, mode="wrap")


def walk_trees(
    values: np.ndarray, trees: PackedTrees, with_effects: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's mean leaf probability and, on request, the mean change of probability at the tests of each feature.

    The trees are added up one by one, so a row's result does not depend on the rows around it.
    """
    thresholds, _, _, roots, *_ = trees
    levels = np.column_stack(
        [
            own.searchsorted(column)
            for own, column in zip(thresholds, values.T, strict=True)
        ]
    )
    votes = np.zeros(len(levels))
    effects = np.zeros((len(levels), len(thresholds) if with_effects else 0))
    for first_row in range(0, len(levels), ROWS_PER_WALK):
        rows = slice(first_row, first_row + ROWS_PER_WALK)
        cells = levels[rows] << FEATURE_BITS
        for first_tree, numbers in _find_shortcuts(levels[rows], trees):
            if with_effects:
                _accumulate_contributions(
                    cells, numbers, first_tree, trees, votes[rows], effects[rows]
                )
            else:
                _accumulate_votes(cells, numbers, first_tree, trees, votes[rows])
    return votes / len(roots), effects / len(roots)
