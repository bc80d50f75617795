"""Validated settings for record comparison and the random forest models."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EXHAUSTIVE = "exhaustive"
BLOCKED = "blocked"
MAX_TREE_DEPTH = 30


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        if getattr(settings, name) < 1:
            raise ValueError(f"{name} must be positive, got {getattr(settings, name)}")


@dataclass(frozen=True)
class ComparisonSettings:
    """Settings for candidate pair generation.

    Datasets of up to ``size_threshold`` records are compared exhaustively. Larger ones use blocking: blocks of
    ``min_block_size`` to ``max_block_size`` records are sorted, and records are compared when they share a sliding
    window of ``window_size`` ranks. Consecutive windows overlap by ``overlap`` ranks. Blocked pairs scoring below
    ``similarity_threshold`` are dropped. ``as_of`` is the reference date for computing ages.
    """

    size_threshold: int = 10_000
    min_block_size: int = 4
    max_block_size: int = 500
    window_size: int = 100
    overlap: int = 50
    similarity_threshold: float = 2.0
    as_of: date = field(default_factory=date.today)

    def __post_init__(self) -> None:
        if self.size_threshold < 0:
            raise ValueError(
                f"size_threshold must not be negative, got {self.size_threshold}"
            )
        _require_positive(self, "min_block_size", "max_block_size", "window_size")
        if self.overlap >= self.window_size:
            raise ValueError(
                f"overlap ({self.overlap}) must be below window_size ({self.window_size})"
            )

    @property
    def window_step(self) -> int:
        """The stride between consecutive windows, in ranks."""
        return self.window_size - self.overlap

    def strategy(self, record_count: int) -> str:
        """Return the comparison strategy for a dataset of this size."""
        return BLOCKED if record_count > self.size_threshold else EXHAUSTIVE


@dataclass(frozen=True)
class TextRange:
    """Inclusive bounds on an id or a block key, in code point order. ``None`` leaves that side unbounded."""

    lower: str | None = None
    upper: str | None = None

    def contains(self, column: str) -> Column:
        """Return a range predicate on ``column`` that Spark can push down to the scan."""
        predicate = F.lit(True)
        if self.lower is not None:
            predicate &= F.col(column) >= self.lower
        if self.upper is not None:
            predicate &= F.col(column) <= self.upper
        return predicate


UNBOUNDED_RANGE = TextRange()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters: tree count, features per split, minimum rows per leaf and maximum depth.

    Each feature has up to ``max_bins`` - 1 quantile split candidates. A class with more than ``max_class_rows``
    labelled rows is uniformly downsampled to at most roughly that many, then reweighted to its original size.
    """

    trees: int
    max_features: int
    min_leaf_rows: int
    max_depth: int = 15
    seed: int = 42
    max_bins: int = 64
    max_class_rows: int = 100_000

    def __post_init__(self) -> None:
        _require_positive(
            self,
            "trees",
            "max_features",
            "min_leaf_rows",
            "max_depth",
            "max_bins",
            "max_class_rows",
        )
        if self.max_depth > MAX_TREE_DEPTH:
            raise ValueError(
                f"Spark grows trees to a max_depth of {MAX_TREE_DEPTH}, got {self.max_depth}"
            )


# Tuned hyperparameters for each relationship.
FOREST_SETTINGS = {
    "father": ForestSettings(trees=700, max_features=9, min_leaf_rows=6),
    "mother": ForestSettings(trees=600, max_features=12, min_leaf_rows=4),
    "partner": ForestSettings(trees=500, max_features=6, min_leaf_rows=5),
    "sibling": ForestSettings(trees=500, max_features=4, min_leaf_rows=2),
    "twins": ForestSettings(trees=500, max_features=4, min_leaf_rows=5),
}


def validate_relationships(relationships: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``relationships`` is empty or contains duplicate or unsupported values."""
    for relationship in relationships:
        if relationship not in FOREST_SETTINGS:
            raise ValueError(
                f"unknown relationship {relationship!r}; expected one of {', '.join(FOREST_SETTINGS)}"
            )
    if not relationships or len(set(relationships)) < len(relationships):
        raise ValueError(
            f"expected one or more different relationships, got {list(relationships)}"
        )
