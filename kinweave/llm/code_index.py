"""Multi-index hashing of binary codes, stored as a Spark table and probed with equi-joins on its buckets.

Each distinct code is indexed in m hash tables, each keyed by a different substring. If a query probes table t with up
to (radius - t) // m bit flips, any code it misses is outside the Hamming radius. Substring length grows with the number
of codes to keep chance collisions rare; buckets that are still skewed are handled by a tiled join.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.distributed.skew import broadcast_or_tiled_join, tiled_join

# A code is stored in the low bits of these columns.
WORDS = ("word_0", "word_1", "word_2")
WORD_BITS = 48
CODE_BITS = len(WORDS) * WORD_BITS
CODES_PER_BUCKET = 32
MAX_SUBSTRING_BITS, MAX_SUBSTRINGS_IN_WORD = 24, 4
# Probing more than this fraction of the buckets costs more than scanning every cell.
MAX_PROBE_FRACTION = 0.5

_OTHER_WORDS = tuple(f"other_{name}" for name in WORDS)
_SEARCH_KEYS = ["query_id", "band"]


def _xor_code_words() -> list[Column]:
    return [
        F.col(left).bitwiseXOR(F.col(right))
        for left, right in zip(WORDS, _OTHER_WORDS, strict=True)
    ]


def _hamming_distance() -> Column:
    return sum(F.bit_count(word) for word in _xor_code_words())


@dataclass(frozen=True)
class CodeIndex:
    """An index of the distinct ``codes`` in each ``band``, keyed by substrings of length ``bits``.

    Each code has a ``cell`` and a row count, ``rows``. Queries must have ``query_id``, the ``band`` to search and the
    code's word columns. No column may be null.
    """

    codes: DataFrame
    bits: int

    @classmethod
    def build(cls, df: DataFrame) -> "CodeIndex":
        """Index every row, deduplicating identical codes into one entry so duplicates do not skew a bucket."""
        codes = materialize(
            df.groupBy("band", "cell", *WORDS).agg(F.count("*").alias("rows"))
        )
        return cls(
            codes,
            min(
                round(math.log2(max(codes.count() / CODES_PER_BUCKET, 2))),
                MAX_SUBSTRING_BITS,
            ),
        )

    @property
    def tables(self) -> int:
        return len(WORDS) * min(WORD_BITS // self.bits, MAX_SUBSTRINGS_IN_WORD)

    @property
    def reach(self) -> int:
        """The largest radius for which probing stays within ``MAX_PROBE_FRACTION``."""
        probe_counts = accumulate(
            math.comb(self.bits, radius // self.tables)
            for radius in range(CODE_BITS + 1)
        )
        return (
            sum(count <= MAX_PROBE_FRACTION * 2**self.bits for count in probe_counts)
            - 1
        )

    def with_radius(self, queries: DataFrame, k: int, margin: int) -> DataFrame:
        """Add a ``radius`` that exceeds the distance to the query's k-th nearest neighbour by at least ``margin``.

        The distance is estimated from the codes that share a substring with the query. If there are too few of them,
        the radius covers all codes.
        """
        matched_tables = [
            F.when(diff == 0, table)
            for table, diff in enumerate(self._substrings(_xor_code_words()))
        ]
        histogram = (
            self.probe(
                queries.withColumn("radius", F.lit(self.tables - 1)),
                widest=self.tables - 1,
            )
            .filter(F.coalesce(*matched_tables) == F.col("table"))
            .groupBy(*_SEARCH_KEYS, _hamming_distance().alias("distance"))
            .agg(F.sum("rows").alias("rows"))
            .withColumn(
                "as_near",
                F.sum("rows").over(
                    Window.partitionBy(*_SEARCH_KEYS).orderBy("distance")
                ),
            )
        )
        kth_distances = (
            histogram.filter(F.col("as_near") >= k)
            .groupBy(*_SEARCH_KEYS)
            .agg(F.min("distance").alias("kth"))
        )
        radius = F.least(F.col("kth") + margin, F.lit(CODE_BITS))
        return queries.join(kth_distances, _SEARCH_KEYS, "left").select(
            *queries.columns, radius.alias("radius")
        )

    def cells_within(self, queries: DataFrame) -> DataFrame:
        """Return the ``cells`` with a code within ``radius`` for each ``query_id`` and ``band`` that has a match."""
        max_radius = queries.agg(F.coalesce(F.max("radius"), F.lit(0))).first()[0]
        matches = self.probe(queries, max_radius).filter(
            _hamming_distance() <= F.col("radius")
        )
        return matches.groupBy(*_SEARCH_KEYS).agg(F.collect_set("cell").alias("cells"))

    def probe(self, queries: DataFrame, widest: int) -> DataFrame:
        """Join each query to the entries of the buckets within its ``radius``, which must not exceed ``widest``."""
        max_flips = F.floor((F.col("radius") - F.col("table")) / self.tables).cast(
            "int"
        )
        probes = queries.select(
            *_SEARCH_KEYS, *WORDS, "radius", self._buckets(WORDS)
        ).filter(max_flips >= 0)
        if widest >= self.tables:
            masks = queries.sparkSession.range(1 << self.bits).select(
                "id", F.bit_count("id").alias("flips")
            )
            masks = masks.filter(F.col("flips") <= widest // self.tables)
            with_flips = probes.withColumn(
                "flips", F.explode(F.sequence(F.lit(0), max_flips))
            )
            with_masks = broadcast_or_tiled_join(with_flips, masks, ["flips"])
            probes = with_masks.withColumn(
                "bucket", F.col("bucket").bitwiseXOR(F.col("id"))
            ).select(*probes.columns)
        entries = self.codes.withColumnsRenamed(
            dict(zip(WORDS, _OTHER_WORDS, strict=True))
        )
        return tiled_join(
            probes,
            entries.select("*", self._buckets(_OTHER_WORDS)),
            ["band", "table", "bucket"],
        )

    def _substrings(self, words: list[Column]) -> list[Column]:
        offsets = range(0, WORD_BITS, WORD_BITS * len(WORDS) // self.tables)
        return [
            F.shiftright(word, offset).bitwiseAND((1 << self.bits) - 1)
            for word in words
            for offset in offsets
        ]

    def _buckets(self, word_cols: tuple[str, ...]) -> Column:
        return F.posexplode(
            F.array(*self._substrings([F.col(name) for name in word_cols]))
        ).alias("table", "bucket")
