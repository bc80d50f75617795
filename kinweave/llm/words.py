"""Text utilities shared by the operators: content digests and 64-bit word and shingle hashes.

Words are split on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of text or bytes. Weaker hashes have published collisions that appear in web crawls."""
    return F.unhex(F.sha2(text, 256))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start index, slice)`` for blocks of whole texts totaling about ``block_bytes``, to bound memory use."""
    block_ids = (
        pc.binary_length(texts).fill_null(0).to_numpy().cumsum(dtype=np.int64)
        // block_bytes
    )
    for start, count in zip(
        *np.unique(block_ids, return_index=True, return_counts=True)[1:], strict=True
    ):
        yield int(start), texts.slice(start, count)


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hash each word of a UTF-8 text, in order. Null input returns an empty array."""
    words = text.lower().split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive words, in order. Shorter input returns an empty array."""
    count = max(len(words) - width + 1, 0)
    shingles = words[:count].copy()
    for offset in range(1, width):
        shingles ^= shingles >> np.uint64(29)
        shingles *= _HASH_MULTIPLIER
        shingles += words[offset : offset + count]
    return shingles
