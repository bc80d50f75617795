"""Identify languages using one subword unigram model per language.

The subword pieces come from a fixed public vocabulary. Rather than tokenizing each word into a single segmentation,
the forward algorithm marginalizes over all possible segmentations. The piece probabilities are fitted by
expectation-maximization (EM) over the same lattice (Kudo, 2018).
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.scratch import materialize
from kinweave.llm.words import iter_text_blocks

UNDETERMINED_LANGUAGE = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 500
# Approximate bytes per lattice (words are never split), and the cap on cells (positions x languages) scored at once.
LATTICE_BYTES, LATTICE_CELLS = 1 << 17, 1 << 22
# Interpolation weights for smoothing each language with the mean of all languages and the uniform distribution.
POOLED_SHARE, UNIFORM_SHARE = 0.02, 0.001

# Nodes 0 to 255 are the single bytes. The child of ``node`` for ``byte`` is ``first_child[node] + rank[node, byte]``;
# a rank of 0 means no such child. ``node_piece_ids[node]`` is the ID of the piece ending at the node, or -1 if none.
Trie = tuple[np.ndarray, np.ndarray, np.ndarray]


class Lattice(NamedTuple):
    """Segmentation lattice for a batch of words, with one edge per piece occurrence.

    Each word has a *position* before each byte and one after the last.
    """

    first: np.ndarray
    last: np.ndarray
    # Byte offset of each position within its word.
    depth: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """The vocabulary trie and a probability matrix with one row per piece and one column per language."""

    languages: list[str]
    trie: Trie
    probabilities: np.ndarray


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read the pieces from a tiktoken rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
    ) as rank_file:
        return [base64.b64decode(line.split()[0]) for line in rank_file if line.strip()]


def _build_trie(vocabulary: list[bytes]) -> Trie:
    valid_pieces = {
        piece
        for piece in vocabulary
        if piece.lower().split() == [piece.removeprefix(b" ")]
    }
    pieces = valid_pieces | {bytes([byte]) for byte in range(256)}
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)},
        key=lambda p: (len(p), p),
    )
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    rank = np.zeros((len(nodes), 256), np.uint8)
    first_child = np.zeros(len(nodes), np.int64)
    for node, prefix in enumerate(prefixes[256:], 256):
        parent = nodes[prefix[:-1]]
        first_child[parent] = first_child[parent] or node - 1
        rank[parent, prefix[-1]] = node - first_child[parent]
    is_piece = np.array([prefix in pieces for prefix in prefixes])
    return rank, first_child, np.where(is_piece, is_piece.cumsum() - 1, -1)


def _iter_distinct_words(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """For each block, yield each token's text index, each token's dictionary index, and the dictionary of words."""
    for offset, block in iter_text_blocks(texts):
        tokens = pc.ascii_split_whitespace(pc.utf8_lower(block.fill_null("")))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens)
        yield offset + text_indices.filter(
            is_word
        ).to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def _build_lattices(
    words: pa.Array, trie: Trie
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Batch words by length and yield each batch's word indices and lattice. Each word is prefixed with a space."""
    rank, first_child, node_piece_ids = trie
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    length_order = np.argsort(lengths, kind="stable")
    batch_ids = lengths[length_order].cumsum() // LATTICE_BYTES
    for batch_indices in (
        np.split(length_order, np.flatnonzero(np.diff(batch_ids)) + 1)
        if len(words)
        else ()
    ):
        # No multi-byte piece contains a newline, so matches cannot cross word boundaries.
        joined_text = " " + "\n ".join(words.take(batch_indices).to_pylist()) + "\n"
        text_bytes = np.frombuffer(joined_text.encode(), np.uint8)
        sizes = lengths[batch_indices] + 2
        word_starts, edges = sizes.cumsum() - sizes, []
        starts = np.flatnonzero(text_bytes != ord("\n"))
        ends = starts + 1
        nodes = text_bytes[starts].astype(np.int64)
        while len(starts):
            piece_ids = node_piece_ids[nodes]
            edges.append(
                (
                    starts[piece_ids >= 0],
                    ends[piece_ids >= 0],
                    piece_ids[piece_ids >= 0],
                )
            )
            child_ranks = rank.ravel()[nodes * 256 + text_bytes[ends]]
            active = np.flatnonzero(child_ranks)
            starts = starts[active]
            ends = ends[active] + 1
            nodes = first_child[nodes[active]] + child_ranks[active]
        depth = np.arange(len(text_bytes)) - np.repeat(word_starts, sizes)
        yield batch_indices, Lattice(
            word_starts,
            word_starts + sizes - 1,
            depth,
            *map(np.concatenate, zip(*edges, strict=True)),
        )


def _compute_path_log_probs(
    lattice: Lattice, log_probabilities: np.ndarray, backward: bool = False
) -> np.ndarray:
    """Compute forward (prefix) or backward (suffix) log probabilities for each position and language.

    Sums over all segmentations in log space, so long words cannot underflow.
    """
    sources, targets = (
        (lattice.ends, lattice.starts) if backward else (lattice.starts, lattice.ends)
    )
    steps = lattice.depth[targets] * (-1 if backward else 1)
    order = np.argsort(steps * len(lattice.depth) + targets)
    sources = sources[order]
    targets = targets[order]
    pieces = lattice.pieces[order]
    group_starts = np.flatnonzero(np.diff(targets, prepend=-1))
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(targets))
    )
    step_starts = np.flatnonzero(
        np.diff(steps[order][group_starts], prepend=steps.min() - 1)
    ).tolist()
    bounds = np.append(group_starts, len(targets))
    log_sums = np.zeros((len(lattice.depth), log_probabilities.shape[1]))
    for start, end in zip(
        step_starts, [*step_starts[1:], len(group_starts)], strict=True
    ):
        edges = slice(bounds[start], bounds[end])
        group_offsets = group_starts[start:end] - bounds[start]
        path_scores = log_sums.take(sources[edges], axis=0) + log_probabilities.take(
            pieces[edges], axis=0
        )
        max_scores = np.maximum.reduceat(path_scores, group_offsets)
        scaled_probs = np.exp(
            path_scores - max_scores.take(group_ids[edges] - start, axis=0)
        )
        log_sums[targets[group_starts[start:end]]] = max_scores + np.log(
            np.add.reduceat(scaled_probs, group_offsets)
        )
    return log_sums


def _compute_log_likelihoods(
    texts: pa.Array, trie: Trie, probabilities: np.ndarray
) -> np.ndarray:
    """Return natural log-likelihoods with one row per text and one column per language."""
    num_languages = probabilities.shape[1]
    log_probabilities = np.log(probabilities)
    totals = np.zeros((num_languages, len(texts)))
    for text_indices, word_indices, words in _iter_distinct_words(texts):
        scores = np.zeros((num_languages, len(words)), np.float32)
        for batch_indices, lattice in _build_lattices(words, trie):
            chunk_size = max(LATTICE_CELLS // len(lattice.depth), 1)
            for start in range(0, num_languages, chunk_size):
                chunk_log_probs = np.ascontiguousarray(
                    log_probabilities[:, start : start + chunk_size]
                )
                scores[start : start + chunk_size, batch_indices] = (
                    _compute_path_log_probs(lattice, chunk_log_probs)[lattice.last].T
                )
        for language_id in range(num_languages):
            totals[language_id] += np.bincount(
                text_indices, scores[language_id][word_indices], len(texts)
            )
    return totals.T


def _compute_expected_counts(
    texts: pa.Array, trie: Trie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in the texts under one language's model (the E-step)."""
    counts = np.zeros(len(probabilities))
    log_probabilities = np.log(probabilities)
    for _, word_indices, words in _iter_distinct_words(texts):
        word_counts = np.bincount(word_indices, minlength=len(words))
        for batch_indices, lattice in _build_lattices(words, trie):
            log_alpha, log_beta = (
                _compute_path_log_probs(lattice, log_probabilities[:, None], backward)[
                    :, 0
                ]
                for backward in (False, True)
            )
            edge_words = lattice.first.searchsorted(lattice.starts, "right") - 1
            edge_log_probs = (
                log_alpha[lattice.starts]
                + log_probabilities[lattice.pieces]
                + log_beta[lattice.ends]
            )
            posteriors = np.exp(edge_log_probs - log_alpha[lattice.last][edge_words])
            counts += np.bincount(
                lattice.pieces,
                posteriors * word_counts[batch_indices][edge_words],
                len(counts),
            )
    return counts


def fit_language_models(
    docs: DataFrame,
    vocabulary: list[bytes],
    sample_docs: int = 1000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit piece probabilities for each ``lang`` on the full ``text`` of its documents.

    Texts are deduplicated within each language, and languages with more than ``sample_docs`` distinct texts are
    downsampled by hash to roughly that many. Rows with a null language or text are skipped. Empty input returns a
    model with no languages. More than 500 languages raises ``ValueError``, because every task holds the full
    probability matrix.
    """
    spark = docs.sparkSession
    labeled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select("lang", "text")
    doc_counts_df = labeled_df.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    doc_counts = dict(doc_counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    trie = _build_trie(vocabulary)
    piece_count = int(trie[2].max()) + 1
    probabilities = np.full((piece_count, len(languages)), 1 / piece_count)
    if not languages:
        return LanguageModels(languages, trie, probabilities)

    language_id_col = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast(
        "int"
    )
    sampling_moduli = F.lit([-(-doc_counts[lang] // sample_docs) for lang in languages])
    sampled_df = labeled_df.filter(
        F.pmod(F.xxhash64("text"), F.get(sampling_moduli, language_id_col)) == 0
    )
    train_df = materialize(
        sampled_df.select(language_id_col.alias("language"), "text").distinct()
    )
    broadcast_trie = spark.sparkContext.broadcast(trie)
    for _ in range(iterations):
        broadcast_probs = spark.sparkContext.broadcast(probabilities)

        def count_pieces(
            batches: Iterator[pa.RecordBatch], broadcast_probs=broadcast_probs
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language_id in batch["language"].unique().to_pylist():
                    texts = batch["text"].filter(
                        pc.equal(batch["language"], language_id)
                    )
                    counts = _compute_expected_counts(
                        texts,
                        broadcast_trie.value,
                        broadcast_probs.value[:, language_id].copy(),
                    )
                    piece_ids = np.flatnonzero(counts)
                    yield pa.record_batch(
                        {
                            "language": np.full(len(piece_ids), language_id),
                            "piece": piece_ids,
                            "n": counts[piece_ids],
                        }
                    )

        partial_counts_df = train_df.mapInArrow(
            count_pieces, "language long, piece long, n double"
        )
        totals = (
            partial_counts_df.groupBy("language", "piece")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.full_like(probabilities, 1e-12)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] += totals[
            "n"
        ].to_numpy()
        mle_probs = counts / counts.sum(axis=0)
        smoothing = (
            POOLED_SHARE * mle_probs.mean(axis=1, keepdims=True)
            + UNIFORM_SHARE / piece_count
        )
        probabilities = (1 - POOLED_SHARE - UNIFORM_SHARE) * mle_probs + smoothing
    return LanguageModels(languages, trie, probabilities)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or overwrite ``lang_pred`` (the predicted language) and ``score`` (its posterior under a uniform prior).

    Reads only ``text``, lowercased, and requires no shuffle. Texts and words are never truncated. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken by
    language name. Duplicate rows get the same prediction, and empty input returns an empty DataFrame.
    """
    if not models.languages:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED_LANGUAGE), "score": F.lit(0.0)}
        )
    labels = pa.array([*models.languages, UNDETERMINED_LANGUAGE])
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (models.trie, models.probabilities)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = _compute_log_likelihoods(texts, *broadcast_model.value)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        label_indices = np.where(is_valid, scores.argmax(axis=1), len(labels) - 1)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), pa.array(posterior * is_valid)],
            ["lang_pred", "score"],
        )

    prediction = predict(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Predict the language of every document using models fitted on a two-thirds training split."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    models = fit_language_models(
        docs.filter(~F.col("held_out")), read_vocabulary(vocabulary_path)
    )
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
