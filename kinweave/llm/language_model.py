"""Score texts with a hidden Markov model (HMM) trained by the Baum-Welch algorithm.

Each text is tokenized into words followed by an end token. A hidden state emits a *symbol*: ``END``, one of the most
frequent words, or ``RARE``, in which case it then selects a specific rare word. The symbol set is bounded, so it is
broadcast. The rare word table grows with the corpus, so it is joined instead; each rare word has its own expected
count in every state. Rare word emissions are tied during training, then estimated individually in a final pass of the
same algorithm. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinweave.distributed.scratch import discarding_scratch, materialize
from kinweave.llm.words import iter_text_blocks
from kinweave.session import get_task_count

END, RARE, FIRST_WORD = 0, 1, 2
# Additive smoothing, applied to every token and to one extra token representing all out-of-vocabulary words.
SMOOTHING = 0.1
MIN_FREQUENT_COUNT = 4
# Total pseudocount added to each state's emissions, following the corpus unigram distribution.
PRIOR_TOKENS = 2000
# Tokens per chunk, and approximate tokens per vectorized batch of similar-length chunks.
PIECE_TOKENS, TOKENS_IN_STEP = 1 << 8, 1 << 19
# Stitching chunks together costs more than processing them, so only split sequences longer than this many chunks.
MAX_UNSPLIT_CHUNKS = 16
TOKENISED_BYTES = 2 << 20
COUNTED_SYMBOL_BYTES = 5 << 20
SCORED_BLOCK_BYTES = 8 << 20
WORDS_PER_BATCH = 1 << 16
# Quantization levels for a rare word's distribution over states, stored as one byte per state.
AFFINITY_QUANTIZATION_STEPS = 127

# Start, transition (from row to column) and emission (state by symbol) probabilities. Emissions are looked up by
# symbol, which is fastest in column-major order.
HmmParams = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted HMM language model.

    ``frequent`` holds the sorted words that have their own symbol. ``rare_words`` has the ``count`` of every other
    ``word``. A state that emits ``RARE`` selects a word in proportion to its smoothed count times its ``affinity`` to
    the state. ``usual_affinity`` is the default for unseen words, and ``rare_totals`` holds the per-state
    normalization constants.
    """

    rare_words: DataFrame
    usual_affinity: np.ndarray
    rare_totals: np.ndarray
    distinct_tokens: int
    frequent: np.ndarray
    symbol_counts: np.ndarray
    chain: HmmParams


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them (flattened), and the word count of each text."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).fill_null(b"").view(pa.string()))
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.view(pa.binary()).filter(is_word).dictionary_encode()
    word_bytes = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    ).view(np.int64)
    return (
        word_hashes,
        encoded.indices.to_numpy(),
        np.diff(np.append(0, is_word.cumsum())[tokens.offsets.to_numpy()]),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = (
            _tokenize(block)
            for _, block in iter_text_blocks(batch["text"], TOKENISED_BYTES)
        )
        block_counts = [
            (words, np.bincount(word_indices, minlength=len(words)))
            for words, word_indices, _ in blocks
        ]
        words, counts = map(np.concatenate, zip(*block_counts, strict=True))
        distinct_words, word_indices = np.unique(words, return_inverse=True)
        yield pa.record_batch(
            {
                "word": distinct_words,
                "count": np.bincount(word_indices, counts).astype(np.int64),
            }
        )


def _words_to_symbols(words: np.ndarray, frequent_hashes: np.ndarray) -> np.ndarray:
    indices = (
        pc.index_in(words, pa.array(frequent_hashes, pa.int64()))
        .fill_null(RARE - FIRST_WORD)
        .to_numpy()
    )
    return (indices + FIRST_WORD).astype(np.uint16)


def _pack_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pack flat values into a binary array, using ``ends`` as the exclusive end offset of each row."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_rows(
    rows: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into a flat array of values and the number of values in each row."""
    values = np.frombuffer(b"".join(rows.to_pylist()), dtype)
    return values, pc.binary_length(rows).to_numpy().astype(np.int64) // values.itemsize


def _encode_texts(texts: pa.Array, frequent_hashes: np.ndarray) -> pa.RecordBatch:
    """Encode each text as its ``symbols``, including ``END``, and the hashes of its ``rare`` words."""
    words, word_indices, counts = _tokenize(texts)
    symbols = _words_to_symbols(words, frequent_hashes)[word_indices]
    ends = counts.cumsum()
    rare_positions = np.flatnonzero(symbols == RARE)
    return pa.record_batch(
        {
            "symbols": _pack_rows(np.insert(symbols, ends, END), (counts + 1).cumsum()),
            "rare": _pack_rows(
                words[word_indices[rare_positions]], rare_positions.searchsorted(ends)
            ),
        }
    )


def _encode_with_rare_symbols(
    texts: pa.Array, frequent_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts with one extra symbol per rare word; return flat symbols, text lengths and sorted rare words."""
    rare_offset = FIRST_WORD + len(frequent_hashes)
    symbols = []
    lengths = []
    rare_hashes = []
    for _, block in iter_text_blocks(texts, TOKENISED_BYTES):
        words, word_indices, counts = _tokenize(block)
        block_symbols = _words_to_symbols(words, frequent_hashes).astype(np.int32)
        block_rare, ranks = np.unique(words[block_symbols == RARE], return_inverse=True)
        block_symbols[block_symbols == RARE] = rare_offset + ranks
        symbols.append(np.insert(block_symbols[word_indices], counts.cumsum(), END))
        lengths.append(counts + 1)
        rare_hashes.append(block_rare)
    # return_counts forces NumPy to sort, which is faster and uses less memory than its hash-based implementation.
    distinct_rare = np.unique(np.concatenate(rare_hashes), return_counts=True)[0]
    for block_symbols, block_rare in zip(symbols, rare_hashes, strict=True):
        block_symbols[:] = np.append(
            np.arange(rare_offset),
            rare_offset + np.searchsorted(distinct_rare, block_rare),
        )[block_symbols]
    return np.concatenate(symbols), np.concatenate(lengths), distinct_rare


def _add_rare_word_emissions(hmm: HmmParams, word_weights: np.ndarray) -> HmmParams:
    """Append rare word emission columns, computed as each state's ``RARE`` probability times ``word_weights``."""
    start, transition, emission = hmm
    extended = np.empty(
        (len(emission), emission.shape[1] + word_weights.shape[1]),
        emission.dtype,
        order="F",
    )
    extended[:, : emission.shape[1]] = emission
    np.multiply(emission[:, [RARE]], word_weights, out=extended[:, emission.shape[1] :])
    return start, transition, extended


def _add_emissions_from_counts(
    hmm: HmmParams, affinity: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> HmmParams:
    """Extend the HMM with one symbol per rare word, weighted as described in ``LanguageModel``."""
    extended_hmm = _add_rare_word_emissions(hmm, affinity.T)
    rare_emissions = extended_hmm[2][:, hmm[2].shape[1] :]
    rare_emissions /= totals[:, None]
    rare_emissions *= counts + SMOOTHING
    return extended_hmm


@dataclass(frozen=True)
class _SequenceChunks:
    """Unsplit sequences and chunks of up to ``PIECE_TOKENS`` tokens, longest first, with their boundary messages.

    Column i of ``entering`` is the distribution of chunk i's first state given all earlier symbols. For a chunk that
    ``continues``, column i of ``ahead`` is proportional to the probability of all later symbols given the next state.
    """

    sequence: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    opens: np.ndarray
    continues: np.ndarray
    entering: np.ndarray
    ahead: np.ndarray


def _iter_active_counts(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over time steps and the number of chunks active at each. ``lengths`` must be in descending order."""
    return enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
    )


def _lookup_emissions(emission: np.ndarray, observations: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(emission.T.take(observations, axis=0).T)


def _compute_transfer_matrices(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hmm: HmmParams
) -> np.ndarray:
    """Compute P(symbols, next state | first state) for each chunk, up to a scale factor. Rows index the next state."""
    _, transition, emission = hmm
    order = np.argsort(-lengths)
    num_states = len(transition)
    starts = starts[order]
    matrices = np.repeat(
        np.eye(num_states, dtype=emission.dtype)[:, :, None], len(order), axis=2
    )
    for step, num_active in _iter_active_counts(lengths[order]):
        active = matrices[:, :, :num_active]
        emission_probs = _lookup_emissions(
            emission, symbols.take(starts[:num_active] + step)
        )
        emission_probs /= (active.sum(axis=1) * emission_probs).sum(axis=0)
        active[:] = (
            transition.T @ (active * emission_probs[:, None]).reshape(num_states, -1)
        ).reshape(active.shape)
    return matrices.transpose(2, 0, 1)[np.argsort(order)]


def _chunk_sequences(
    symbols: np.ndarray, lengths: np.ndarray, hmm: HmmParams
) -> _SequenceChunks:
    """Split long sequences into chunks for vectorized processing. Boundary messages are exact, so results are unchanged."""
    chunk_counts = np.where(
        lengths > MAX_UNSPLIT_CHUNKS * PIECE_TOKENS, -(-lengths // PIECE_TOKENS), 1
    )
    sequence_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    offsets = (
        np.arange(len(sequence_ids))
        - (chunk_counts.cumsum() - chunk_counts)[sequence_ids]
    ) * PIECE_TOKENS
    starts = (lengths.cumsum() - lengths)[sequence_ids] + offsets
    remaining = lengths[sequence_ids] - offsets
    is_split = chunk_counts[sequence_ids] > 1
    has_next = is_split & (remaining > PIECE_TOKENS)
    split_indices = np.flatnonzero(is_split)
    sizes = np.where(has_next, PIECE_TOKENS, remaining)
    transfer_matrices = dict(
        zip(
            split_indices,
            _compute_transfer_matrices(
                symbols, starts[split_indices], sizes[split_indices], hmm
            ),
            strict=True,
        )
    )
    forward_msgs = np.repeat(hmm[0][:, None], len(sequence_ids), axis=1)
    backward_msgs = np.ones_like(forward_msgs)
    for chunk in np.flatnonzero(has_next):
        forward_msgs[:, chunk + 1] = _normalize(
            transfer_matrices[chunk] @ forward_msgs[:, chunk]
        )
    for chunk in np.flatnonzero(has_next)[::-1]:
        backward_msgs[:, chunk] = _normalize(
            backward_msgs[:, chunk + 1] @ transfer_matrices[chunk + 1]
        )
    order = np.lexsort((~has_next, -sizes))
    return _SequenceChunks(
        *(
            field[..., order]
            for field in (
                sequence_ids,
                starts,
                sizes,
                offsets == 0,
                has_next,
                forward_msgs,
                backward_msgs,
            )
        )
    )


def _forward(
    symbols: np.ndarray, chunks: _SequenceChunks, chunk_slice: slice, hmm: HmmParams
) -> Iterator[tuple]:
    """Run the scaled forward algorithm over a slice of the chunks.

    At each step, yields the active chunks' observed symbols, their emission probabilities, the filtered state
    probabilities (given all symbols so far), and the scale factors (each symbol's probability given the earlier ones).
    """
    _, transition, emission = hmm
    starts = chunks.starts[chunk_slice]
    predicted = chunks.entering[:, chunk_slice]
    for step, num_active in _iter_active_counts(chunks.lengths[chunk_slice]):
        observations = symbols.take(starts[:num_active] + step)
        emission_probs = _lookup_emissions(emission, observations)
        filtered = predicted[:, :num_active] * emission_probs
        scale = filtered.sum(axis=0)
        filtered /= scale
        yield observations, emission_probs, filtered, scale
        predicted = transition.T @ filtered


def compute_log10_likelihoods(
    symbols: np.ndarray, lengths: np.ndarray, hmm: HmmParams
) -> np.ndarray:
    """Compute the exact log10 likelihood of each sequence, marginalized over all state paths."""
    hmm = (*hmm[:2], np.asfortranarray(hmm[2]))
    chunks = _chunk_sequences(symbols, lengths, hmm)
    totals = np.zeros(len(chunks.starts))
    for *_, scale in _forward(symbols, chunks, slice(None), hmm):
        totals[: len(scale)] += np.log10(scale)
    return np.bincount(chunks.sequence, totals, len(lengths))


def compute_expected_counts(
    symbols: np.ndarray, lengths: np.ndarray, hmm: HmmParams
) -> HmmParams:
    """Compute expected start, transition and emission counts using the forward-backward algorithm."""
    start_counts, transition_counts = (np.zeros(param.shape) for param in hmm[:2])
    emission_counts, hmm = np.zeros(hmm[2].shape, hmm[2].dtype), (
        *hmm[:2],
        np.asfortranarray(hmm[2]),
    )
    transition = hmm[1]
    chunks = _chunk_sequences(symbols, lengths, hmm)
    batch_ids = (chunks.lengths.cumsum() - chunks.lengths) // TOKENS_IN_STEP
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(batch_ids)]
    ):
        chunk_slice = slice(start, end)
        backward_msgs = chunks.ahead[:, :0]
        forward_steps = list(_forward(symbols, chunks, chunk_slice, hmm))
        observations = []
        posteriors = []
        while forward_steps:
            step_symbols, emission_probs, filtered, scale = forward_steps.pop()
            if len(forward_steps) == PIECE_TOKENS - 1:
                # Among the chunks that end at this step, those with a successor are sorted first.
                boundary_msgs = chunks.ahead[:, chunk_slice][
                    :, chunks.continues[chunk_slice]
                ]
                predicted = (
                    transition.T
                    @ filtered[:, backward_msgs.shape[1] :][:, : boundary_msgs.shape[1]]
                )
                backward_msgs = np.hstack(
                    [
                        backward_msgs,
                        boundary_msgs / (boundary_msgs * predicted).sum(axis=0),
                    ]
                )
            num_continuing = backward_msgs.shape[1]
            beta = transition @ backward_msgs
            transition_counts += filtered[:, :num_continuing] @ backward_msgs.T
            filtered[:, :num_continuing] *= beta
            emission_probs[:, :num_continuing] *= beta
            backward_msgs = np.divide(emission_probs, scale, out=emission_probs)
            observations.append(step_symbols)
            posteriors.append(filtered)
        start_counts += posteriors[-1][:, chunks.opens[chunk_slice]].sum(axis=1)
        observations = np.concatenate(observations, dtype=np.intp)
        posteriors = np.concatenate(posteriors, axis=1)
        for counts, state_posteriors in zip(emission_counts, posteriors, strict=True):
            counts += np.bincount(observations, state_posteriors, len(counts))
    return start_counts, transition_counts * transition, emission_counts


def _compute_partition_counts(
    batches: Iterator[pa.RecordBatch], shared_chain: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected counts by state: row 0 for starts, then one per source state, then one per symbol."""
    hmm, total_counts = (
        tuple(param.astype(np.float32) for param in shared_chain.value),
        None,
    )
    for batch in batches:
        counts = compute_expected_counts(
            *_unpack_rows(batch["symbols"], np.uint16), hmm
        )
        total_counts = np.vstack([counts[0], counts[1], counts[2].T]) + (
            0 if total_counts is None else total_counts
        )
    if total_counts is not None:
        nonzero_rows = np.flatnonzero(total_counts.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                **{
                    f"state_{n}": column
                    for n, column in enumerate(total_counts[nonzero_rows].T.copy())
                },
            }
        )


def _count_rare_words(
    batches: Iterator[pa.RecordBatch], shared_chain: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each rare word's count and expected count per state, aggregated within each block of encoded texts."""
    hmm = tuple(param.astype(np.float32) for param in shared_chain.value)
    rare_offset = hmm[2].shape[1]

    def count_block(block: pa.RecordBatch) -> pa.Table:
        symbols, lengths = _unpack_rows(block["symbols"], np.uint16)
        encoded_rare = pa.array(
            _unpack_rows(block["rare"], np.int64)[0]
        ).dictionary_encode()
        symbols = symbols.astype(np.int32)
        word_indices = encoded_rare.indices.to_numpy()
        symbols[symbols == RARE] = rare_offset + word_indices
        tied_hmm = _add_rare_word_emissions(
            hmm, np.ones((1, len(encoded_rare.dictionary)), np.float32)
        )
        state_counts = compute_expected_counts(symbols, lengths, tied_hmm)[2][
            :, rare_offset:
        ]
        state_columns = {f"state_{n}": row for n, row in enumerate(state_counts)}
        return pa.table(
            {
                "word": encoded_rare.dictionary,
                "count": np.bincount(word_indices),
                **state_columns,
            }
        )

    for batch in batches:
        for offset, texts in iter_text_blocks(batch["symbols"], COUNTED_SYMBOL_BYTES):
            yield from count_block(batch.slice(offset, len(texts))).to_batches(
                WORDS_PER_BATCH
            )


def _compute_affinities(
    counts_df: DataFrame, state_cols: list[str]
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Compute ``rare_words``, ``usual_affinity`` and ``rare_totals`` for a ``LanguageModel`` from per-state counts.

    Each word is smoothed with one pseudocount, split according to the state distribution of all rare words.
    """
    state_priors = (
        np.array(
            counts_df.agg(
                *[F.coalesce(F.sum(name), F.lit(0.0)) for name in state_cols]
            ).first()
        )
        + SMOOTHING
    )
    state_priors /= state_priors.sum()
    state_probs = [
        (F.col(name) + float(prior)) / (F.col("count") + 1)
        for name, prior in zip(state_cols, state_priors, strict=True)
    ]
    affinities = [
        F.least(
            F.ceil(prob * AFFINITY_QUANTIZATION_STEPS),
            F.lit(AFFINITY_QUANTIZATION_STEPS),
        ).cast("byte")
        for prob in state_probs
    ]
    totals = counts_df.agg(
        *[
            F.coalesce(F.sum((F.col("count") + SMOOTHING) * affinity), F.lit(0.0))
            for affinity in affinities
        ]
    ).first()
    default_affinity = np.ceil(state_priors * AFFINITY_QUANTIZATION_STEPS)
    rare_words_df = materialize(
        counts_df.select("word", "count", F.array(*affinities).alias("affinity"))
    )
    return (
        rare_words_df,
        default_affinity,
        np.array(totals) + SMOOTHING * default_affinity,
    )


@discarding_scratch(keep_last=True)
def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 4,
    frequent_words: int = 30_000,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``text`` and train the HMM on them, treating each text as one sequence.

    Null texts are treated as empty, and rows are not deduplicated. Empty input returns a model in which all tokens are
    equally likely. ``frequent_words`` only limits the broadcast size: every word gets its own emission probability in
    every state.
    """
    if not 0 <= frequent_words <= (1 << 16) - FIRST_WORD:
        raise ValueError("symbols must fit into 16 bits")
    sc = docs.sparkSession.sparkContext
    texts_df = docs.select(F.col("text").cast("binary"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word long, count long")
    vocabulary_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary_size, word_count = vocabulary_df.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    frequent_df = vocabulary_df.filter(F.col("count") >= MIN_FREQUENT_COUNT).orderBy(
        F.desc("count"), "word"
    )
    frequent_hashes, counts = (
        column.to_numpy()
        for column in frequent_df.limit(frequent_words)
        .toArrow()
        .sort_by("word")
        .columns
    )
    doc_count = docs.count()
    symbol_counts = np.concatenate([[doc_count, word_count - counts.sum()], counts])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in iter_text_blocks(batch["text"], TOKENISED_BYTES):
                yield _encode_texts(block, frequent_hashes)

    encoded_df = materialize(texts_df.mapInArrow(encode, "symbols binary, rare binary"))

    # Initialize with strong self-transitions and randomized emissions so the states diverge within a few iterations.
    unigram_probs = _normalize(symbol_counts + SMOOTHING)
    emission_noise = (
        np.random.default_rng(seed).gamma(1, size=(states, len(unigram_probs))) + 0.01
    )
    emission_noise[:, :FIRST_WORD] = 1
    hmm = tuple(
        map(
            _normalize,
            (
                np.ones(states),
                np.eye(states) + 0.01 / states,
                unigram_probs * emission_noise,
            ),
        )
    )
    state_cols = [f"state_{state}" for state in range(states)]
    for _ in range(iterations):
        count_partition = partial(
            _compute_partition_counts, shared_chain=sc.broadcast(hmm)
        )
        counts_schema = ", ".join(
            ["row long", *[f"{name} double" for name in state_cols]]
        )
        counts_table = (
            encoded_df.select("symbols")
            .mapInArrow(count_partition, counts_schema)
            .groupBy("row")
            .sum(*state_cols)
            .toArrow()
        )
        total_counts = np.zeros((1 + states + len(unigram_probs), states))
        total_counts[counts_table["row"].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in counts_table.columns[1:]]
        )
        hmm = (
            _normalize(total_counts[0] + SMOOTHING),
            _normalize(total_counts[1 : 1 + states] + SMOOTHING),
            _normalize(
                np.ascontiguousarray(total_counts[1 + states :].T)
                + PRIOR_TOKENS * unigram_probs
            ),
        )
    partial_rare_counts_df = encoded_df.mapInArrow(
        partial(_count_rare_words, shared_chain=sc.broadcast(hmm)),
        ", ".join(
            ["word long", "count long", *[f"{name} float" for name in state_cols]]
        ),
    )
    sum_exprs = [F.sum(name).cast("float").alias(name) for name in state_cols]
    rare_counts_df = materialize(
        partial_rare_counts_df.groupBy("word").agg(
            F.sum("count").alias("count"), *sum_exprs
        )
    )
    return LanguageModel(
        *_compute_affinities(rare_counts_df, state_cols),
        vocabulary_size + (doc_count > 0),
        frequent_hashes,
        symbol_counts,
        hmm,
    )


def _pack_affinities(affinity: Column, states: int) -> list[Column]:
    """Pack eight affinities into each long, which takes a quarter of the array's size in a shuffle."""
    shifted = [
        F.shiftleft(F.get(affinity, state).cast("long"), 8 * (state % 8))
        for state in range(states)
    ]
    return [
        sum(shifted[start : start + 8]).alias(f"from_state_{start}")
        for start in range(0, states, 8)
    ]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with the log10 likelihood of its full text.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (under a
    smoothed unigram model) and ``score`` (under the HMM). A null or empty text is scored as a single end token. Rows
    with null or duplicate IDs are scored normally, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    train_tokens = int(model.symbol_counts.sum())
    log_normalizer = math.log10(train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    model_params = (
        model.frequent,
        model.symbol_counts,
        model.chain,
        model.usual_affinity,
        model.rare_totals,
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_params)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    num_states = len(model.usual_affinity)
    rare_words_df = model.rare_words.select(
        "word", "count", *_pack_affinities(F.col("affinity"), num_states)
    )
    packed_cols = rare_words_df.columns[2:]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per text, distributing each block's rare words across its rows to avoid oversized rows."""
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for offset, texts in iter_text_blocks(batch["text"], SCORED_BLOCK_BYTES):
                symbols, lengths, rare_hashes = _encode_with_rare_symbols(
                    texts, broadcast_model.value[0]
                )
                row_indices = np.arange(len(texts) + 1)
                yield pa.record_batch(
                    {
                        "block": np.full(len(texts), next(block_ids)),
                        "turn": row_indices[:-1],
                        "doc_id": batch["doc_id"].slice(offset, len(texts)),
                        "rare": pa.ListArray.from_arrays(
                            row_indices * len(rare_hashes) // len(texts), rare_hashes
                        ),
                        "symbols": _pack_rows(symbols, lengths.cumsum()),
                    }
                )

    def score_block(block: pa.Table, matched_words: pa.Table) -> pa.Table:
        _, symbol_counts, hmm, default_affinity, rare_totals = broadcast_model.value
        rare_hashes = (
            block.select(["turn", "rare"])
            .sort_by("turn")["rare"]
            .combine_chunks()
            .flatten()
        )
        symbols, lengths = _unpack_rows(block["symbols"], np.int32)
        counts = np.zeros(len(rare_hashes), np.int64)
        affinity = np.tile(default_affinity.astype(np.int8), (len(rare_hashes), 1))
        matched_indices = pc.index_in(matched_words["word"], rare_hashes).to_numpy()
        counts[matched_indices] = matched_words["count"].to_numpy()
        affinity[matched_indices] = np.column_stack(
            [matched_words[name].to_numpy() for name in packed_cols]
        ).view(np.int8)[:, :num_states]
        score = compute_log10_likelihoods(
            symbols,
            lengths,
            _add_emissions_from_counts(hmm, affinity, counts, rare_totals),
        )
        counts = np.append(symbol_counts, counts)
        starts = lengths.cumsum() - lengths
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[symbols], starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(lengths), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10(counts + SMOOTHING)[symbols], starts
                )
                - lengths * log_normalizer,
                "score": score,
            }
        )

    block_schema = (
        f"block long, turn long, doc_id {id_type}, rare array<long>, symbols binary"
    )
    blocks_df = materialize(
        docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
            encode, block_schema
        )
    )
    # Rare words are deduplicated per block and frequent words are excluded, so the join key is not skewed.
    lookup_keys_df = blocks_df.select(
        F.col("block").alias("wanted_by"), F.explode("rare").alias("word")
    )
    matched_df = lookup_keys_df.join(rare_words_df.hint("shuffle_hash"), "word")
    num_partitions = get_task_count(docs.sparkSession)
    return (
        blocks_df.repartition(num_partitions, "block")
        .groupBy("block")
        .cogroup(
            matched_df.repartition(num_partitions, "wanted_by").groupBy("wanted_by")
        )
        .applyInArrow(
            score_block,
            f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 likelihood of every document using a model fitted on a 90% training split."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    scores_df = score_texts(docs, fit_language_model(docs.filter(~is_held_out)))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )
