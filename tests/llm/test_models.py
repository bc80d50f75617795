"""Tests for language ID, language model and quality scores: agreement with reference results and held-out accuracy."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinweave.llm import language_id, language_model
from kinweave.llm.quality import score_quality, extract_host_and_path
from kinweave.llm.words import word_hashes
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

PIECES = [b"ab", b"abc", b" a", b" ab", b"bc", b"ca", b"Ab", b"a b"]


def enumerate_segmentations(
    word: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        word[:end] for end in range(1, len(word) + 1) if word[:end] in piece_ids
    ]
    return [
        [piece_ids[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], piece_ids)
    ]


def test_forward_algorithm_sums_all_segmentations():
    vocab = sorted(
        {*PIECES[:6], *[bytes([byte]) for byte in range(256)]},
        key=lambda piece: (len(piece), piece),
    )
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocab)}
    trie = language_id._build_trie(PIECES)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(vocab)), 2).T
    texts = ["abcabc", "AB  cab\nab é", ""]
    scores = np.zeros((len(texts), 2))
    counts = np.zeros(len(vocab))
    for row, text in enumerate(texts):
        for word in text.lower().encode().split():
            segmentations = enumerate_segmentations(b" " + word, piece_ids)
            likelihoods = np.array(
                [
                    probabilities[segmentation].prod(axis=0)
                    for segmentation in segmentations
                ]
            )
            scores[row] += np.log(likelihoods.sum(axis=0))
            for segmentation, posterior in zip(
                segmentations, likelihoods[:, 0] / likelihoods[:, 0].sum(), strict=True
            ):
                np.add.at(counts, segmentation, posterior)
    assert language_id._compute_log_likelihoods(
        pa.array(texts), trie, probabilities
    ) == pytest.approx(scores, rel=1e-6)
    assert language_id._compute_expected_counts(
        pa.array(texts), trie, probabilities[:, 0].copy()
    ) == pytest.approx(counts)


def test_long_word_matches_reference_forward_algorithm(monkeypatch):
    monkeypatch.setattr(language_id, "LATTICE_CELLS", 1000)
    vocab = sorted(
        {*PIECES[:6], *[bytes([byte]) for byte in range(256)]},
        key=lambda piece: (len(piece), piece),
    )
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(vocab)), 3).T)
    word = "abcé漢" * 400
    encoded = f" {word}".encode()
    forward = [np.zeros(3)]
    for end in range(1, len(encoded) + 1):
        matches = [
            (piece_id, piece)
            for piece_id, piece in enumerate(vocab)
            if encoded.endswith(piece, 0, end)
        ]
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[end - len(piece)] + log_probs[piece_id]
                    for piece_id, piece in matches
                ]
            )
        )
    trie = language_id._build_trie(PIECES)
    assert language_id._compute_log_likelihoods(
        pa.array([word]), trie, np.exp(log_probs)
    )[0] == pytest.approx(forward[-1])
    counts = language_id._compute_expected_counts(
        pa.array([word]), trie, np.exp(log_probs[:, 0])
    )
    assert counts @ [len(piece) for piece in vocab] == pytest.approx(len(encoded))


def test_duplicates_do_not_affect_training_sample(spark):
    rows = [
        (n, generate_text(0, 50, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 300)
    ]
    fitted = [
        language_id.fit_language_models(
            make_documents_df(spark, corpus), PIECES, sample_docs=4
        )
        for corpus in (rows, rows[:2])
    ]
    assert fitted[0].probabilities == pytest.approx(fitted[1].probabilities)


def test_language_id_accuracy_on_held_out_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        language_id.document_languages(spark, small_dir)
        .join(labels, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_language_id_handles_edge_cases(spark):
    rows = [
        (n, generate_text(n, 50, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 10)
    ] + make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    models = language_id.fit_language_models(docs, PIECES, sample_docs=8)
    predictions = language_id.identify_languages(docs, models).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.keep == "extra" for row in predictions
    )
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        9001: 0,
        9002: 0,
        9003: 0,
        9009: 0,
    }
    assert [row.lang_pred for row in predictions if row.doc_id in (None, 9005)] == [
        "aa",
        "aa",
    ]
    assert language_id.identify_languages(docs.limit(0), models).count() == 0
    untrained_predictions = language_id.identify_languages(
        docs, language_id.fit_language_models(docs.limit(0), PIECES)
    )
    assert {row.lang_pred for row in untrained_predictions.collect()} == {"und"}


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(
        spark, [(1, "kalo mi", "zz", "web"), (2, "kalo mi", "aa", "web")]
    )
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_models(docs, PIECES, iterations=1)
    ).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("aa", 0.5)}


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    hmm = (
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3),
    )
    sequences = [[1], [0, 3, 3, 2, 1], [2, 2, 0]]
    likelihoods = []
    counts = [np.zeros(param.shape) for param in hmm]
    for symbols in sequences:
        paths = [
            np.array(path) for path in itertools.product(range(3), repeat=len(symbols))
        ]
        path_probs = [
            hmm[0][p[0]] * hmm[1][p[:-1], p[1:]].prod() * hmm[2][p, symbols].prod()
            for p in paths
        ]
        likelihoods.append(math.log10(sum(path_probs)))
        for path, path_prob in zip(paths, path_probs, strict=True):
            for total, indices in zip(
                counts, (path[0], (path[:-1], path[1:]), (path, symbols)), strict=True
            ):
                np.add.at(total, indices, path_prob / sum(path_probs))
    flat = np.concatenate(sequences)
    lengths = np.array([len(symbols) for symbols in sequences])
    assert language_model.compute_log10_likelihoods(
        flat, lengths, hmm
    ) == pytest.approx(likelihoods)
    for actual, expected in zip(
        language_model.compute_expected_counts(flat, lengths, hmm), counts, strict=True
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("piece_tokens", [1, 3, 16])
def test_chunking_preserves_likelihoods_and_expected_counts(monkeypatch, piece_tokens):
    rng = np.random.default_rng(0)
    lengths = np.array([1, 48, 3, 200, 17, 16, 4, 320, 256, 257])
    hmm = tuple(
        rng.dirichlet(np.ones(size), shape) for size, shape in ((3, ()), (3, 3), (9, 3))
    )
    args = (rng.integers(9, size=lengths.sum()), lengths, hmm)
    baseline = [
        language_model.compute_log10_likelihoods(*args),
        *language_model.compute_expected_counts(*args),
    ]
    monkeypatch.setattr(language_model, "PIECE_TOKENS", piece_tokens)
    monkeypatch.setattr(language_model, "TOKENS_IN_STEP", 40)
    chunked = [
        language_model.compute_log10_likelihoods(*args),
        *language_model.compute_expected_counts(*args),
    ]
    assert all(
        actual == pytest.approx(expected, rel=1e-10)
        for actual, expected in zip(chunked, baseline, strict=True)
    )


@pytest.mark.parametrize(("states", "first_words"), [(3, 1000), (9, 4500)])
def test_training_and_scoring_match_unchunked_forward_backward(
    spark, states, first_words
):
    texts = [
        generate_text(1, first_words),
        generate_text(2, 300, "bb"),
        "",
        f"{generate_text(3, 400)} {generate_text(4, 400, 'bb')} once",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    initial, trained = (
        language_model.fit_language_model(docs, states=states, iterations=count)
        for count in (0, 1)
    )
    encoded = language_model._encode_texts(
        pa.array([text.encode() for text in texts]), initial.frequent
    )
    symbols, lengths = language_model._unpack_rows(encoded["symbols"], np.uint16)
    sequences = np.split(symbols, lengths.cumsum()[:-1])

    def compute_forward_log_probs(sequence: np.ndarray, hmm: tuple) -> np.ndarray:
        start, transition, emission = map(np.log, hmm)
        log_probs = [start + emission[:, sequence[0]]]
        for symbol in sequence[1:]:
            log_probs.append(
                np.logaddexp.reduce(log_probs[-1][:, None] + transition)
                + emission[:, symbol]
            )
        return np.array(log_probs)

    transition_counts = np.zeros((states, states))
    for sequence in sequences:
        forward = compute_forward_log_probs(sequence, initial.chain)
        backward = np.zeros(states)
        for t in range(len(sequence) - 1, 0, -1):
            backward_terms = (
                np.log(initial.chain[1] * initial.chain[2][:, sequence[t]]) + backward
            )
            transition_counts += np.exp(
                forward[t - 1][:, None]
                + backward_terms
                - np.logaddexp.reduce(forward[-1])
            )
            backward = np.logaddexp.reduce(backward_terms, axis=1)
    assert trained.chain[1] == pytest.approx(
        (transition_counts + 0.1)
        / (transition_counts + 0.1).sum(axis=1, keepdims=True),
        rel=1e-3,
    )

    counts = Counter(word for text in texts for word in text.split())
    affinity = {row.word: row.affinity for row in trained.rare_words.collect()}
    rare_words = sorted(
        word
        for word, count in counts.items()
        if count < language_model.MIN_FREQUENT_COUNT
    )
    weights = [
        (counts[word] + 0.1)
        * np.array(affinity[word_hashes(word.encode()).view(np.int64)[0]])
        for word in rare_words
    ]
    all_weights = np.array([*weights, 0.1 * trained.usual_affinity])
    start, transition, emission = trained.chain
    expanded_hmm = (
        start,
        transition,
        np.hstack(
            [emission, emission[:, [1]] * (all_weights / all_weights.sum(axis=0)).T]
        ),
    )
    assert np.delete(expanded_hmm[2], 1, axis=1).sum(axis=1) == pytest.approx(1)
    for row in language_model.score_texts(
        make_documents_df(spark, [*enumerate(texts), (4, "unseen")]), trained
    ).collect():
        sequence = (
            np.array([expanded_hmm[2].shape[1] - 1, 0])
            if row.doc_id == 4
            else sequences[row.doc_id].astype(int)
        )
        sequence[sequence == 1] = [
            emission.shape[1] + rare_words.index(w)
            for w in [*texts, ""][row.doc_id].split()
            if w in rare_words
        ]
        assert row.score == pytest.approx(
            np.logaddexp.reduce(compute_forward_log_probs(sequence, expanded_hmm)[-1])
            / math.log(10)
        )


def test_non_broadcast_words_have_per_state_emissions(spark):
    rows = [
        (doc_id, generate_text(doc_id, 300, lang))
        for doc_id, lang in enumerate(["aa", "bb"] * 60)
    ]
    model = language_model.fit_language_model(
        make_documents_df(spark, rows[:100]), states=2, iterations=8, frequent_words=14
    )
    scores = language_model.score_texts(
        make_documents_df(spark, rows[100:]), model
    ).collect()
    # Knowing a text's language gains at most log10(2) per token, and the 14 broadcast words cover a quarter of the tokens.
    assert sum(row.score - row.base_score for row in scores) / sum(
        row.n_tokens for row in scores
    ) > 0.6 * math.log10(2)


@pytest.mark.parametrize("training_rows", [0, 25])
def test_base_scores_match_reference_unigram_model(spark, training_rows):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 60).title()) for doc_id in range(30)
    ]
    tokens = [[*(row[1] or "").encode().lower().split(), None] for row in rows]
    counts = Counter(itertools.chain(*tokens[:training_rows]))
    total = counts.total() + 0.1 * (len(counts) + 1)
    known_counts = [
        sum(counts[token] > 0 for token in doc_tokens) for doc_tokens in tokens
    ]
    base_scores = [
        sum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    expected = list(
        zip(
            [row[0] or -1 for row in rows],
            map(len, tokens),
            known_counts,
            base_scores,
            strict=True,
        )
    )
    model = language_model.fit_language_model(
        make_documents_df(spark, rows[:training_rows]), iterations=1, frequent_words=50
    )
    scored_rows = language_model.score_texts(
        make_documents_df(spark, rows), model
    ).collect()
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score <= 0
        for row in scored_rows
    )
    actual = sorted(
        (row.doc_id or -1, row.n_tokens, row.n_known, row.base_score)
        for row in scored_rows
    )
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)))
    assert language_model.score_texts(make_documents_df(spark, []), model).count() == 0


def test_hmm_outperforms_unigrams_on_held_out_documents(spark, small_dir):
    held_out = [
        row
        for row in language_model.document_likelihoods(spark, small_dir).collect()
        if row.held_out
    ]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )


def test_quality_accuracy_on_held_out_documents(spark, small_dir):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores = score_quality(
        docs, labels.filter(~is_held_out), F.col("source"), F.col("lang")
    )
    held_out = scores.join(labels.filter(is_held_out), "doc_id").collect()
    assert np.mean([row.keep == bool(row.quality) for row in held_out]) > 0.95


def test_sparse_sites_shrink_to_prior_and_large_sites_follow_their_labels(spark):
    # All pages share the same text, so the site is the only quality signal. The first page of each group is unlabelled.
    groups = [
        ("http://good.example/a/", 60, 1),
        ("http://www.bad.example/a/", 60, 0),
        ("http://new.example/a/", 2, 0),
    ]
    groups += [
        ("https://mixed.example/news/", 40, 1),
        ("https://mixed.example/ads/", 40, 0),
    ]
    pages = [
        (1000 * n + i, f"{url}{i}", label)
        for n, (url, size, label) in enumerate(groups)
        for i in range(size)
    ]
    docs = spark.createDataFrame(
        [(n, url, "kalo mi") for n, url, _ in pages],
        "doc_id long, url string, text string",
    )
    labels = spark.createDataFrame(
        [(n, label) for n, _, label in pages if n % 1000], "doc_id long, quality int"
    )
    scores = {
        row.doc_id: row
        for row in score_quality(
            docs, labels, *extract_host_and_path(F.col("url"))
        ).collect()
    }
    good, bad, new, news, ads = (scores[1000 * n] for n in range(5))
    assert bad.score < 0.05 < new.score < new.text_score < 0.95 < good.score
    assert (
        news.keep
        and not ads.keep
        and news.host_rate == pytest.approx(ads.host_rate, abs=0.01)
    )


def test_texts_with_similar_statistics_are_classified_by_vocabulary(spark):
    translation_table = str.maketrans("klmnrtp", "bcdfghj")
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60).translate(
                translation_table if doc_id % 2 else {}
            ),
        )
        for doc_id in range(200)
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(120)], "doc_id long, quality int"
    )
    scores = score_quality(
        make_documents_df(spark, rows), labels, F.col("source"), F.col("lang")
    ).collect()
    assert all(row.keep == bool(row.doc_id % 2) for row in scores)


def test_site_rates_match_reference_shrinkage_using_minimum_label(spark):
    def estimate_prior_strength(groups: list[tuple[list[int], float]]) -> float:
        excess_variance = sum(
            len(group) * (np.mean(group) - rate) ** 2 - rate * (1 - rate)
            for group, rate in groups
        )
        correlation = excess_variance / sum(
            (len(group) - 1) * rate * (1 - rate) for group, rate in groups
        )
        return max(1, 1 / max(correlation, 1e-6) - 1)

    rng = np.random.default_rng(0)
    rates = {
        (host, path): rng.beta(1 + host, 3) for host in range(4) for path in range(3)
    }
    sizes = dict(zip(rates, rng.integers(1, 25, len(rates)), strict=True))
    pages = [
        (*site, int(rng.random() < rate))
        for site, rate in rates.items()
        for _ in range(sizes[site])
    ]
    path_labels = {
        site: [label for *page_site, label in pages if tuple(page_site) == site]
        for site in rates
    }
    host_labels = {
        host: [label for page_host, _, label in pages if page_host == host]
        for host in range(4)
    }
    global_rate = (sum(page[2] for page in pages) + 1) / (len(pages) + 2)
    host_strength = estimate_prior_strength(
        [(group, global_rate) for group in host_labels.values()]
    )
    host_means = {
        host: (sum(group) + host_strength * global_rate) / (len(group) + host_strength)
        for host, group in host_labels.items()
    }
    path_strength = estimate_prior_strength(
        [(group, host_means[host]) for (host, _), group in path_labels.items()]
    )

    docs = make_documents_df(
        spark,
        [
            (doc_id, "kalo mi", str(path), str(host))
            for doc_id, (host, path, _) in enumerate(pages)
        ],
    )
    label_rows = [
        (doc_id, quality)
        for doc_id, page in enumerate(pages)
        for quality in (page[2], 1)
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    for row in score_quality(docs, labels, F.col("source"), F.col("lang")).collect():
        host, path, label = pages[row.doc_id]
        host_rate = (sum(host_labels[host]) - label + host_strength * global_rate) / (
            len(host_labels[host]) - 1 + host_strength
        )
        path_rate = (
            sum(path_labels[host, path]) - label + path_strength * host_rate
        ) / (len(path_labels[host, path]) - 1 + path_strength)
        assert (row.host_rate, row.path_rate) == pytest.approx((host_rate, path_rate))


def test_quality_scoring_handles_edge_cases(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    labels = spark.createDataFrame(
        [(9005, 1), (9005, 1), (9007, None), (None, 0)], "doc_id long, quality int"
    )
    scores = score_quality(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score == 0} == {9001, 9002, 9003}
    assert (
        score_quality(
            docs.limit(0), labels.limit(0), F.col("source"), F.col("lang")
        ).count()
        == 0
    )
