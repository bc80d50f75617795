"""Test whitening: eigenvector refinement against known spectra, and distributed moments against NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinweave.llm.whitening import (
    fit_whitening,
    compute_whitening_error,
    compute_refined_eigenvectors,
    whiten,
)
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>, whitened string"
SPECTRA = {
    "separate": np.arange(1.0, 41),
    "graded": np.logspace(0, -15, 40),
    "nested clusters": np.array(
        [1, 2, 3, *(5 + 1e-7 * np.arange(5)), *(5 + 1e-12 * np.arange(1, 5))]
    ),
    "one cluster": 1 + 1e-9 * np.arange(30),
    "ties and zeros": np.array([0.0] * 10 + [1.0] * 10 + [7.0]),
    "beyond float32": 1e200 * np.arange(1.0, 9),
    "one dimension": np.array([3.0]),
}


def make_vectors_df(spark, vectors):
    rows = [(vec_id, vector, "extra") for vec_id, vector in enumerate(vectors)]
    return with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2))


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA.keys())
def test_refinement_reaches_double_precision(spectrum):
    for seed in range(5):
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(spectrum), len(spectrum)))
        ).Q
        matrix = rotation * spectrum @ rotation.T
        matrix = (matrix + matrix.T) / 2
        eigenvectors = compute_refined_eigenvectors(matrix)
        projected = eigenvectors.T @ matrix @ eigenvectors / spectrum.max()
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(spectrum))).max() < 1e-14
        )
        assert np.abs(projected - np.diag(np.diag(projected))).max() < 1e-14
        assert np.sort(np.diag(projected)) == pytest.approx(
            np.sort(spectrum) / spectrum.max(), abs=1e-14
        )


def test_whitening_matches_numpy_with_large_offset(spark):
    rng = np.random.default_rng(0)
    data = (
        rng.normal(size=(300, 6))
        * np.logspace(1, -2, 6)
        @ np.linalg.qr(rng.normal(size=(6, 6))).Q
        + 1e9
    )
    data = np.vstack([data, data[:20]])
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [None, *[0.0] * 5],
        [math.nan, *[0.0] * 5],
        [-math.inf, *[0.0] * 5],
    ]
    df = make_vectors_df(spark, [*data.tolist(), *invalid_vectors]).repartition(5)
    whitening = fit_whitening(df, F.col("embedding"), max_components=4)

    centred = (data - 1e9) - (data - 1e9).mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(data))
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1][:, :4]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(4)]
    )
    assert whitening.moments.count == len(data)
    assert whitening.explained == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-9
    )
    assert whitening.components == pytest.approx(eigenvectors, abs=1e-9)

    whitened_df = whiten(df, F.col("embedding"), whitening)
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]
    assert np.array(actual[: len(data)]) == pytest.approx(
        centred @ eigenvectors / np.sqrt(eigenvalues[:4]), abs=1e-5
    )
    assert actual[len(data) :] == [None] * len(invalid_vectors)
    assert (
        whitened_df.columns == df.columns
        and compute_whitening_error(whitened_df) < 1e-9
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.0, 0.0, 1.0], [1.0, 2.0, 1.0], [2.0, 4.0, 1.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = make_vectors_df(spark, vectors)
    whitening = fit_whitening(df, F.col("embedding"))
    whitened_df = whiten(df, F.col("embedding"), whitening)
    assert len(whitening.eigenvalues) == components
    assert [
        row.whitened and len(row.whitened) or 0 for row in whitened_df.collect()
    ] == [components] * len(vectors)


def test_whitening_handles_repeated_eigenvalues(spark):
    df = make_vectors_df(spark, np.vstack([np.eye(4), -np.eye(4)]).tolist())
    whitening = fit_whitening(df, F.col("embedding"))
    assert whitening.explained == pytest.approx([0.25] * 4)
    assert compute_whitening_error(whiten(df, F.col("embedding"), whitening)) < 1e-14
