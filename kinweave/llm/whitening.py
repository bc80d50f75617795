"""PCA whitening of embeddings, with eigenvectors refined from single to double precision.

Spark aggregates the covariance over all rows, centering each vector before multiplying so that a large common offset
does not reduce accuracy. The matrix size depends only on the vector dimension, not on the row count. Eigenvectors are
computed in float32 and iteratively refined in float64 using matrix products, doubling the number of correct digits per
iteration (Ogita and Aishima, 2018). Eigenvalues too close to separate this way are grouped into clusters, each of which
is shifted to zero and solved as a smaller eigenproblem (Ogita and Aishima, 2019).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOUBLE_EPSILON = float(np.finfo(np.float64).eps)
# Always cluster eigenvalues closer than this fraction of the largest: dividing by their gap amplifies rounding error.
EIGENVALUE_CLUSTER_GAP = 1e-6
# Convergence is quadratic, so the remaining error is roughly the square of the last correction.
CONVERGENCE_TOLERANCE = 1e-8
MAX_REFINEMENTS = 20


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of the valid vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """PCA model whose ``components`` columns are unit eigenvectors of the covariance, by descending ``eigenvalues``."""

    moments: Moments
    components: np.ndarray
    eigenvalues: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-empty and contains only finite numbers."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & is_finite, F.lit(False))


def _to_valid_matrix(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite vectors of the given dimension as rows of a float64 matrix, and the mask that selects them."""
    is_valid = (
        pc.equal(pc.list_value_length(vectors), dimension)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        .copy()
    )
    values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(is_valid.sum(), dimension)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return matrix[is_finite], is_valid


def _compute_moment_sums(
    vectors: DataFrame, center: np.ndarray, with_products: bool
) -> np.ndarray:
    """Return the count, sums and optional upper-triangular cross products of the centered vectors as one flat array.

    Each task emits a partial aggregate, and Spark sums these element-wise.
    """
    dimension = len(center)
    size = 1 + dimension + (dimension * (dimension + 1) // 2 if with_products else 0)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper_indices = np.triu_indices(dimension if with_products else 0)
        partial_sums = np.zeros(size)
        for batch in batches:
            centered = _to_valid_matrix(batch["vector"], dimension)[0] - center
            products = (centered.T @ centered)[upper_indices] if with_products else []
            partial_sums += np.concatenate(
                [[len(centered)], centered.sum(axis=0), products]
            )
        if partial_sums[0]:
            yield pa.record_batch({"cell": np.arange(size), "value": partial_sums})

    sums = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums.column(0).to_numpy(), sums.column(1).to_numpy(), size)


def compute_moments(df: DataFrame, vector: Column) -> Moments:
    """Compute the moments of the valid vectors of the most common length, breaking ties by the shorter length.

    Duplicate rows are counted. If there are no valid vectors, the count and dimension are 0. Raises ``ValueError`` if
    the squared values overflow a double.
    """
    vectors = df.select(vector.alias("vector"))
    length_counts = (
        vectors.filter(is_valid_vector(F.col("vector")))
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    dimension, count = most_common
    center = (
        _compute_moment_sums(vectors, np.zeros(dimension), with_products=False)[1:]
        / count
    )
    _, error, products = np.split(
        _compute_moment_sums(vectors, center, with_products=True) / count,
        [1, 1 + dimension],
    )
    if not np.isfinite(products).all():
        raise ValueError(
            "the covariance of these vectors does not fit into double precision"
        )
    upper = np.zeros((dimension, dimension))
    upper[np.triu_indices(dimension)] = products
    # The mean of the centered vectors is the rounding error of the center; use it to correct the mean and covariance.
    return Moments(
        count, center + error, upper + np.triu(upper, 1).T - np.outer(error, error)
    )


def _refine_once(
    matrix: np.ndarray, eigvecs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the correction matrix, eigenvalues and cluster ids for nearly orthonormal approximate eigenvectors.

    Within a cluster, the correction only restores orthogonality.
    """
    residual = np.eye(len(matrix)) - eigvecs.T @ eigvecs
    projected = eigvecs.T @ matrix @ eigvecs
    projected = (projected + projected.T) / 2
    eigvals = np.diag(projected) / (1 - np.diag(residual))
    norm = np.abs(eigvals).max()
    error_bound = 2 * (
        np.linalg.norm(projected - np.diag(eigvals)) + norm * np.linalg.norm(residual)
    )
    order = np.argsort(eigvals)
    cluster_ids = np.zeros(len(eigvals), int)
    cluster_ids[order[1:]] = np.cumsum(
        np.diff(eigvals[order]) > max(error_bound, EIGENVALUE_CLUSTER_GAP * norm)
    )
    separated = cluster_ids[:, None] != cluster_ids
    correction = np.divide(
        projected + eigvals * residual,
        eigvals - eigvals[:, None],
        out=residual / 2,
        where=separated,
    )
    return correction, eigvals, cluster_ids


def compute_refined_eigenvectors(
    matrix: np.ndarray, rtol: float = DOUBLE_EPSILON
) -> np.ndarray:
    """Compute orthonormal eigenvectors of a symmetric matrix to double precision, as columns in arbitrary order.

    Differences below ``rtol`` times the largest entry are treated as rounding error. Eigenvalues within that tolerance
    get an arbitrary basis of their eigenspace.
    """
    scale = np.abs(matrix).max(initial=0)
    identity = np.eye(len(matrix))
    if scale == 0 or rtol >= 1:
        return identity
    matrix = matrix / scale
    eigvecs = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)
    for _ in range(MAX_REFINEMENTS):
        correction, eigvals, cluster_ids = _refine_once(matrix, eigvecs)
        eigvecs = eigvecs + eigvecs @ correction
        for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
            in_cluster = cluster_ids == cluster_id
            basis = eigvecs[:, in_cluster]
            midpoint = (eigvals[in_cluster].min() + eigvals[in_cluster].max()) / 2
            shifted = basis.T @ (matrix @ basis - midpoint * basis)
            cluster_rtol = rtol / max(np.abs(shifted).max(), rtol)
            eigvecs[:, in_cluster] = basis @ compute_refined_eigenvectors(
                (shifted + shifted.T) / 2, cluster_rtol
            )
        if np.abs(correction).max() <= CONVERGENCE_TOLERANCE:
            return eigvecs
    raise ArithmeticError("the eigenvectors did not converge")


def fit_whitening(
    df: DataFrame, vector: Column, max_components: int | None = None
) -> WhiteningModel:
    """Fit the top principal components (all by default) of the vectors used by ``compute_moments``.

    Components with numerically zero variance cannot be whitened and are dropped, so rank-deficient input yields fewer
    components, and empty input or a single distinct vector yields none. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. Signs are normalized so each component's largest-magnitude entry is positive.
    """
    if max_components is not None and max_components < 1:
        raise ValueError(f"max_components must be positive, got {max_components}")
    moments = compute_moments(df, vector)
    eigvecs = compute_refined_eigenvectors(moments.covariance)
    eigvals = np.einsum("ij,ij->j", eigvecs, moments.covariance @ eigvecs)
    tolerance = (
        len(eigvals)
        * DOUBLE_EPSILON
        * (eigvals.max(initial=0) + DOUBLE_EPSILON * moments.mean @ moments.mean)
    )
    order = np.argsort(-eigvals, kind="stable")[
        : np.count_nonzero(eigvals > tolerance)
    ][:max_components]
    signs = [
        np.sign(eigvecs[np.abs(eigvecs[:, column]).argmax(), column])
        for column in order
    ]
    return WhiteningModel(moments, eigvecs[:, order] * signs, eigvals[order])


def whiten(df: DataFrame, vector: Column, model: WhiteningModel) -> DataFrame:
    """Add or replace ``whitened``: the centered vector projected onto the components and scaled to unit variance.

    The result is null if the vector is null, has the wrong length, or contains a null or non-finite value. No shuffle
    is needed and no other column is read. Duplicate rows get identical results, and empty input gives empty output.
    """
    projection = model.components / np.sqrt(model.eigenvalues)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, projection)
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, weights = broadcast_params.value
        matrix, is_valid = _to_valid_matrix(vectors, len(mean))
        offsets = np.append(0, is_valid.cumsum() * weights.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, ((matrix - mean) @ weights).ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn("whitened", project(vector))


def compute_whitening_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` over all rows and the identity."""
    covariance = compute_moments(whitened_df, F.col("whitened")).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
