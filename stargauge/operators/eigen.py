"""Leading eigenvectors of `A'A` for a sparse matrix `A` that is large in both dimensions.

Subspace iteration multiplies a narrow block of vectors by `A` and `A'` without moving the matrix
cells. The block stays distributed; only its small triangular QR factors are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.vectors import (
    VECTOR,
    from_matrix,
    random_vector,
    times_matrix,
    to_matrix,
)
from stargauge.operators.block_matrix import BlockMatrix, Step
from stargauge.operators.sparse import NotConverged
from stargauge.sources.scratch import materialize, release

N_OVERSAMPLES = 11
MAX_ITERATIONS = 500

# Eigenvalues this small, in absolute terms or relative to the largest, are floating-point noise.
ABSOLUTE_TOLERANCE = 1e-20
RELATIVE_TOLERANCE = 1e-13


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, and a `vector` of eigenvector components per column key."""

    values: np.ndarray
    vectors: DataFrame


def positive_eigenpairs(
    matrix: np.ndarray, scale: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of a small symmetric matrix above the noise threshold, largest first.

    If the matrix was computed as a difference of larger values, pass their magnitude as `scale`.
    """
    values, vectors = np.linalg.eigh(matrix)
    threshold = max(ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE * values.max(initial=scale))
    indices = np.flatnonzero(values > threshold)[::-1]
    return values[indices], vectors[:, indices]


def leading_eigenpairs(
    matrix: BlockMatrix, n: int, tolerance: float, seed: int = 0
) -> Eigenpairs:
    """Return the `n` leading eigenpairs of `A'A`, where `A` holds each cell's `value`, or fewer if
    its rank is below `n`.

    Iteration stops when each residual norm is at most `tolerance` times its eigenvalue, which
    guarantees a true eigenvalue within that distance.
    """
    column_key = matrix.column_key
    width = n + N_OVERSAMPLES
    # Weight the initial vectors toward high-norm columns, which dominate the leading eigenvectors.
    initial_vector = random_vector(column_key, width, seed, scale="weight")
    state = block = materialize(
        matrix.cells.groupBy(column_key)
        .agg(F.sum(F.col("value") * F.col("value")).alias("weight"))
        .select(column_key, initial_vector.alias("vector"))
    )
    multiply = Step(lambda vectors, values: (values.mT @ vectors)[:, 0])
    for _ in range(MAX_ITERATIONS):
        product = matrix.sweep(block, multiply, multiply, "product")
        superseded = state
        state = materialize(block.join(product, column_key))
        release(superseded)
        vectors, products = np.hsplit(_reduce_by_qr(state, width), 2)
        values, coeffs = _ritz_pairs(vectors, products)
        residuals = np.linalg.norm(
            products @ coeffs - vectors @ coeffs * values, axis=0
        )
        if np.all(residuals[:n] <= tolerance * values[:n]):
            eigenvectors = times_matrix("vector", coeffs[:, :n]).alias("vector")
            return Eigenpairs(values[:n], state.select(column_key, eigenvectors))
        width = len(values)
        next_vector = times_matrix(
            "product", coeffs / np.linalg.norm(products @ coeffs, axis=0)
        )
        block = state.select(column_key, next_vector.alias("vector"))
    raise NotConverged(
        f"the eigenvectors did not settle in {MAX_ITERATIONS} iterations"
    )


def _reduce_by_qr(state: DataFrame, width: int) -> np.ndarray:
    """Return a small matrix whose columns have the same inner products as [vector, product].

    Each partition, at most one per core, reduces its rows to a single triangular QR factor.
    """

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((1, 2 * width))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, to_matrix(batch["row"], 2 * width)]), mode="r"
            )
        yield pa.record_batch({"row": from_matrix(r_factor)})

    r_factors = (
        state.select(F.concat("vector", "product").alias("row"))
        .coalesce(state.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(compute_r_factor, f"row {VECTOR}")
        .toArrow()
    )
    return to_matrix(r_factors["row"], 2 * width)


def _ritz_pairs(
    vectors: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values and the coefficients that combine `vectors` into the Ritz vectors."""
    _, singular_values, right_vectors = np.linalg.svd(vectors, full_matrices=False)
    rank = np.count_nonzero(
        singular_values > RELATIVE_TOLERANCE * singular_values.max(initial=0)
    )
    orthonormalizer = right_vectors[:rank].T / singular_values[:rank]
    projected = (vectors @ orthonormalizer).T @ (products @ orthonormalizer)
    values, rotation = positive_eigenpairs(projected)
    return values, orthonormalizer @ rotation
