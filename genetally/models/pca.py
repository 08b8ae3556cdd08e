"""Principal component analysis of the 0/1/2 genotype matrix, used to detect population structure.

The matrix is centred implicitly, so it stays sparse. A genome-wide scatter matrix would take gigabytes,
so the leading eigenvectors are found iteratively, multiplying by a narrow block of vectors on each pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from genetally.errors import ConvergenceError
from genetally.models.sample_matrix import RowBatch, SampleMatrix

_BLOCK_VECTORS = 24
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
_ZERO_VARIANCE_THRESHOLD = 1e-10


@dataclass(frozen=True)
class Components:
    """Unit-length `directions`, one per column, and the sum of squared sample scores (`scatter`) along each."""

    directions: np.ndarray
    scatter: np.ndarray


def compute_principal_components(matrix: SampleMatrix, k: int = 2) -> Components:
    """Return the top `k` principal components. Zero-variance components are all zeros."""
    n_genes = matrix.n_genes
    means = matrix.means
    n_samples = matrix.n_samples
    directions = np.zeros((n_genes, k))
    scatter = np.zeros(k)
    if n_genes == 0:
        return Components(directions, scatter)

    def multiply_by_scatter(block: np.ndarray) -> np.ndarray:
        uncentred = matrix.sum(
            lambda batch: batch.transposed_times(batch.times(block)), block.shape
        )
        return uncentred - n_samples * np.outer(means, means @ block)

    eigenvalues, eigenvectors = _leading_eigenpairs(multiply_by_scatter, n_genes, k)
    for j in np.flatnonzero(
        eigenvalues[:k] > _ZERO_VARIANCE_THRESHOLD * max(n_samples, eigenvalues[0])
    ):
        largest_loading = eigenvectors[np.argmax(np.abs(eigenvectors[:, j])), j]
        directions[:, j], scatter[j] = (
            eigenvectors[:, j] * np.sign(largest_loading),
            eigenvalues[j],
        )
    return Components(directions, scatter)


def compute_component_scores(matrix: SampleMatrix, components: Components) -> DataFrame:
    """Project each sample's centred row onto the components, returning `s`, `pc1`, `pc2`, ..."""
    directions = components.directions
    offsets = matrix.means @ components.directions
    pc_columns = [f"pc{j + 1}" for j in range(len(offsets))]

    def project(batch: RowBatch) -> Iterator[dict]:
        yield {
            "s": batch.ids,
            **dict(zip(pc_columns, (batch.times(directions) - offsets).T)),
        }

    return matrix.map(
        project, ", ".join(["s STRING", *(f"{name} DOUBLE" for name in pc_columns)])
    )


def _descending_eigenpairs(
    symmetric_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1], eigenvectors[:, ::-1]


def _leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run block Lanczos with thick restarts: keep the leading Ritz vectors and extend the basis with their residuals."""
    block_size = min(dimension, max(_BLOCK_VECTORS, 2 * k))
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimension, block_size))
    ).Q
    image = multiply(basis)
    for _ in range(_MAX_ITERATIONS):
        eigenvalues, rotation = _descending_eigenpairs(basis.T @ image)
        eigenvalues = eigenvalues[: 3 * block_size]
        rotation = rotation[:, : 3 * block_size]
        basis, image = basis @ rotation, image @ rotation
        residuals = (image - basis * eigenvalues)[:, :block_size]
        residual_norms = np.linalg.norm(residuals, axis=0)
        tolerances = _TOLERANCE * np.maximum(
            eigenvalues[:k], max(1e-3, _TOLERANCE * eigenvalues[0])
        )
        if np.all(residual_norms[:k] <= tolerances):
            return eigenvalues, basis
        new_vectors = residuals[:, : dimension - basis.shape[1]]
        # Orthogonalise twice: rounding error leaves basis components in near-zero residuals after one pass.
        for _ in range(2):
            new_vectors = np.linalg.qr(new_vectors - basis @ (basis.T @ new_vectors)).Q
        basis = np.hstack([basis, new_vectors])
        image = np.hstack([image, multiply(new_vectors)])
    raise ConvergenceError(
        f"the principal components did not settle in {_MAX_ITERATIONS} passes"
    )
