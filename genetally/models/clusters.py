"""K-means clustering of samples by LoF profile, using the 0/1/2 dosage matrix.

With hundreds of noisy genes, random initialization often misses the population structure, so centroids
are initialized in the plane of the top two principal components. Several initializations are updated in
the same pass over the samples, and the one with the lowest inertia is selected.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from genetally.errors import ConvergenceError
from genetally.models.pca import compute_principal_components
from genetally.models.sample_matrix import RowBatch, SampleMatrix

_N_ROTATIONS = 6
_MAX_ITERATIONS = 200


def cluster_samples(
    matrix: SampleMatrix, k: int = 3, *, max_reassigned_fraction: float = 0.01
) -> DataFrame:
    """Return each sample's `cluster_id` and its `distance` to that cluster's mean.

    Converges once at most `max_reassigned_fraction` of the samples are closer to another cluster's mean.
    Returns fewer than `k` clusters only if there are fewer than `k` distinct rows.
    """
    centroids, means = _fit_kmeans(matrix, k, max_reassigned_fraction)

    def assign_batch(batch: RowBatch) -> Iterator[dict]:
        cluster_ids = _assign_clusters(batch, centroids)
        squared_distances = (
            _squared_norms(batch)
            + _relative_distances(batch, means)[
                np.arange(len(cluster_ids)), cluster_ids
            ]
        )
        yield {
            "s": batch.ids,
            "cluster_id": cluster_ids.astype(np.int32),
            "distance": np.sqrt(np.maximum(squared_distances, 0)),
        }

    return matrix.map(assign_batch, "s STRING, cluster_id INT, distance DOUBLE")


def _squared_norms(batch: RowBatch) -> np.ndarray:
    return np.bincount(batch.row, batch.dosage**2, len(batch.ids))


def _relative_distances(batch: RowBatch, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to each centroid, minus the row's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * batch.times(centroids.T)


def _assign_clusters(batch: RowBatch, centroids: np.ndarray) -> np.ndarray:
    return _relative_distances(batch, centroids).argmin(axis=1)


def _initialize_centres(matrix: SampleMatrix, k: int) -> np.ndarray:
    """Return `k` initial centroids per run: several rotations of a ring around the mean, and a line along PC1."""
    components = compute_principal_components(matrix)
    axes = components.directions * np.sqrt(
        components.scatter / max(matrix.n_samples, 1)
    )
    angles = (
        2 * np.pi * (np.arange(k) + np.arange(_N_ROTATIONS)[:, None] / _N_ROTATIONS) / k
    )
    rings = np.stack([np.cos(angles), np.sin(angles)], axis=-1)
    line = np.column_stack([np.linspace(-1, 1, k), np.zeros(k)])
    return matrix.means + np.concatenate([rings, line[None]]) @ axes.T


def _compute_cluster_sums(
    matrix: SampleMatrix, centroids: np.ndarray, previous_centroids: np.ndarray
) -> np.ndarray:
    """Compute the size, newly assigned count, sum of squared norms and sum of rows per run and cluster in one pass."""

    def aggregate_batch(batch: RowBatch) -> np.ndarray:
        squared_norms, sums = _squared_norms(batch), []
        for current, previous in zip(centroids, previous_centroids):
            cluster_ids = _assign_clusters(batch, current)
            membership = np.eye(len(current))[cluster_ids]
            row_stats = np.column_stack(
                [
                    np.ones(len(cluster_ids)),
                    cluster_ids != _assign_clusters(batch, previous),
                    squared_norms,
                ]
            )
            sums.append(
                np.hstack(
                    [membership.T @ row_stats, batch.transposed_times(membership).T]
                )
            )
        return np.stack(sums)

    return matrix.sum(aggregate_batch, (*centroids.shape[:2], 3 + matrix.n_genes))


def _fit_kmeans(
    matrix: SampleMatrix, k: int, max_reassigned_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return the centroids that define the final assignments, and the resulting cluster means."""
    rng = np.random.default_rng(0)
    centroids = previous_centroids = _initialize_centres(matrix, k)
    centroids_are_means = np.zeros(len(centroids), bool)
    for _ in range(_MAX_ITERATIONS):
        sums = _compute_cluster_sums(matrix, centroids, previous_centroids)
        sizes = sums[..., 0]
        n_reassigned = sums[..., 1].sum(axis=1)
        sum_of_squares = sums[..., 2]
        means = np.where(
            sizes[..., None] > 0,
            sums[..., 3:] / np.maximum(sizes, 1)[..., None],
            centroids,
        )
        inertia = sum_of_squares - sizes * (means**2).sum(axis=2)
        # Dosages are integers, so a cluster with two distinct rows has an inertia of at least 0.5.
        must_split = (sizes == 0).any(axis=1) & (inertia.max(axis=1) > 0.25)
        best_run = np.argmin(inertia.sum(axis=1))
        if (
            centroids_are_means[best_run]
            and not must_split[best_run]
            and n_reassigned[best_run] <= max_reassigned_fraction * matrix.n_samples
        ):
            return previous_centroids[best_run], centroids[best_run]
        for run in np.flatnonzero(must_split):
            empty_cluster = np.argmin(sizes[run])
            cluster_to_split = np.argmax(inertia[run])
            jitter = 1e-3 * rng.standard_normal(matrix.n_genes)
            means[run, [empty_cluster, cluster_to_split]] = (
                means[run, cluster_to_split] + jitter,
                means[run, cluster_to_split] - jitter,
            )
        previous_centroids = centroids
        centroids = means
        centroids_are_means = ~must_split
    raise ConvergenceError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")
