"""Node degrees and connected components, computed from an adjacency matrix."""

import numpy as np


def find_connected_components(ids: list[int], adjacency: np.ndarray) -> list[tuple]:
    """Return (id, degree, component id, is representative) per node. A component's smallest id represents it."""
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    labels = np.array(ids)
    while (
        (min_labels := np.where(adjacency, labels, max(ids)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return list(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            labels.tolist(),
            (labels == ids).tolist(),
        )
    )
