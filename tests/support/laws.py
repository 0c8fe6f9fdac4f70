"""Invariant and quality assertions for clusterings whose exact labels are unspecified."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support import dense


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def assert_equal_vectors_share_label(matrix: np.ndarray, labels) -> None:
    label_by_vector = {}
    for row, label in zip(matrix, labels, strict=True):
        assert label_by_vector.setdefault(row.round(12).tobytes(), label) == label


def assert_good_kmeans(
    points: np.ndarray, labels, k: int, min_converged_fraction: float = 0.98
) -> None:
    """Assert that nearly every point is assigned to its nearest centroid.

    The cost must also be close to the best of ten reference k-means runs.
    """
    assert set(labels) <= set(range(k))
    centroids, assignments = dense.compute_centroids(points, labels)
    sq_distances = dense.squared_distances(points, centroids)
    sq_errors = sq_distances[np.arange(len(points)), assignments]
    assert (
        np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-9) >= min_converged_fraction
    )
    assert sq_errors.sum() <= dense.best_kmeans_cost(points, k) + 0.03 * len(points)


def assert_birch(
    points: np.ndarray, result: pd.DataFrame, threshold: float, k: int
) -> None:
    """Assert that a result satisfies the BIRCH invariants.

    Subcluster radii are within ``threshold``, each point's nearest subcluster is correct, and the final
    clusters match Ward linkage on the subcluster centroids.
    """
    centroids, assignments = dense.compute_centroids(points, result.subcluster_id)
    sq_distances = dense.squared_distances(points, centroids)
    sq_errors = sq_distances[np.arange(len(points)), assignments]
    assert (
        np.bincount(assignments, sq_errors) / np.bincount(assignments)
    ).max() <= threshold**2 + 1e-9

    nearest = np.searchsorted(
        np.unique(result.subcluster_id), result.nearest_subcluster_id
    )
    assert set(result.nearest_subcluster_id) <= set(result.subcluster_id)
    assert np.allclose(
        sq_distances[np.arange(len(points)), nearest],
        sq_distances.min(axis=1),
        atol=2e-9,
    )

    assert set(result.cluster_id) <= set(range(k))
    labels = np.full(len(centroids), np.nan)
    labels[nearest] = result.cluster_id
    assert dense.partition(result.cluster_id) == dense.partition(
        dense.ward_labels(centroids, k, on_ties=labels)[nearest]
    )
    assert_equal_vectors_share_label(points, result.cluster_id)


def assert_good_communities(edges: dict, labels: dict) -> None:
    assert labels.keys() == {node for pair in edges for node in pair}
    assert (
        dense.modularity(edges, labels)
        >= dense.modularity(edges, dense.sequential_louvain(edges)) - 0.03
    )
    assert dense.best_merge_gain(edges, labels) < 0.005


def assert_good_cut(edges: dict, labels: dict, k: int) -> None:
    assert labels.keys() == {node for pair in edges for node in pair}
    assert set(labels.values()) <= set(range(min(k, len(labels))))
    assert dense.normalized_association(
        edges, labels
    ) >= 0.95 * dense.normalized_association(edges, dense.spectral_labels(edges, k))
