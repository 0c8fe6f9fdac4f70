"""Tests that bound the pairwise vector products and shuffle volume of clustering algorithms and metrics."""

import numpy as np
import pyarrow as pa
import pytest

from earshot.limits import BLOCK_ROWS, BROADCAST_BYTES, WARD_ROWS
from earshot.operators.clustering import quality
from earshot.operators.linalg.blocks import SparseRows
from earshot.plans.clustering import raw_vs_svd_sweep
from tests.support import dense
from tests.support.laws import to_sorted_pandas
from tests.support.tables import dense_vectors, settings, sparse_vectors


def make_clustered_vectors(
    n_rows: int, n_clusters: int, n_features: int = 400
) -> np.ndarray:
    rng = np.random.default_rng(0)
    term_masks = rng.random((n_clusters, n_features)) < 0.03
    return dense.normalize_rows(
        term_masks[np.arange(n_rows) % n_clusters]
        * rng.uniform(0.5, 1, (n_rows, n_features))
    )


def test_silhouette_aggregates_distances_per_label_before_shuffle(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(400, 3))
    labels = np.arange(400) % 4
    labelled_df = dense_vectors(spark, points).table.selectExpr(
        "0 AS run", "id", "id % 4 AS label", "values"
    )
    original_map_chunks = quality.map_chunks
    row_counts = []

    def map_chunks_spy(*args):
        row_counts.append(original_map_chunks(*args).count())
        return original_map_chunks(*args)

    monkeypatch.setattr(quality, "map_chunks", map_chunks_spy)
    with settings(spark, {BLOCK_ROWS.setting: 200}):
        actual = (
            quality.euclidean_silhouette(labelled_df, 3, error=0).first().silhouette
        )
    assert actual == pytest.approx(dense.euclidean_silhouette(points, labels))
    assert sum(row_counts) == 2 * len(points)


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES.setting: 0, BLOCK_ROWS.setting: 2}],
    ids=["small", "large"],
)
def test_compactness_compares_vectors_only_to_assigned_centroid(
    spark, monkeypatch, limits
):
    monkeypatch.setattr(
        quality, "compare", lambda *_: pytest.fail("All pairs were compared.")
    )
    points = make_clustered_vectors(90, 20)
    labels = np.maximum(np.arange(90) // 3, 15)
    labelled_df = sparse_vectors(spark, points).table.selectExpr(
        "0 AS run", "greatest(id DIV 3, 15) AS label", "*"
    )
    with settings(spark, limits):
        actual = to_sorted_pandas(quality.compactness(labelled_df, 400), "label")

    centroids, assignments = dense.compute_centroids(points, labels)
    cosines = (points * dense.normalize_rows(centroids)[assignments]).sum(axis=1)
    assert actual.n_contexts.tolist() == np.bincount(assignments).tolist()
    assert np.allclose(
        actual.compactness, np.bincount(assignments, cosines) / np.bincount(assignments)
    )


def test_raw_vs_svd_sweep_does_not_join_labels_to_vectors(spark, tables, monkeypatch):
    monkeypatch.setattr(
        quality, "lookup", lambda *_, **__: pytest.fail("Vectors were joined.")
    )
    texts = [(i, f"topic{i % 20} own{i}", None) for i in range(120)]
    rows = raw_vs_svd_sweep(spark, tables(context_texts=texts)).collect()
    assert len(rows) == 8
    assert [row.silhouette for row in rows] == pytest.approx([1] * 8)
