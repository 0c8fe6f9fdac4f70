import itertools

import numpy as np
import pytest

from earshot.limits import BLOCK_ROWS, BROADCAST_BYTES, TASK_ARCS
from earshot.plans import graphs, graphs_sql
from earshot.sources.store import Store
from tests.support import dense
from tests.support.compare import run_sql
from tests.support.laws import (
    assert_good_communities,
    assert_good_cut,
    to_sorted_pandas,
)
from tests.support.tables import settings

EDGE_SCHEMA = "src bigint, dst bigint, weight double"
TWO_TRIANGLES = [
    (a, b, 1.0) for a, b in [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6), (4, 6)]
]


def make_cliques(count: int, size: int) -> list[tuple]:
    return [
        (100 * c + a, 100 * c + b, 1.0)
        for c in range(count)
        for a, b in itertools.combinations(range(size), 2)
    ]


def collect_labels(df) -> dict:
    return {row[0]: row[1] for row in df.collect()}


@pytest.mark.parametrize("mutual", [False, True])
@pytest.mark.parametrize(
    ("folder", "task_arcs"), [("medium_dir", 500_000), ("awkward_dir", 100)]
)
def test_communities_match_sequential_louvain(
    spark, request, folder, task_arcs, mutual, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    edges = dense.load_edges(data_dir, mutual)
    job = graphs.louvain_mutual_communities if mutual else graphs.louvain_communities
    with settings(spark, {TASK_ARCS.setting: task_arcs}):
        result = job(spark, data_dir, tmp_path)
    labels = collect_labels(result)

    assert_good_communities(edges, labels)
    assert all(
        label <= node and labels[label] == label for node, label in labels.items()
    )
    assert result.first().modularity == pytest.approx(dense.modularity(edges, labels))
    summary = Store(
        spark, tmp_path / ("louvain_mutual" if mutual else "louvain")
    ).figures("run_summary")
    assert (summary["nodes"], summary["edges"]) == (len(labels), len(edges))
    if mutual:
        components = collect_labels(graphs.mutual_graph_islands(spark, data_dir))
        assert all(
            components[node] == components[label] for node, label in labels.items()
        )


def test_two_connected_triangles_form_separate_clusters(spark, tables):
    data_dir = tables(similarity_arcs=TWO_TRIANGLES)
    communities = graphs.louvain_communities(spark, data_dir)
    assert collect_labels(communities) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
    assert communities.first().modularity == pytest.approx(5 / 14)

    clusters = to_sorted_pandas(
        graphs.spectral_graph_clusters(spark, data_dir, k=2), "node_id"
    ).cluster_id
    assert dense.partition(clusters) == dense.partition("aaabbb")


def test_k_above_node_count_yields_singleton_clusters(spark, tables):
    labels = collect_labels(
        graphs.spectral_graph_clusters(spark, tables(similarity_arcs=TWO_TRIANGLES))
    )
    assert sorted(labels.values()) == list(range(6))


@pytest.mark.parametrize(
    ("folder", "block_rows"),
    [("sample_dir", 2048), ("awkward_dir", 2048), ("medium_dir", 100)],
)
def test_spectral_cut_matches_exact_reference(spark, request, folder, block_rows):
    data_dir = request.getfixturevalue(folder)
    with settings(spark, {BLOCK_ROWS.setting: block_rows}):
        labels = collect_labels(graphs.spectral_graph_clusters(spark, data_dir))
    assert_good_cut(dense.load_edges(data_dir), labels, k=55)


def test_connected_components_are_not_split_when_there_are_at_least_k(
    spark, tables, tmp_path
):
    labels = collect_labels(
        graphs.spectral_graph_clusters(
            spark, tables(similarity_arcs=make_cliques(7, 3)), tmp_path, k=3
        )
    )
    assert Store(spark, tmp_path / "spectral_k3").figures("run_summary")[
        "dealt_whole_islands"
    ]
    assert all(label == labels[node - node % 100] for node, label in labels.items())
    assert set(labels.values()) == {0, 1, 2}


def test_stored_graph_clustering_runs_four_methods_and_reuses_results(
    spark, sample_dir, empty_dir, tmp_path
):
    edge_rows = graphs.knn_graph_store(spark, sample_dir, tmp_path).collect()
    (graph_path,) = tmp_path.glob("knn_*")
    all_edges = {(row.src, row.dst): row.weight for row in edge_rows}
    mutual_edges = {(row.src, row.dst): 1.0 for row in edge_rows if row.is_mutual}
    result = to_sorted_pandas(
        graphs.stored_graph_clustering(spark, empty_dir, tmp_path, graph_path),
        "method",
        "context_id",
    )

    assert list(result.method.unique()) == [
        "louvain",
        "louvain_mutual",
        "spectral",
        "spectral_mutual",
    ]
    for method, rows in result.groupby("method"):
        edges = mutual_edges if method.endswith("mutual") else all_edges
        labels = dict(zip(rows.context_id, rows.cluster_id))
        if method.startswith("louvain"):
            assert_good_communities(edges, labels)
        else:
            assert_good_cut(edges, labels, k=result.n_clusters[0])
        assert set(rows.n_clusters) == {rows.cluster_id.nunique()}
        assert np.allclose(rows.modularity, dense.modularity(edges, labels))
    graphs.stored_graph_clustering(spark, empty_dir, tmp_path, graph_path)
    assert not list(tmp_path.rglob("v00002"))


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_eigengap_matches_exact_eigenvalues(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    laplacian = run_sql(graphs_sql.NORMALIZED_LAPLACIAN_SQL, data_dir).to_pandas()
    expected = np.linalg.eigvalsh(
        laplacian.pivot(index="row_id", columns="col_id", values="value").fillna(0)
    )[:330]
    result = to_sorted_pandas(graphs.eigengap_k(spark, data_dir), "k")

    assert np.allclose(result.eigenvalue, expected, atol=1e-3)
    assert np.allclose(
        result.gap, np.append(np.diff(result.eigenvalue), np.nan), equal_nan=True
    )
    assert list(result.k[result.is_chosen]) == [result.gap[1:].idxmax() + 1]


def test_sweep_appends_only_new_k_values(spark, awkward_dir, tmp_path):
    initial = to_sorted_pandas(
        graphs.spectral_k_sweep(spark, awkward_dir, tmp_path, first_k=4, last_k=6), "k"
    )
    extended = to_sorted_pandas(
        graphs.spectral_k_sweep(spark, awkward_dir, tmp_path, first_k=4, last_k=7), "k"
    )

    assert list(extended.k) == list(extended.clusters_found) == [4, 5, 6, 7]
    assert list(extended.silhouette[:3]) == list(initial.silhouette)
    assert list(extended.silhouette[extended.is_best]) == [extended.silhouette.max()]
    assert (extended.davies_bouldin > 0).all()
    assert (
        Store(spark, tmp_path)
        .read("spectral_sweep", format="csv", sep="\t", header=True)
        .count()
        == 4
    )


def test_interrupted_sweep_persists_correct_scores_for_completed_k(
    spark, sample_dir, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    original_append = Store.append

    def append_then_raise(*args, **kwargs):
        original_append(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Store, "append", append_then_raise)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        graphs.spectral_k_sweep(spark, sample_dir, tmp_path, first_k=5, last_k=7)
    (row,) = store.read(
        "spectral_sweep", graphs.SWEEP_SCHEMA, "csv", sep="\t", header=True
    ).collect()

    _, _, matrix, _ = dense.load_context_tfidf(sample_dir)
    labels = to_sorted_pandas(
        store.read("spectral_sweep_labels").where("k = 5"), "node_id"
    ).cluster_id
    centroids, groups = dense.compute_centroids(matrix, labels)
    scatter = np.bincount(
        groups, np.linalg.norm(matrix - centroids[groups], axis=1)
    ) / np.bincount(groups)
    centroid_distances = np.linalg.norm(
        centroids[:, None] - centroids, axis=2
    ) + np.diag([np.inf] * 5)
    davies_bouldin = (
        ((scatter[:, None] + scatter) / centroid_distances).max(axis=1).mean()
    )
    assert tuple(row) == pytest.approx(
        (5, 5, dense.euclidean_silhouette(matrix, labels), davies_bouldin)
    )


@pytest.mark.parametrize(
    "job",
    [
        graphs.louvain_communities,
        graphs.spectral_graph_clusters,
        graphs.stored_graph_clustering,
        graphs.eigengap_k,
        graphs.spectral_k_sweep,
        graphs.knn_approximate,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
