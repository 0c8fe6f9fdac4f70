import numpy as np
import pytest
from earshot.plans.clustering import spectral_biclusters, spectral_coclusters
from earshot.sources.store import Store
from tests.support import dense
from tests.support.laws import assert_equal_vectors_share_label, to_sorted_pandas


def labels_in_order(result_df, ids: list[int], terms: list[str]) -> list[int]:
    labels = {(row.side, row.member): row.cluster_id for row in result_df.collect()}
    members = [("context", str(context_id)) for context_id in ids] + [
        ("term", term) for term in terms
    ]
    assert len(labels) == len(members)
    return [labels[member] for member in members]


def test_coclusters_are_compact_in_exact_embedding(spark, medium_dir):
    ids, terms, matrix, _ = dense.load_context_tfidf(medium_dir)
    labels = labels_in_order(spectral_coclusters(spark, medium_dir), ids, terms)
    points = dense.cocluster_embedding(matrix)

    assert set(labels) <= set(range(55))
    assert dense.cost(points, labels) <= 1.2 * dense.best_kmeans_cost(points, 55)


def test_biclusters_use_bistochastic_scaling_and_are_not_degenerate(
    spark, medium_dir, tmp_path
):
    ids, terms, matrix, _ = dense.load_context_tfidf(medium_dir)
    result = to_sorted_pandas(
        spectral_biclusters(spark, medium_dir, tmp_path), "side"
    ).set_index(["side", "member"])
    rows = result.loc["context"].loc[list(map(str, ids))]
    columns = result.loc["term"].loc[terms]
    (background,) = set(result.background)
    scaled = (matrix + background) * np.outer(rows.scale, columns.scale)

    assert 0 <= background <= matrix.mean() / 10
    for sums in (scaled.sum(axis=0), scaled.sum(axis=1)):
        assert np.abs(sums / sums.mean() - 1).max() <= 0.01
    u, _, vt = np.linalg.svd(scaled, full_matrices=False)
    for side, points, k in (
        (rows, matrix @ vt[1:7].T, 55),
        (columns, matrix.T @ u[:, 1:7], 10),
    ):
        relative_costs = [
            dense.cost(points[:, [axis]], side.cluster_id) / points[:, axis].var()
            for axis in range(6)
        ]
        best_components = points[:, np.argsort(relative_costs)[:3]]
        assert dense.cost(
            best_components, side.cluster_id
        ) <= 1.2 * dense.best_kmeans_cost(best_components, k)
    assert rows.cluster_id.value_counts(normalize=True).max() < 0.25
    assert Store(spark, tmp_path / "biclusters_k55_terms10_seed42").figures(
        "run_summary"
    )["contexts"] == len(ids)


@pytest.mark.parametrize("job", [spectral_coclusters, spectral_biclusters])
def test_labels_all_contexts_and_terms_and_duplicate_vectors_share_label(
    spark, awkward_dir, job
):
    ids, terms, matrix, _ = dense.load_context_tfidf(awkward_dir)
    labels = labels_in_order(job(spark, awkward_dir), ids, terms)
    assert_equal_vectors_share_label(matrix, labels[: len(ids)])


@pytest.mark.parametrize("job", [spectral_coclusters, spectral_biclusters])
def test_rank_one_matrix_yields_single_cluster(spark, tables, empty_dir, job):
    texts = [(i, f"alone rare{i}", None) for i in range(5)] + [(9, "other", None)]
    assert [
        row.cluster_id for row in job(spark, tables(context_texts=texts)).collect()
    ] == [0] * 6
    assert job(spark, empty_dir).count() == 0
