from dataclasses import replace

import numpy as np
import pytest
from earshot.limits import BLOCK_ROWS, WARD_ROWS
from earshot.plans.clustering import (
    birch_clusters,
    birch_grid_search,
    birch_summary_tree,
    svd_birch_clusters,
)
from earshot.sources.store import Store
from earshot.streaming.contexts import stream_birch_clusters
from tests.support import dense
from tests.support.laws import assert_birch, to_sorted_pandas
from tests.support.tables import settings


@pytest.mark.parametrize("job", [birch_clusters, stream_birch_clusters])
@pytest.mark.parametrize("shard_rows", [2048, 200])
def test_contexts_are_summarised_merged_and_labelled(
    spark, medium_dir, job, shard_rows
):
    ids, _, matrix, _ = dense.load_context_tfidf(medium_dir)
    with settings(spark, {BLOCK_ROWS.setting: shard_rows}):
        result = to_sorted_pandas(job(spark, medium_dir), "context_id")

    assert list(result.context_id) == ids
    assert 55 < result.subcluster_id.nunique() < len(ids) / 5
    assert_birch(matrix, result, threshold=0.9, k=55)


@pytest.mark.parametrize(
    "job", [birch_clusters, svd_birch_clusters, stream_birch_clusters]
)
def test_near_duplicate_vectors_form_one_subcluster_across_shards(spark, tables, job):
    near_duplicates = [
        (i, f"{'alike ' * 60} shade{i % 50} own{i}", None) for i in range(5000)
    ]
    out_of_vocabulary = [(i, f"own{i}", None) for i in range(5000, 5300)]
    result = to_sorted_pandas(
        job(spark, tables(context_texts=near_duplicates + out_of_vocabulary)),
        "context_id",
    )
    assert (
        len(result),
        result.subcluster_id.nunique(),
        result.cluster_id.nunique(),
    ) == (5000, 1, 1)


def test_stored_tree_aggregates_child_counts_and_is_not_refitted(
    spark, sample_dir, empty_dir, tmp_path
):
    _, _, matrix, _ = dense.load_context_tfidf(sample_dir)
    with settings(spark, {BLOCK_ROWS.setting: 50}):
        birch_summary_tree(spark, sample_dir, tmp_path, threshold=0.5)
    nodes = {
        row.path: row
        for row in birch_summary_tree(
            spark, empty_dir, tmp_path, threshold=0.5
        ).collect()
    }

    assert (nodes[""].n_contexts, nodes[""].radius) == (
        len(matrix),
        pytest.approx(np.sqrt(matrix.var(axis=0).sum())),
    )
    assert max(row.depth for row in nodes.values()) > 3
    for path, node in nodes.items():
        children = [nodes[path + bit] for bit in "01" if path + bit in nodes]
        assert not children or node[2:4] == tuple(
            np.sum([child[2:4] for child in children], axis=0)
        )


def test_duplicate_vectors_share_cluster(spark, awkward_dir, tight_limits, tmp_path):
    _, _, matrix, _ = dense.load_context_tfidf(awkward_dir)
    result = to_sorted_pandas(
        birch_clusters(spark, awkward_dir, tmp_path, k=6, threshold=0.6, branching=3),
        "context_id",
    )

    assert_birch(matrix, result, threshold=0.6, k=6)
    summary = Store(spark, tmp_path / "birch_k6_threshold0.6_branching3").figures(
        "run_summary"
    )
    assert summary == {
        "k": 6,
        "threshold": 0.6,
        "branching": 3,
        "contexts": len(matrix),
        "clusters_found": 6,
    }


def test_svd_birch_satisfies_invariants_in_exact_projection(spark, sample_dir):
    _, _, matrix, _ = dense.load_context_tfidf(sample_dir)
    result = to_sorted_pandas(
        svd_birch_clusters(spark, sample_dir, dimensions=20, k=8), "context_id"
    )
    assert_birch(dense.svd_project(matrix, 20), result, threshold=0.5, k=8)


def test_grid_search_covers_all_combinations_and_flags_single_best(
    spark, awkward_dir, tmp_path
):
    grid = to_sorted_pandas(
        birch_grid_search(spark, awkward_dir, tmp_path, k=6),
        "threshold",
        "branching_factor",
    )

    assert len(grid.groupby(["threshold", "branching_factor"])) == len(grid) == 15
    assert grid.groupby("threshold").subclusters.mean().is_monotonic_decreasing
    assert list(grid.silhouette[grid.is_best]) == [grid.silhouette.max()]
    assert Store(spark, tmp_path).read(
        "birch_grid", format="csv", header=True
    ).columns == list(grid.columns)
    pivot_df = Store(spark, tmp_path).read(
        "birch_grid_silhouette", format="csv", header=True
    )
    assert pivot_df.columns == ["threshold", "25", "50", "100"]
    assert [float(score) for row in pivot_df.collect() for score in row[1:]] == list(
        grid.silhouette
    )

    _, _, matrix, _ = dense.load_context_tfidf(awkward_dir)
    labels = to_sorted_pandas(
        birch_clusters(spark, awkward_dir, k=6, threshold=0.1, branching=25),
        "context_id",
    ).cluster_id
    assert grid.silhouette[0] == pytest.approx(
        dense.euclidean_silhouette(matrix, labels)
    )


@pytest.mark.parametrize(
    "job",
    [birch_clusters, birch_summary_tree, svd_birch_clusters, stream_birch_clusters],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
