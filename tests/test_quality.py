import numpy as np
import pytest

from earshot.limits import BLOCK_ROWS
from earshot.operators.clustering import quality
from earshot.plans.quality import silhouette_by_context, silhouette_euclidean
from earshot.runtime import create_local_dataframe
from tests.support import dense
from tests.support.laws import to_sorted_pandas
from tests.support.tables import settings

FOUR_POINTS = [[1.0, 0.0], [0.8, 0.6], [0.0, 1.0], [-0.6, 0.8]]


def labelled(spark, points, *labels_by_run):
    rows = [
        (run, point_id, int(label), list(points[point_id]))
        for run, labels in enumerate(labels_by_run)
        for point_id, label in enumerate(labels)
    ]
    return create_local_dataframe(
        spark, rows, "run int, id bigint, label bigint, values array<double>"
    )


def test_quality_metrics_match_hand_computed_values(spark):
    df = labelled(spark, FOUR_POINTS, [0, 0, 1, 1])
    cosine = to_sorted_pandas(quality.cosine_silhouettes(df, 2), "id").silhouette
    assert list(cosine) == pytest.approx([11 / 13, 5 / 7, 5 / 7, 11 / 13])
    assert quality.euclidean_silhouette(df, 2).first().silhouette == pytest.approx(
        0.528595, abs=1e-6
    )
    assert list(
        to_sorted_pandas(quality.davies_bouldin(df, 2), "label").worst_ratio
    ) == pytest.approx([0.471405] * 2, abs=1e-6)
    assert list(
        to_sorted_pandas(quality.compactness(df, 2), "label").compactness
    ) == pytest.approx([0.948683] * 2, abs=1e-6)


def test_silhouette_and_davies_bouldin_are_undefined_for_single_cluster(spark):
    df = labelled(spark, FOUR_POINTS, [7] * 4)
    assert (
        quality.cosine_silhouettes(df, 2).count()
        == quality.euclidean_silhouette(df, 2).count()
        == 0
    )
    assert quality.davies_bouldin(df, 2).first().worst_ratio is None


def test_multiple_runs_are_scored_independently_across_blocks(spark, tight_limits):
    rng = np.random.default_rng(0)
    points = dense.normalize_rows(rng.normal(size=(45, 3)))
    runs = [points[:, 0] > 0, rng.integers(0, 25, 45)]
    df = labelled(spark, points, *runs)

    cosine = (
        to_sorted_pandas(quality.cosine_silhouettes(df, 3), "run")
        .groupby("run")
        .silhouette.mean()
    )
    assert list(cosine) == pytest.approx(
        [dense.mean_silhouette(1 - points @ points.T, labels) for labels in runs]
    )
    euclidean = to_sorted_pandas(
        quality.euclidean_silhouette(df, 3, error=0), "run"
    ).silhouette
    assert list(euclidean) == pytest.approx(
        [dense.euclidean_silhouette(points, labels) for labels in runs]
    )


@pytest.mark.parametrize(
    ("folder", "probes", "error"),
    [("awkward_dir", 2048, 1e-6), ("medium_dir", 200, 0.02)],
)
def test_euclidean_silhouette_is_within_tolerance(
    spark, request, folder, probes, error
):
    data_dir = request.getfixturevalue(folder)
    _, _, matrix, labels = dense.load_context_tfidf(data_dir)
    points, labels = matrix[[label is not None for label in labels]], [
        label for label in labels if label is not None
    ]
    with settings(spark, {BLOCK_ROWS.setting: probes}):
        (result,) = silhouette_euclidean(spark, data_dir, error).collect()

    assert result[:2] == (len(labels), len(set(labels)))
    assert result.silhouette == pytest.approx(
        dense.euclidean_silhouette(points, labels), abs=error
    )


def test_missing_labels_are_logged(spark, tables, caplog):
    data_dir = tables(context_texts=[(1, "some words", None)])
    assert silhouette_by_context(spark, data_dir).count() == 0
    assert "has a label in 'label_id'" in caplog.text
    assert silhouette_euclidean(spark, data_dir).collect() == [(0, 0, None)]
