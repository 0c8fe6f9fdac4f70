import numpy as np
import pytest
from earshot.plans.features import svd_projection, svd_variance_curve
from earshot.plans.quality import context_map_2d
from tests.support import dense
from tests.support.laws import to_sorted_pandas
from tests.support.tables import settings


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_projection_preserves_top_singular_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids, _, matrix, _ = dense.load_context_tfidf(data_dir)
    result = to_sorted_pandas(svd_projection(spark, data_dir), "context_id")
    coords = np.stack(result.coords)
    expected = np.linalg.svd(matrix, compute_uv=False)[:200] ** 2
    actual = (coords**2).sum(axis=0)

    assert list(result.context_id) == ids
    assert len(actual) == len(expected)
    assert (np.diff(actual) <= 1e-9).all()
    assert actual[:10] == pytest.approx(expected[:10], rel=1e-4)
    assert actual.sum() >= 0.995 * expected.sum()
    assert np.linalg.norm(coords, axis=1).max() <= 1 + 1e-9


def test_variance_curve_matches_explained_variance_ratios(spark, medium_dir):
    _, _, matrix, _ = dense.load_context_tfidf(medium_dir)
    curve = to_sorted_pandas(svd_variance_curve(spark, medium_dir), "component")
    expected_ratios = (
        dense.svd_project(matrix, 1500).var(axis=0) / matrix.var(axis=0).sum()
    )

    assert list(curve.component) == list(range(1, len(expected_ratios) + 1))
    assert np.allclose(curve.cumulative_ratio, expected_ratios.cumsum(), atol=1e-6)
    assert np.allclose(curve.cumulative_ratio, curve.variance_ratio.cumsum())
    assert (curve.reaches_80 == (curve.cumulative_ratio >= 0.8)).all()
    assert (curve.reaches_90 == (curve.cumulative_ratio >= 0.9)).all()


def test_context_map_uses_top_two_components_of_labelled_texts(spark, medium_dir):
    ids, _, matrix, labels = dense.load_context_tfidf(medium_dir, labelled_only=True)
    points = to_sorted_pandas(context_map_2d(spark, medium_dir), "context_id")

    assert (list(points.context_id), list(points.label_id)) == (ids, labels)
    assert np.allclose(
        np.abs(points[["x", "y"]]), np.abs(dense.svd_project(matrix, 2)), atol=1e-4
    )


def test_single_term_context_map_lies_on_x_axis(spark, tables):
    texts = [(i, f"alone rare{i}", 1) for i in range(5)] + [(9, "other", 1)]
    points = context_map_2d(spark, tables(context_texts=texts)).collect()
    assert [(abs(point.x), point.y) for point in points] == [(pytest.approx(1), 0)] * 5


@pytest.mark.parametrize("job", [svd_projection, svd_variance_curve, context_map_2d])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
