import pytest
from earshot.plans import features, names
from earshot.plans.inputs import get_or_fit_term_matrix
from earshot.sources.tables import read_table

# Use five names per category so the shared term meets the minimum document frequency and the unique terms do not.
NAMES = [f"{category} {category}{i}" for category in ("rain", "gym") for i in range(5)]
ENTRIES = [("u", "Some Band", "t", name) for name in NAMES]
LABELS = [(name, 1 if name.startswith("rain") else 2) for name in NAMES]


def make_export_lines(*playlists: str) -> list[tuple]:
    return [
        (line_number, 0, None, f'"v","New Band","t","{name}"')
        for line_number, name in enumerate(playlists)
    ]


def test_clustering_jobs_use_selected_vocabulary(spark, sample_dir, tmp_path):
    (stats,) = features.choose_vocabulary_size(
        spark, sample_dir, tmp_path, limits="2:0.5", percents="60"
    ).collect()
    vectors = get_or_fit_term_matrix(spark, sample_dir, tmp_path).vectors
    assert (vectors.width, vectors.cells, vectors.count) == (
        stats.n_terms,
        stats.n_nonzero,
        stats.n_vectors,
    )
