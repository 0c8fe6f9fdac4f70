import pytest

from earshot.operators.tfidf import TermMatrix
from earshot.plans import features, graphs, names_sql
from earshot.plans.clustering import choose_k_by_elbow
from earshot.runtime import create_local_dataframe
from earshot.sources.store import Store
from tests.support import dense
from tests.support.compare import assert_same_table, run_sql
from tests.support.tables import simulate_incomplete_write


def fit(spark, texts: list[str], **limits) -> TermMatrix:
    return TermMatrix.fit(
        create_local_dataframe(
            spark, enumerate(texts), "id bigint, expanded_features string"
        ),
        **limits
    )


def test_tfidf_weights_match_hand_computed_values(spark):
    weights = fit(
        spark, ["run Run gym", "run party", "party night"], min_df=1, max_df_share=1.0
    ).weights
    assert {
        (row.context_id, row.term): row.weight for row in weights.collect()
    } == pytest.approx(
        {
            (0, "run"): 0.835592,
            (0, "gym"): 0.549351,
            (1, "run"): 0.707107,
            (1, "party"): 0.707107,
            (2, "party"): 0.605349,
            (2, "night"): 0.795961,
        },
        abs=1e-6,
    )


@pytest.mark.parametrize(
    ("cap", "kept"), [(None, ["five", "fünf", "nineteen"]), (2, ["five", "nineteen"])]
)
def test_frequency_limits_are_inclusive_and_max_terms_breaks_ties_by_term(
    spark, cap, kept
):
    frequencies = {"four": 4, "fünf": 5, "five": 5, "nineteen": 19, "twenty": 20}
    texts = [
        " ".join(term for term, doc_freq in frequencies.items() if doc_id < doc_freq)
        for doc_id in range(20)
    ]
    vocabulary = fit(spark, texts, max_terms=cap).vocabulary
    assert sorted((row.term_id, row.term) for row in vocabulary.collect()) == list(
        enumerate(kept)
    )


def test_feature_store_is_reused_unless_a_table_is_incomplete(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path)
    weights = features.tfidf_feature_store(spark, awkward_dir, tmp_path).toArrow()
    assert store.figures("feature_report")["dropped_as_empty"] >= 3
    assert_same_table(
        features.tfidf_feature_store(spark, tmp_path / "nowhere", tmp_path).toArrow(),
        weights,
    )

    simulate_incomplete_write(store.path("vocabulary"))
    assert_same_table(
        features.tfidf_feature_store(spark, awkward_dir, tmp_path).toArrow(), weights
    )
    assert store.path("weights").endswith("v00002")


@pytest.mark.parametrize(
    "job",
    [
        features.tfidf_analysis_report,
        features.svd_variance_curve,
        choose_k_by_elbow,
        graphs.knn_graph_store,
        graphs.mutual_graph,
    ],
)
def test_completed_results_are_reused_without_reading_inputs(
    spark, awkward_dir, tmp_path, job
):
    expected = job(spark, awkward_dir, tmp_path).toArrow()
    assert_same_table(job(spark, tmp_path / "nowhere", tmp_path).toArrow(), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_diagnostics_count_contexts_without_a_vector(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = run_sql(names_sql.DISTINCT_CONTEXTS_SQL, data_dir)[
        "expanded_features"
    ].to_pylist()
    vectorized_texts, terms, _ = dense.tfidf({text: text for text in texts})
    empty_contexts = set(texts) - set(vectorized_texts)
    (report,) = features.empty_context_diagnostics(spark, data_dir).collect()

    assert report[:3] == (len(texts), len(terms), len(empty_contexts))
    assert report.empty_percent == (
        pytest.approx(100 * len(empty_contexts) / len(texts)) if texts else None
    )
    assert (
        len(report.examples)
        == len(empty_contexts & set(report.examples))
        == min(10, len(empty_contexts))
    )
