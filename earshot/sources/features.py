"""Storage for the term matrix shared by the clustering jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from earshot.operators.tfidf import TermMatrix
from earshot.runtime import map_concurrently
from earshot.sources.store import Store

FEATURE_TABLES = ("contexts", "vocabulary", "weights")


def load_or_fit_term_matrix(
    store: Store, get_distinct_contexts: Callable[[], DataFrame]
) -> TermMatrix:
    """Load the term matrix, refitting it and rewriting all three feature tables if any is missing.

    ``contexts`` holds the vectorized contexts and their vectors. ``feature_report`` records how many
    were dropped as empty.
    """
    if not store.has(*FEATURE_TABLES, "feature_report"):
        write_term_matrix(store, TermMatrix.fit(get_distinct_contexts()))
    report = store.figures("feature_report")
    return _build_term_matrix(
        store.read("contexts"),
        store.read("vocabulary"),
        report["contexts"],
        report["terms"],
    )


def _build_term_matrix(
    contexts: DataFrame, vocabulary: DataFrame, n_contexts: int, n_terms: int
) -> TermMatrix:
    texts = contexts.drop("indices", "values")
    vectors = contexts.drop("expanded_features")
    return TermMatrix(texts, vocabulary, vectors, n_contexts, n_terms)


def write_term_matrix(store: Store, matrix: TermMatrix) -> None:
    """Write the term matrix for downstream jobs that use this store."""
    contexts = store.save(
        "contexts",
        matrix.rows.join(matrix.contexts.select("id", "expanded_features"), "id"),
    )
    stored_matrix = _build_term_matrix(
        contexts, matrix.vocabulary, matrix.n_contexts, matrix.n_terms
    )
    tables = {
        "vocabulary": matrix.vocabulary.coalesce(1),
        "weights": stored_matrix.weights,
    }
    map_concurrently(store.spark, lambda name: store.write(name, tables[name]), tables)
    n_dropped = matrix.n_contexts - contexts.count()
    store.report(
        "feature_report",
        contexts=matrix.n_contexts,
        dropped_as_empty=n_dropped,
        terms=matrix.n_terms,
    )
