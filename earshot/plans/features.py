"""Jobs that vectorise context texts and profile the resulting term matrix."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from earshot.operators import term_analysis
from earshot.operators.histograms import histogram, compute_bins
from earshot.operators.linalg.svd import truncated_svd
from earshot.operators.tfidf import (
    MAX_DF_SHARE,
    MAX_TERMS,
    MIN_DF,
    TermMatrix,
    assign_text_ids,
)
from earshot.plans.inputs import load_context_texts, get_or_fit_term_matrix
from earshot.plans.names import distinct_contexts
from earshot.runtime import map_concurrently, create_local_dataframe, materialize
from earshot.sources.features import load_or_fit_term_matrix, write_term_matrix
from earshot.sources.store import Store

HISTOGRAM_BINS = 50
LATENT_DIMENSIONS = 200
CURVE_COMPONENTS = 1500


def tfidf_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the contexts, the vocabulary and the L2-normalised TF-IDF weights, and return the weights."""
    store = Store(spark, output_dir)
    load_or_fit_term_matrix(store, lambda: load_context_texts(spark, data_dir))
    return store.read("weights")


def vocabulary(
    spark: SparkSession,
    data_dir: str,
    max_terms: int | None = MAX_TERMS,
    min_df: int = MIN_DF,
    max_df: float = MAX_DF_SHARE,
) -> DataFrame:
    """Fit the vocabulary on the context texts and return each term's frequencies and inverse document frequency."""
    return TermMatrix.fit(
        load_context_texts(spark, data_dir), min_df, max_df, max_terms
    ).vocabulary


def choose_vocabulary_size(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: str = "5:0.95,1:1.0",
    percents: str = "80,90,95,100",
) -> DataFrame:
    """Report the vocabulary size and number of empty contexts for each target percentage of total TF-IDF weight.

    ``limits`` is a comma-separated list of ``min_df:max_df`` pairs: the minimum number and maximum fraction of
    contexts a term may occur in. The matrix for the first pair and the first percentage is stored and reused by
    clustering jobs with the same ``output_dir``.
    """
    df_limits = [
        (int(min_df), float(max_df))
        for min_df, max_df in (pair.split(":") for pair in limits.split(","))
    ]
    target_percents = [int(percent) for percent in percents.split(",")]
    contexts = materialize(load_context_texts(spark, data_dir))

    def evaluate_limits(bounds: tuple[int, float]) -> list[tuple]:
        matrix = TermMatrix.fit(contexts, *bounds, max_terms=None)
        sizes = term_analysis.vocabulary_sizes(matrix, target_percents)
        if bounds == df_limits[0]:
            write_term_matrix(
                Store(spark, output_dir),
                TermMatrix.fit(contexts, *bounds, max_terms=sizes[0][0]),
            )
        return [
            (*bounds, percent, *size, matrix.n_contexts - size[-1])
            for percent, size in zip(target_percents, sizes)
        ]

    rows = [
        row
        for result in map_concurrently(spark, evaluate_limits, dict.fromkeys(df_limits))
        for row in result
    ]
    counts_schema = "n_terms bigint, n_nonzero bigint, n_vectors bigint, n_empty bigint"
    return create_local_dataframe(
        spark, rows, f"min_df int, max_df double, keep_percent int, {counts_schema}"
    )


def drop_empty_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contexts with at least one vocabulary term. Only these contexts are clustered."""
    matrix = get_or_fit_term_matrix(spark, data_dir)
    non_empty_contexts = matrix.contexts.join(matrix.rows, "id")
    return non_empty_contexts.selectExpr(
        "id AS context_id", "expanded_features", "size(indices) AS n_terms"
    )


def empty_context_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many of the entries' contexts have no terms left after vocabulary filtering, with examples."""
    return term_analysis.empty_contexts(
        TermMatrix.fit(assign_text_ids(distinct_contexts(spark, data_dir, output_dir)))
    )


def tfidf_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the matrix's size, sparsity, document frequencies and how many terms account for most of its weight."""
    return Store(spark, output_dir).stage(
        "term_analysis",
        lambda: term_analysis.matrix_report(
            get_or_fit_term_matrix(spark, data_dir, output_dir)
        ),
    )


def top_terms(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Return the ``n`` terms with the highest mean TF-IDF weight."""
    return term_analysis.top_terms(get_or_fit_term_matrix(spark, data_dir), n)


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the non-zero TF-IDF weights."""
    weights = materialize(
        get_or_fit_term_matrix(spark, data_dir).cells.select("weight")
    )
    (bins,) = compute_bins(weights, ["weight"], HISTOGRAM_BINS, least_width=1e-12)
    return histogram(weights, bins, "n_weights", decimals=9)


def document_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the vocabulary's document frequencies, for tuning ``min_df`` and ``max_df``."""
    terms = vocabulary(spark, data_dir)
    (bins,) = compute_bins(terms, ["df"], HISTOGRAM_BINS)
    return histogram(terms, bins, "n_terms")


def cumulative_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total weight by term rank in an uncapped vocabulary, for tuning ``max_terms``."""
    return term_analysis.cumulative_importance(
        TermMatrix.fit(load_context_texts(spark, data_dir), max_terms=None)
    )


def terms_per_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of vocabulary term counts per context, including empty contexts."""
    return term_analysis.terms_per_context(get_or_fit_term_matrix(spark, data_dir))


def svd_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = LATENT_DIMENSIONS,
) -> DataFrame:
    """Reduce the sparse context vectors to dense latent coordinates with truncated SVD."""
    vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    return (
        truncated_svd(vectors, dimensions)
        .project(vectors)
        .table.selectExpr("id AS context_id", "values AS coords")
    )


def svd_variance_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = CURVE_COMPONENTS,
) -> DataFrame:
    """Compute the cumulative explained variance of the SVD components and flag where it reaches 80% and 90%."""

    def compute_curve() -> DataFrame:
        ratios = truncated_svd(
            get_or_fit_term_matrix(spark, data_dir, output_dir).vectors, components
        ).variance_ratios
        rows = zip(range(1, len(ratios) + 1), ratios, np.cumsum(ratios), strict=True)
        curve = create_local_dataframe(
            spark, rows, "component int, variance_ratio double, cumulative_ratio double"
        ).coalesce(1)
        return curve.selectExpr(
            "*",
            "cumulative_ratio >= 0.8D AS reaches_80",
            "cumulative_ratio >= 0.9D AS reaches_90",
        )

    return Store(spark, output_dir).stage(f"svd_variance_{components}", compute_curve)
