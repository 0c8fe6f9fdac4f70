"""DuckDB reference queries that the tests use to verify the output of the term matrix jobs."""

from earshot.plans.names_sql import unicode_lower_sql


def tokenize_sql(text_expr: str) -> str:
    return rf"unnest(regexp_extract_all({unicode_lower_sql(text_expr)}, '[\p{{L}}\p{{N}}_]{{2,}}'))"


def term_matrix_ctes(
    source_table: str = "context_texts",
    cap: str = "LIMIT 5678",
    min_df: int = 5,
    max_df: float = 0.95,
) -> str:
    """Build the ``contexts``, ``term_counts``, ``vocabulary`` and ``weights`` CTEs from ``source_table``."""
    return rf"""
contexts AS (
    SELECT expanded_features, min(context_id) AS context_id,
        first(label_id ORDER BY context_id) FILTER (label_id IS NOT NULL) AS label_id
    FROM {source_table} WHERE expanded_features IS NOT NULL GROUP BY expanded_features
),
n AS (SELECT count(*) FROM contexts),
occurrences AS (
    SELECT context_id, term, count(*) AS times
    FROM (SELECT context_id, {tokenize_sql("expanded_features")} AS term FROM contexts)
    GROUP BY ALL
),
term_counts AS (SELECT term, count(*) AS df, sum(times)::BIGINT AS n_occurrences FROM occurrences GROUP BY term),
vocabulary AS (
    SELECT *, ln((1 + (FROM n)) / (1 + df)) + 1 AS idf FROM term_counts
    WHERE df >= {min_df} AND df <= {max_df} * (FROM n) ORDER BY n_occurrences DESC, term {cap}
),
weights AS (
    SELECT context_id, term, times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY context_id)) AS weight
    FROM occurrences JOIN vocabulary USING (term)
)"""


def histogram_ctes(
    values_sql: str, n_bins: int, bin_expr: str, single_bin_condition: str = "lo = hi"
) -> str:
    """Build the ``histogram`` CTE from a query that returns ``series, x`` rows.

    ``bin_expr`` is an expression over the scaled value ``q``; it is floored to get the bin index.
    """
    return f"""
series_values AS ({values_sql}),
spans AS (SELECT series, min(x) AS lo, max(x) AS hi, avg(x) AS mean, {single_bin_condition} AS flat FROM series_values GROUP BY series),
binned AS (
    SELECT series, if(flat, 0, least({n_bins - 1}, floor({bin_expr}))) AS bin, count(*) AS n
    FROM (SELECT *, {n_bins} * (x - lo) / (hi - lo) AS q FROM series_values JOIN spans USING (series)) GROUP BY ALL
),
histogram AS (
    SELECT series, bin::INT AS bin, lo + bin * (hi - lo) / {n_bins} AS bin_start, coalesce(n, 0) AS n, mean
    FROM (SELECT *, unnest(range(if(flat, 1, {n_bins}))) AS bin FROM spans) LEFT JOIN binned USING (series, bin)
)"""


TERM_MATRIX_CTES = term_matrix_ctes()

TFIDF_WEIGHTS_SQL = f"WITH {TERM_MATRIX_CTES} SELECT * FROM weights"

VOCABULARY_SQL = f"""
WITH {TERM_MATRIX_CTES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, df, n_occurrences, idf FROM vocabulary
"""

VOCABULARY_SIZES_SQL = " UNION ALL ".join(f"""(
WITH {term_matrix_ctes(cap="", min_df=min_df, max_df=max_df)},
shares AS (
    SELECT row_number() OVER heaviest AS place, 100 * sum(total) OVER heaviest / sum(total) OVER () AS share
    FROM (SELECT term, sum(weight) AS total FROM weights GROUP BY term) WINDOW heaviest AS (ORDER BY total DESC, term)
),
sizes AS (
    SELECT keep_percent, coalesce(
        (SELECT min(place) FROM shares WHERE keep_percent < 100 AND round(share, 9) >= keep_percent),
        (SELECT count(*) FROM vocabulary)) AS n_terms
    FROM (SELECT unnest([80, 90, 95, 100]) AS keep_percent)
),
cells AS (
    FROM weights JOIN (SELECT term, row_number() OVER (ORDER BY n_occurrences DESC, term) AS place FROM vocabulary)
    USING (term)
)
SELECT {min_df} AS min_df, {max_df}::DOUBLE AS max_df, keep_percent, n_terms, count(term) AS n_nonzero,
    count(DISTINCT context_id) AS n_vectors, (FROM n) - n_vectors AS n_empty
FROM sizes LEFT JOIN cells ON place <= n_terms GROUP BY keep_percent, n_terms
)""" for min_df, max_df in ((5, 0.95), (1, 1.0)))

NON_EMPTY_CONTEXTS_SQL = f"""
WITH {TERM_MATRIX_CTES}
SELECT context_id, expanded_features, count(*)::INT AS n_terms
FROM contexts JOIN weights USING (context_id) GROUP BY ALL
"""

MATRIX_REPORT_SQL = f"""
WITH {TERM_MATRIX_CTES},
totals AS (SELECT term, count(*) AS df, sum(weight) AS total FROM weights GROUP BY term),
running AS (
    SELECT df, (row_number() OVER heaviest)::INT AS place, sum(total) OVER heaviest / sum(total) OVER () AS share
    FROM totals WINDOW heaviest AS (ORDER BY total DESC, term)
),
shape AS (SELECT count(DISTINCT context_id) AS n_rows FROM weights)
SELECT (FROM shape) AS n_rows, count(*) AS n_terms, coalesce(sum(df), 0)::BIGINT AS n_nonzero,
    100 * (1 - sum(df) / ((FROM shape) * count(*))) AS sparsity_percent,
    avg(df) AS mean_df, median(df) AS median_df, max(df) AS max_df,
    min(place) FILTER (share >= 0.8) AS terms_for_80, min(place) FILTER (share >= 0.9) AS terms_for_90,
    min(place) FILTER (share >= 0.95) AS terms_for_95
FROM running
"""

TOP_TERMS_SQL = f"""
WITH {TERM_MATRIX_CTES},
means AS (
    SELECT term, sum(weight) / (SELECT count(DISTINCT context_id) FROM weights) AS mean_weight
    FROM weights GROUP BY term
)
SELECT (row_number() OVER (ORDER BY round(mean_weight, 12) DESC, term))::INT AS rank, * FROM means QUALIFY rank <= 200
"""

WEIGHT_HISTOGRAM_SQL = f"""
WITH {TERM_MATRIX_CTES}, {histogram_ctes("SELECT 0 AS series, weight AS x FROM weights", 50, "round(q, 9)", "hi - lo < 1e-12")}
SELECT bin, bin_start, n AS n_weights FROM histogram
"""

DOCUMENT_FREQUENCY_HISTOGRAM_SQL = f"""
WITH {TERM_MATRIX_CTES}, {histogram_ctes("SELECT 0 AS series, df AS x FROM vocabulary", 50, "q")}
SELECT bin, bin_start, n AS n_terms FROM histogram
"""

CUMULATIVE_IMPORTANCE_SQL = f"""
WITH {term_matrix_ctes(cap="")},
means AS (SELECT term, sum(weight) / (FROM n) AS mean_weight FROM weights GROUP BY term)
SELECT term, row_number() OVER heaviest AS rank, mean_weight,
    100 * sum(mean_weight) OVER heaviest / sum(mean_weight) OVER () AS cumulative_percent
FROM means WINDOW heaviest AS (ORDER BY round(mean_weight, 12) DESC, term)
"""

TERMS_PER_CONTEXT_SQL = f"""
WITH {TERM_MATRIX_CTES}
SELECT n_terms, count(*) AS n_contexts, count(*) / (FROM n) AS share,
    (SELECT 100 * (1 - sum(df) / ((FROM n) * count(*))) FROM vocabulary) AS sparsity_percent
FROM (SELECT count(term)::INT AS n_terms FROM contexts LEFT JOIN weights USING (context_id) GROUP BY context_id)
GROUP BY n_terms
"""
