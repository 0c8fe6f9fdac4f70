"""DuckDB reference queries that tests compare the cluster quality jobs against, using brute-force pairwise computation."""

from earshot.plans.features_sql import TERM_MATRIX_CTES, term_matrix_ctes

_MEMBERS_CTE = """
members AS (
    SELECT context_id, label_id FROM contexts SEMI JOIN weights USING (context_id) WHERE label_id IS NOT NULL
),
sizes AS (SELECT label_id, count(*) AS size FROM members GROUP BY label_id),
cells AS (FROM weights JOIN members USING (context_id))"""

SILHOUETTES_CTE = f"""{_MEMBERS_CTE},
closeness AS (
    SELECT x.context_id, y.label_id AS other, sum(x.weight * y.weight) AS total
    FROM cells x JOIN cells y ON x.term = y.term AND x.context_id <> y.context_id GROUP BY ALL
),
distances AS (
    SELECT context_id, m.label_id, own.size,
        1 - coalesce(max(total) FILTER (other = m.label_id), 0) / (own.size - 1) AS a,
        1 - coalesce(max(total / theirs.size) FILTER (other <> m.label_id), 0) AS b
    FROM members m JOIN sizes own USING (label_id) LEFT JOIN closeness USING (context_id)
    LEFT JOIN sizes theirs ON theirs.label_id = other
    WHERE (SELECT count(*) FROM sizes) > 1 GROUP BY context_id, m.label_id, own.size
),
silhouettes AS (
    SELECT context_id, label_id, if(size = 1 OR abs(b - a) < 1e-9, 0, (b - a) / greatest(a, b)) AS silhouette
    FROM distances
)"""

CENTROIDS_CTE = f"""{_MEMBERS_CTE},
centres AS (SELECT label_id, term, sum(weight / size) AS mean FROM cells JOIN sizes USING (label_id) GROUP BY ALL),
lengths AS (SELECT label_id, sum(mean * mean) AS square FROM centres GROUP BY label_id),
products AS (
    SELECT context_id, label_id, sum(weight * mean) AS product FROM weights JOIN centres USING (term) GROUP BY ALL
),
to_own AS (FROM members JOIN products USING (context_id, label_id) JOIN lengths USING (label_id))"""

CONTEXT_SILHOUETTES_SQL = f"""
WITH {term_matrix_ctes("(FROM context_texts WHERE label_id IS NOT NULL)")}, {SILHOUETTES_CTE}
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM silhouettes
"""

COSINE_SILHOUETTE_SQL = f"""
WITH {TERM_MATRIX_CTES}, {SILHOUETTES_CTE}
SELECT count(*) AS n_contexts, count(DISTINCT label_id) AS n_labels,
    (SELECT avg(silhouette) FROM silhouettes) AS silhouette
FROM members
"""

COMPACTNESS_SQL = f"""
WITH {TERM_MATRIX_CTES}, {CENTROIDS_CTE}
SELECT *, avg(compactness) OVER () AS mean_compactness
FROM (SELECT label_id, count(*) AS n_contexts, avg(product / sqrt(square)) AS compactness
      FROM to_own WHERE label_id <> -1 GROUP BY label_id)
"""

DAVIES_BOULDIN_SQL = f"""
WITH {TERM_MATRIX_CTES}, {CENTROIDS_CTE},
spread AS (
    SELECT label_id, square, count(*) AS n_contexts,
        avg(sqrt(if(1 - 2 * product + square < 1e-12, 0, 1 - 2 * product + square))) AS scatter
    FROM to_own GROUP BY ALL
),
between_centres AS (
    SELECT a.label_id, b.label_id AS other, sum(a.mean * b.mean) AS product
    FROM centres a JOIN centres b USING (term) GROUP BY ALL
),
pairs AS (
    SELECT a.label_id, a.scatter + b.scatter AS width, a.square + b.square - 2 * coalesce(product, 0) AS apart
    FROM spread a JOIN spread b ON a.label_id <> b.label_id
    LEFT JOIN between_centres c ON c.label_id = a.label_id AND c.other = b.label_id
),
ratios AS (SELECT label_id, max(if(apart < 1e-12, 0, width / sqrt(abs(apart)))) AS worst_ratio FROM pairs GROUP BY ALL)
SELECT label_id, n_contexts, scatter, worst_ratio, avg(worst_ratio) OVER () AS db_index
FROM spread LEFT JOIN ratios USING (label_id)
"""

EXTENDED_LABELS_SQL = f"""
WITH {TERM_MATRIX_CTES}, {CENTROIDS_CTE},
options AS (
    SELECT context_id, unnest((SELECT list(label_id) FROM sizes)) AS label_id
    FROM contexts SEMI JOIN weights USING (context_id) WHERE contexts.label_id IS NULL
)
SELECT context_id, label_id, if(distance < 1e-12, 0, distance) AS sq_distance
FROM (SELECT *, 1 - 2 * coalesce(product, 0) + square AS distance
      FROM options JOIN lengths USING (label_id) LEFT JOIN products USING (context_id, label_id))
QUALIFY row_number() OVER (PARTITION BY context_id ORDER BY round(distance, 9), label_id) = 1
"""
