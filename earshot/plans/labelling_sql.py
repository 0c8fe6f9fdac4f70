"""DuckDB reference queries that tests compare the labelling jobs against."""

from earshot.plans.features_sql import TERM_MATRIX_CTES, tokenize_sql
from earshot.plans.ingest_sql import HEALED_ENTRIES_SQL
from earshot.plans.names_sql import ENRICHED_ENTRIES_SQL, enriched_ctes
from earshot.plans.quality_sql import (
    CENTROIDS_CTE,
    COMPACTNESS_SQL,
    DAVIES_BOULDIN_SQL,
    SILHOUETTES_CTE,
)

# This CTE shadows the context_texts table, so the quality queries read the contexts derived from the entries.
_VOTED_LABEL_CTES = f"""
context_texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY expanded_features) AS context_id, expanded_features,
        first(cluster_id ORDER BY votes DESC, cluster_id) FILTER (cluster_id <> -1) AS label_id
    FROM (
        SELECT expanded_features, cluster_id, count(*) AS votes
        FROM ({ENRICHED_ENTRIES_SQL}) LEFT JOIN (SELECT DISTINCT * FROM name_labels) USING (playlistname)
        WHERE is_contextual GROUP BY ALL
    ) GROUP BY expanded_features
)"""

LABEL_QUALITY_SQL = f"""
WITH {_VOTED_LABEL_CTES}, scored AS (WITH {TERM_MATRIX_CTES}, {SILHOUETTES_CTE} FROM silhouettes)
SELECT label_id AS cluster_id, n_contexts, silhouette, compactness,
    (SELECT avg(silhouette) FROM scored) AS mean_silhouette, mean_compactness, db_index
FROM ({COMPACTNESS_SQL}) JOIN ({DAVIES_BOULDIN_SQL}) USING (label_id, n_contexts)
LEFT JOIN (SELECT label_id, avg(silhouette) AS silhouette FROM scored GROUP BY ALL) USING (label_id)
"""

LABELLED_EXPORT_SQL = f"""
WITH {_VOTED_LABEL_CTES}, {TERM_MATRIX_CTES}, {CENTROIDS_CTE},
delivered AS (SELECT user_id, artistname, trackname, playlistname FROM ({HEALED_ENTRIES_SQL})),
arrived AS (WITH {enriched_ctes("delivered", "(FROM delivered UNION ALL FROM playlist_entries)")} FROM enriched),
raw AS (
    SELECT expanded_features, term, count(*) * idf AS raw
    FROM (SELECT expanded_features, {tokenize_sql("expanded_features")} AS term
          FROM (SELECT DISTINCT expanded_features FROM arrived))
    JOIN vocabulary USING (term) GROUP BY expanded_features, term, idf
),
closeness AS (
    SELECT expanded_features, label_id, sum(weight * mean) AS product
    FROM (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY expanded_features)) AS weight FROM raw)
    JOIN centres USING (term) GROUP BY ALL
),
nearest AS (
    SELECT expanded_features, label_id AS nearest_label
    FROM (SELECT DISTINCT expanded_features, unnest((SELECT list(label_id) FROM sizes)) AS label_id FROM raw)
    JOIN lengths USING (label_id) LEFT JOIN closeness USING (expanded_features, label_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY expanded_features ORDER BY round(1 - 2 * coalesce(product, 0) + square, 9), label_id)
)
SELECT user_id, artistname, trackname, playlistname,
    CASE WHEN NOT is_contextual THEN 'not_contextual' WHEN label_id IS NOT NULL THEN 'known'
         WHEN nearest_label IS NULL THEN 'unplaced' ELSE 'nearest' END AS status,
    if(is_contextual, coalesce(label_id, nearest_label), NULL) AS cluster_id
FROM arrived LEFT JOIN (FROM contexts SEMI JOIN members USING (context_id)) USING (expanded_features)
LEFT JOIN nearest USING (expanded_features)
"""
