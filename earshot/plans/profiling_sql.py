"""DuckDB reference queries that tests compare the profiling jobs against."""

from earshot.plans.names_sql import ENRICHED_CTES, FLAGGED_CTES

CLUSTERED_CTE = """
clustered AS (
    FROM playlist_entries JOIN (SELECT DISTINCT * FROM name_labels WHERE cluster_id IS NOT NULL) USING (playlistname)
)"""

LABELLED_ENTRIES_SQL = """
SELECT e.*, cluster_id FROM playlist_entries e LEFT JOIN (SELECT DISTINCT * FROM name_labels) USING (playlistname)
"""

DATASET_STATISTICS_SQL = f"""
WITH {FLAGGED_CTES}
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT trackname) AS n_tracks,
    count(DISTINCT playlistname) AS n_names, count(*) FILTER (is_contextual) AS contextual_rows,
    n_rows - contextual_rows AS other_rows, count(DISTINCT playlistname) FILTER (is_contextual) AS contextual_names,
    contextual_rows / nullif(n_rows, 0) AS row_share, contextual_names / nullif(n_names, 0) AS name_share
FROM playlist_entries LEFT JOIN flags USING (playlistname)
"""

COLUMN_COVERAGE_SQL = f"""
WITH {ENRICHED_CTES},
labelled AS (SELECT e.*, cluster_id FROM enriched e LEFT JOIN (SELECT DISTINCT * FROM name_labels) USING (playlistname))
SELECT column_name, (SELECT count(*) FROM labelled) - n_filled AS n_null, n_filled,
    CASE WHEN column_name = 'cluster_id' THEN (SELECT count(DISTINCT cluster_id) FROM labelled) END AS n_labels
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM labelled) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
"""

CLUSTER_PROFILE_SQL = f"""
WITH {CLUSTERED_CTE},
counts AS (
    SELECT cluster_id, count(*) AS n_entries, count(DISTINCT playlistname) AS n_names,
        count(DISTINCT trackname) AS n_tracks
    FROM clustered GROUP BY ALL
),
places AS (
    SELECT *, row_number() OVER (ORDER BY n_entries DESC, cluster_id) AS e,
        row_number() OVER (ORDER BY n_names DESC, cluster_id) AS n,
        row_number() OVER (ORDER BY n_tracks DESC, cluster_id) AS t
    FROM counts
)
SELECT * EXCLUDE (e, n, t), if(e <= 10, e, NULL)::INT AS entries_rank, if(n <= 10, n, NULL)::INT AS names_rank,
    if(t <= 10, t, NULL)::INT AS tracks_rank
FROM places
"""

CLUSTER_SIZES_SQL = f"""
WITH {CLUSTERED_CTE}
SELECT cluster_id, count(*) AS n_entries, count(*) / sum(count(*)) OVER () AS share FROM clustered GROUP BY cluster_id
"""

CLUSTER_NAME_SAMPLE_SQL = f"""
WITH {CLUSTERED_CTE},
drawn AS (
    SELECT cluster_id FROM clustered GROUP BY cluster_id HAVING count(trackname) > 0
    ORDER BY md5('42|' || cluster_id) LIMIT 3
)
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY md5('42|' || playlistname)))::INT AS draw_no,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_names, playlistname, count(DISTINCT trackname) AS n_tracks
FROM clustered JOIN drawn USING (cluster_id) GROUP BY cluster_id, playlistname QUALIFY draw_no <= 5
"""
