"""DuckDB reference queries for the streaming jobs' final state. Tests compare job output against these."""

from earshot.plans.features_sql import TERM_MATRIX_CTES
from earshot.plans.ingest_sql import HEALED_CTES
from earshot.plans.names_sql import FLAGGED_CTES
from earshot.plans.recommendation_sql import SPLIT_CTE

REPAIRED_LINES_SQL = f"WITH {HEALED_CTES} SELECT * FROM kept"

DAILY_OUTCOMES_SQL = f"""
WITH {HEALED_CTES} SELECT exported_at::DATE AS export_day, outcome, count(*) AS n_lines FROM healed GROUP BY ALL
"""

COUNTED_NAME_FLAGS_SQL = f"""
WITH {FLAGGED_CTES} SELECT playlistname, homogenized_playlist, is_contextual, n_entries FROM flags
"""

BASKETS_SQL = f"""
WITH {SPLIT_CTE}
SELECT cluster_id, user_id, list(trackname ORDER BY trackname) AS tracks, count(*)::INT AS n_tracks
FROM held GROUP BY ALL
"""

TERM_COUNTS_SQL = f"WITH {TERM_MATRIX_CTES} SELECT *, term IN (SELECT term FROM vocabulary) AS in_vocabulary FROM term_counts"
