"""DuckDB reference queries that tests compare the collaborative filtering jobs against, using pairwise computation."""

from earshot.plans.labelling_sql import LABELLED_EXPORT_SQL
from earshot.plans.profiling_sql import CLUSTERED_CTE

SPLIT_CTE = f"""{CLUSTERED_CTE},
held AS (
    SELECT DISTINCT cluster_id, user_id, trackname FROM clustered WHERE user_id IS NOT NULL AND trackname IS NOT NULL
),
split AS (
    SELECT *, row_number() OVER (basket ORDER BY md5('42|' || user_id || '|' || trackname), trackname)
        <= 2 * (count(*) OVER basket) // 3 AS is_train
    FROM held WINDOW basket AS (PARTITION BY cluster_id, user_id) QUALIFY count(*) OVER basket >= 3
),
users AS (
    SELECT cluster_id, user_id, (count(*) FILTER (NOT is_train))::INT AS n_test,
        count(*) OVER (PARTITION BY cluster_id) AS n_users,
        (row_number() OVER (PARTITION BY cluster_id ORDER BY md5('42|' || user_id), user_id))::INT AS draw_no
    FROM split GROUP BY cluster_id, user_id QUALIFY n_users >= 50
),
whole AS (SELECT split.*, n_users FROM split JOIN users USING (cluster_id, user_id)),
train AS (FROM whole WHERE is_train)"""


def build_collaborative_ctes(baskets: str = "train") -> str:
    """Build the CTEs that define ``neighbors`` and ``cf_lists`` from the ``baskets`` table."""
    return f"""
sized AS (SELECT *, count(*) OVER (PARTITION BY cluster_id, user_id) AS size FROM {baskets}),
neighbors AS (
    SELECT cluster_id, a.user_id, b.user_id AS neighbor_id, count(*) AS n_shared,
        a.size + b.size - count(*) AS n_union, n_shared / n_union AS jaccard
    FROM sized a JOIN sized b USING (cluster_id, trackname) WHERE a.user_id <> b.user_id
    GROUP BY cluster_id, a.user_id, b.user_id, a.size, b.size
),
cf_scores AS (
    SELECT n.cluster_id, n.user_id, trackname, sum(jaccard) AS score
    FROM neighbors n JOIN {baskets} t ON t.cluster_id = n.cluster_id AND t.user_id = neighbor_id GROUP BY ALL
),
cf_lists AS (
    SELECT cluster_id, user_id, trackname,
        (row_number() OVER (PARTITION BY cluster_id, user_id ORDER BY round(score, 9) DESC, trackname))::INT AS rank,
        score
    FROM cf_scores ANTI JOIN {baskets} USING (cluster_id, user_id, trackname)
)"""


HOLDOUT_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split"

EVALUATION_TARGETS_SQL = f"WITH {SPLIT_CTE} SELECT cluster_id, user_id, draw_no, n_users FROM users WHERE draw_no <= 200"

JACCARD_NEIGHBORS_SQL = (
    f"WITH {SPLIT_CTE}, {build_collaborative_ctes()} SELECT * FROM neighbors"
)

COLLABORATIVE_RECOMMENDATIONS_SQL = (
    f"WITH {SPLIT_CTE}, {build_collaborative_ctes()} SELECT * FROM cf_lists"
)

TOP_RECOMMENDATIONS_SQL = f"""
WITH {SPLIT_CTE}, {build_collaborative_ctes("whole")}
SELECT cluster_id, user_id, rank, trackname, score FROM cf_lists WHERE rank <= 10
"""

EXPORT_RECOMMENDATIONS_SQL = f"""
WITH filed AS MATERIALIZED (
    SELECT DISTINCT cluster_id, user_id, trackname FROM ({LABELLED_EXPORT_SQL})
    WHERE cluster_id IS NOT NULL AND user_id IS NOT NULL AND trackname IS NOT NULL
), {SPLIT_CTE},
kept AS (SELECT *, count(*) OVER (PARTITION BY cluster_id, user_id) AS size FROM whole),
seeds AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id, user_id) AS size
    FROM (FROM filed UNION FROM held SEMI JOIN filed USING (cluster_id, user_id))
),
neighbors AS (
    SELECT cluster_id, a.user_id, b.user_id AS neighbor_id, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM seeds a JOIN kept b USING (cluster_id, trackname) WHERE a.user_id <> b.user_id
    GROUP BY cluster_id, a.user_id, b.user_id, a.size, b.size
),
scores AS (
    SELECT n.cluster_id, n.user_id, trackname, sum(jaccard) AS score
    FROM neighbors n JOIN kept t ON t.cluster_id = n.cluster_id AND t.user_id = neighbor_id GROUP BY ALL
)
SELECT cluster_id, user_id,
    (row_number() OVER (PARTITION BY cluster_id, user_id ORDER BY round(score, 9) DESC, trackname))::INT AS rank,
    trackname, score
FROM scores ANTI JOIN seeds USING (cluster_id, user_id, trackname) QUALIFY rank <= 10
"""
