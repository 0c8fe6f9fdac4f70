"""DuckDB reference queries for the association rule jobs. Tests compare job output against these."""

from earshot.plans.features_sql import histogram_ctes
from earshot.plans.recommendation_sql import SPLIT_CTE, build_collaborative_ctes


def _build_rule_mining_ctes(
    min_support: float = 0.015, min_confidence: float = 0.3
) -> str:
    return f"""{SPLIT_CTE},
frequent AS (FROM train QUALIFY count(*) OVER (PARTITION BY cluster_id, trackname) >= {min_support} * n_users),
pairs AS (
    SELECT cluster_id, user_id, n_users, [a.trackname, b.trackname] AS items
    FROM frequent a JOIN frequent b USING (cluster_id, user_id, n_users) WHERE a.trackname < b.trackname
),
subsets AS (
    SELECT cluster_id, user_id, n_users, [trackname] AS items FROM frequent
    UNION ALL FROM pairs
    UNION ALL SELECT cluster_id, user_id, n_users, list_append(items, trackname)
    FROM pairs JOIN frequent USING (cluster_id, user_id, n_users) WHERE items[2] < trackname
),
itemsets AS (
    SELECT cluster_id, items, n_users AS n_baskets, count(*) AS n FROM subsets
    GROUP BY cluster_id, items, n_users HAVING count(*) >= {min_support} * n_users
),
sides AS (
    SELECT *, list_filter(items, lambda item, i: (mask >> (i - 1)) % 2 = 1) AS antecedents,
        list_filter(items, lambda item, i: (mask >> (i - 1)) % 2 = 0) AS consequents
    FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM itemsets)
),
mined AS (
    SELECT s.cluster_id, antecedents, consequents, a.n / s.n_baskets AS antecedent_support,
        c.n / s.n_baskets AS consequent_support, s.n / s.n_baskets AS support, s.n / a.n AS confidence,
        s.n * s.n_baskets / (a.n * c.n) AS lift,
        row_number() OVER (ORDER BY len(s.items), antecedents, consequents) AS rule_id
    FROM sides s JOIN itemsets a ON a.cluster_id = s.cluster_id AND a.items = antecedents
    JOIN itemsets c ON c.cluster_id = s.cluster_id AND c.items = consequents
    WHERE s.n >= {min_confidence} * a.n
)"""


def _build_rule_recommendation_ctes(rules: str) -> str:
    return f"""
matches AS (
    SELECT rule_id, user_id
    FROM (SELECT rule_id, cluster_id, len(list_distinct(antecedents)) AS needed,
                 unnest(list_distinct(antecedents)) AS trackname FROM {rules})
    JOIN train USING (cluster_id, trackname) GROUP BY rule_id, user_id, needed HAVING count(*) = needed
),
offers AS (
    SELECT cluster_id, user_id, trackname, min(rule_id) AS rule_id
    FROM (SELECT *, unnest(list_distinct(consequents)) AS trackname FROM matches JOIN {rules} USING (rule_id))
    ANTI JOIN train USING (cluster_id, user_id, trackname) GROUP BY ALL
),
rule_lists AS (
    SELECT cluster_id, user_id, trackname,
        (row_number() OVER (PARTITION BY cluster_id, user_id ORDER BY rule_id, trackname))::INT AS rank,
        rule_id, support, confidence, lift
    FROM offers JOIN {rules} USING (cluster_id, rule_id)
)"""


def _build_hybrid_query(rule_cte_name: str) -> str:
    return f"""
    SELECT cluster_id, user_id, trackname,
        (row_number() OVER (PARTITION BY cluster_id, user_id ORDER BY r.rank NULLS LAST, c.rank))::INT AS rank,
        if(r.rank IS NULL, 'cf', 'rule') AS source, support, confidence, lift
    FROM {rule_cte_name} r FULL JOIN cf_lists c USING (cluster_id, user_id, trackname)"""


def build_recommendation_ctes(
    min_support: float = 0.015, min_confidence: float = 0.3, rules: str = "FROM mined"
) -> str:
    """Build the rule-based, collaborative and hybrid recommendation CTEs for the given ``rules`` query."""
    return f"""{_build_rule_mining_ctes(min_support, min_confidence)}, book AS ({rules}), {_build_rule_recommendation_ctes("book")}, {build_collaborative_ctes()},
allowances AS (SELECT cluster_id, greatest(1, count(DISTINCT trackname) // 5) AS allowance FROM clustered GROUP BY ALL),
refined_lists AS (
    SELECT cluster_id, user_id, trackname, (row_number() OVER surest)::INT AS rank, support, confidence, lift
    FROM rule_lists r JOIN allowances USING (cluster_id) WHERE lift > 2
    WINDOW surest AS (PARTITION BY cluster_id, user_id ORDER BY confidence DESC, r.rank)
    QUALIFY row_number() OVER surest <= allowance
),
hybrid_lists AS ({_build_hybrid_query("rule_lists")}),
refined_hybrid_lists AS ({_build_hybrid_query("refined_lists")})"""


RECOMMENDATIONS_CTE = build_recommendation_ctes()

FREQUENT_ITEMSETS_SQL = f"""
WITH {_build_rule_mining_ctes()}
SELECT cluster_id, items, len(items)::INT AS n_items, n AS n_users, n / n_baskets AS support FROM itemsets
"""

ASSOCIATION_RULES_SQL = (
    f"WITH {_build_rule_mining_ctes()} SELECT * EXCLUDE (rule_id) FROM mined"
)

RULE_RECOMMENDATIONS_SQL = (
    f"WITH {RECOMMENDATIONS_CTE} SELECT * EXCLUDE (rule_id) FROM rule_lists"
)

REFINED_RULE_RECOMMENDATIONS_SQL = (
    f"WITH {RECOMMENDATIONS_CTE} SELECT * FROM refined_lists"
)

STORED_RULE_RECOMMENDATIONS_SQL = f"WITH {SPLIT_CTE}, {_build_rule_recommendation_ctes('stored_rules')} SELECT * FROM rule_lists"

HYBRID_RECOMMENDATIONS_SQL = f"WITH {RECOMMENDATIONS_CTE} SELECT cluster_id, user_id, trackname, rank, source FROM hybrid_lists"

COMPLETED_RULE_STORE_SQL = f"""
WITH {_build_rule_mining_ctes()}
SELECT cluster_id, antecedents, consequents, support, confidence, lift, 'stored' AS origin FROM stored_rules
UNION ALL
SELECT cluster_id, antecedents, consequents, support, confidence, lift, 'mined'
FROM mined ANTI JOIN stored_rules USING (cluster_id)
"""

_METRIC_HISTOGRAMS_CTE = histogram_ctes(
    "FROM (UNPIVOT stored_rules ON support, confidence, lift INTO NAME series VALUE x) WHERE isfinite(x)",
    50,
    "q",
)

RULE_METRIC_HISTOGRAMS_SQL = f"""
WITH {_METRIC_HISTOGRAMS_CTE} SELECT series AS metric, bin, bin_start, n AS n_rules, mean AS mean_value FROM histogram
"""

RULE_METRIC_GRIDS_SQL = f"""
WITH {_METRIC_HISTOGRAMS_CTE},
placed AS (
    SELECT rule_id, series, if(flat, 0, least(49, floor(50 * (x - lo) / (hi - lo))))::INT AS bin
    FROM series_values JOIN spans USING (series)
)
SELECT x.series || '_' || y.series AS grid, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n_rules
FROM placed x JOIN placed y USING (rule_id) WHERE grid IN ('support_confidence', 'confidence_lift') GROUP BY ALL
"""
