"""DuckDB reference queries that the tests use to verify the output of the evaluation jobs."""

from earshot.plans.features_sql import histogram_ctes
from earshot.plans.rules_sql import RECOMMENDATIONS_CTE, build_recommendation_ctes

_DEPTHS = "unnest([0.1, 0.3, 0.5, 0.7, 1.0]::DOUBLE[])"
_TIERS = "unnest(['top_1', 'top_5', 'top_10', 'top_all']) AS tier, unnest([1, 5, 10, NULL]) AS tier_size"
_OVERALL_RANK = "dense_rank() OVER (ORDER BY round(mean_f, 9) DESC, cluster_id)"
_PER_DEPTH_RANK = "row_number() OVER (PARTITION BY p ORDER BY f_score DESC)"
_VARIANTS = (
    ("hybrid", "rule_lists", "hybrid_lists"),
    ("refined", "refined_lists", "refined_hybrid_lists"),
)


def _metrics_sql(recs_table: str) -> str:
    return f"""
    SELECT u.cluster_id, u.user_id, p, n_test, count(rank)::INT AS n_returned, count(t.trackname)::INT AS hits,
        if(n_returned = 0, 0, hits / n_returned) AS precision, hits / n_test AS recall,
        1.01::DOUBLE * hits / (0.01::DOUBLE * n_test + n_returned) AS f_score
    FROM (SELECT *, {_DEPTHS} AS p FROM users) u
    LEFT JOIN {recs_table} l
        ON l.cluster_id = u.cluster_id AND l.user_id = u.user_id AND rank <= greatest(1, floor(n_test * p))
    LEFT JOIN (FROM split WHERE NOT is_train) t
        ON t.cluster_id = l.cluster_id AND t.user_id = l.user_id AND t.trackname = l.trackname
    GROUP BY u.cluster_id, u.user_id, p, n_test"""


def _scores(recs_table: str) -> str:
    return f"SELECT cluster_id, p, count(*) AS n_users, avg(f_score) AS f_score FROM ({_metrics_sql(recs_table)}) GROUP BY ALL"


def _sampled_scores_sql(recs_table: str) -> str:
    return f"""
    SELECT cluster_id, p, n_users, count(*)::INT AS n_targets, avg(f_score) AS f_score
    FROM ({_metrics_sql(recs_table)}) JOIN users USING (cluster_id, user_id) WHERE draw_no <= 200 GROUP BY ALL"""


def _tier_averages_sql(recs_table: str, rank_expr: str = _OVERALL_RANK) -> str:
    return f"""
    SELECT tier, p, count(*) AS n_clusters, avg(f_score) AS f_score
    FROM (SELECT *, {_TIERS} FROM (SELECT *, {rank_expr} AS place FROM (
        SELECT *, avg(f_score) OVER (PARTITION BY cluster_id) AS mean_f FROM ({_scores(recs_table)}))))
    WHERE tier_size IS NULL OR place <= tier_size GROUP BY ALL"""


_ACTIVATION = """
SELECT cluster_id, count(*) AS total_recs, count(*) FILTER (source = 'rule') / count(*) AS rule_vs_cf_ratio,
    coalesce(avg(lift), 0) AS avg_lift, coalesce(avg(confidence), 0) AS avg_confidence,
    coalesce(avg(support), 0) AS avg_support
FROM hybrid_lists GROUP BY cluster_id"""

USER_METRICS_SQL = f"WITH {RECOMMENDATIONS_CTE} {_metrics_sql('cf_lists')}"

COLLABORATIVE_SCORES_SQL = f"WITH {RECOMMENDATIONS_CTE} {_scores('cf_lists')}"

HYBRID_SCORES_SQL = f"WITH {RECOMMENDATIONS_CTE} {_scores('hybrid_lists')}"

REFINED_SCORES_SQL = f"WITH {RECOMMENDATIONS_CTE} {_scores('refined_hybrid_lists')}"

_STORED_OR_MINED = """
    SELECT rule_id * 2 AS rule_id, cluster_id, antecedents, consequents, support,
        if(isnan(confidence), NULL, confidence) AS confidence, if(isnan(lift), NULL, lift) AS lift FROM stored_rules
    UNION ALL SELECT rule_id * 2 + 1, cluster_id, antecedents, consequents, support, confidence, lift
    FROM mined ANTI JOIN stored_rules USING (cluster_id)"""

STORED_RULE_SCORES_SQL = f"WITH {build_recommendation_ctes(rules=_STORED_OR_MINED)}" + " UNION ALL ".join(
    f"""
SELECT '{variant}' AS variant, cluster_id, p,
    if(cluster_id IN (SELECT cluster_id FROM stored_rules), 'stored', 'mined') AS origin, n_users,
    (SELECT count(*) FROM {rule_recs_table} o WHERE o.cluster_id = s.cluster_id) AS rule_items, f_score
FROM ({_scores(hybrid_recs_table)}) s"""
    for variant, rule_recs_table, hybrid_recs_table in _VARIANTS
)

THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""(
WITH {build_recommendation_ctes(support, confidence)}
SELECT {support}::DOUBLE AS min_support, {confidence}::DOUBLE AS min_confidence, cluster_id, p, n_users,
    (SELECT count(*) FROM mined m WHERE m.cluster_id = s.cluster_id) AS n_rules,
    (SELECT count(*) FROM rule_lists r WHERE r.cluster_id = s.cluster_id) AS rule_items,
    (SELECT count(DISTINCT user_id) FROM rule_lists r WHERE r.cluster_id = s.cluster_id) AS users_with_rules, f_score
FROM ({_scores("hybrid_lists")}) s
)""" for support in (0.015, 0.05) for confidence in (0.1, 0.3))


def _reordered_rules_sql(metric: str) -> str:
    return f"SELECT * REPLACE (row_number() OVER (ORDER BY {metric} DESC, rule_id) AS rule_id) FROM mined"


RULE_ORDER_SCORES_SQL = " UNION ALL ".join(
    f"""(
WITH {build_recommendation_ctes(rules=_reordered_rules_sql(metric))}
SELECT '{metric}' AS rule_order, '{variant}' AS variant, cluster_id, p, n_users,
    (SELECT count(*) FROM {rule_recs_table} o WHERE o.cluster_id = s.cluster_id) AS rule_items, f_score
FROM ({_scores(hybrid_recs_table)}) s
)"""
    for metric in ("support", "confidence", "lift")
    for variant, rule_recs_table, hybrid_recs_table in _VARIANTS
)

CONTEXT_GAIN_SQL = f"""
WITH {RECOMMENDATIONS_CTE},
everyone AS (SELECT *, count(*) OVER (PARTITION BY cluster_id, user_id) AS size FROM split WHERE is_train),
anywhere AS (
    SELECT a.cluster_id, a.user_id, b.cluster_id AS other_cluster, b.user_id AS other_user,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN everyone b USING (trackname) WHERE a.user_id <> b.user_id
    GROUP BY a.cluster_id, a.user_id, b.cluster_id, b.user_id, a.size, b.size
),
pooled_scores AS (
    SELECT n.cluster_id, n.user_id, trackname, sum(jaccard) AS score
    FROM anywhere n JOIN everyone t ON t.cluster_id = other_cluster AND t.user_id = other_user GROUP BY ALL
),
pooled_lists AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, user_id ORDER BY round(score, 9) DESC, trackname) AS rank
    FROM pooled_scores ANTI JOIN train USING (cluster_id, user_id, trackname)
)
SELECT cluster_id, p, n_users, c.f_score AS context_f, b.f_score AS baseline_f,
    if(abs(context_f - baseline_f) < 1e-12, 0, context_f - baseline_f) AS gain
FROM ({_scores("cf_lists")}) c JOIN ({_scores("pooled_lists")}) b USING (cluster_id, p, n_users)
"""

SAMPLED_SCORES_SQL = f"WITH {RECOMMENDATIONS_CTE} {_sampled_scores_sql('cf_lists')}"

SAMPLED_HYBRID_SCORES_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT 'hybrid' AS variant, * FROM ({_sampled_scores_sql("hybrid_lists")})
UNION ALL SELECT 'refined', * FROM ({_sampled_scores_sql("refined_hybrid_lists")})
"""

TIER_AVERAGES_SQL = f"WITH {RECOMMENDATIONS_CTE} {_tier_averages_sql('cf_lists')}"

TIER_AVERAGES_PER_DEPTH_SQL = (
    f"WITH {RECOMMENDATIONS_CTE} {_tier_averages_sql('cf_lists', _PER_DEPTH_RANK)}"
)

RECOMMENDER_COMPARISON_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT tier, p, coalesce(c.f_score, 0) AS cf_f, coalesce(h.f_score, 0) AS hybrid_f, coalesce(r.f_score, 0) AS refined_f,
    if(abs(hybrid_f - cf_f) < 1e-12, 0, hybrid_f - cf_f) AS hybrid_delta,
    if(abs(refined_f - cf_f) < 1e-12, 0, refined_f - cf_f) AS refined_delta
FROM (SELECT tier, {_DEPTHS} AS p FROM (SELECT {_TIERS}))
LEFT JOIN ({_tier_averages_sql("cf_lists")}) c USING (tier, p)
LEFT JOIN ({_tier_averages_sql("hybrid_lists")}) h USING (tier, p)
LEFT JOIN ({_tier_averages_sql("refined_hybrid_lists")}) r USING (tier, p)
"""

RULE_ACTIVATION_SQL = f"WITH {RECOMMENDATIONS_CTE} {_ACTIVATION}"

RECOMMENDATION_TRACE_SQL = f"""
WITH {RECOMMENDATIONS_CTE},
both_lists AS (SELECT 'hybrid' AS variant, * FROM hybrid_lists UNION ALL SELECT 'refined', * FROM refined_hybrid_lists)
SELECT variant, cluster_id, n_users, count(DISTINCT user_id) FILTER (source = 'rule') AS users_with_rules,
    count(*) FILTER (source = 'rule') AS rule_items, count(*) FILTER (source = 'cf') AS cf_items,
    100 * rule_items / greatest(count(source), 1) AS rule_percent,
    100 * cf_items / greatest(count(source), 1) AS cf_percent
FROM (SELECT *, unnest(['hybrid', 'refined']) AS variant FROM users)
LEFT JOIN both_lists USING (variant, cluster_id, user_id) GROUP BY variant, cluster_id, n_users
"""

RULE_CONTRIBUTION_SQL = f"""
WITH {RECOMMENDATIONS_CTE}, {histogram_ctes(f"SELECT 0 AS series, rule_vs_cf_ratio AS x FROM ({_ACTIVATION})", 20, "round(q, 9)")}
SELECT bin, bin_start, n AS n_clusters, mean AS mean_ratio FROM histogram
"""
