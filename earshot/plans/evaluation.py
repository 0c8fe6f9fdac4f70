"""Jobs that evaluate recommenders, and thereby the underlying clustering, on held-out tracks.

By default they evaluate the clusters in ``name_labels``. Given ``path`` and ``label_column``, they evaluate that
labelling of a stored table's contextual rows. Results are written to ``evaluation_<label_column>/<recommender>``.
The evaluation folder name also includes a hash of ``path`` and the rule thresholds if they differ from the defaults.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from earshot.functions.numbers import as_fraction
from earshot.operators.histograms import histogram, compute_bins
from earshot.operators.joins import lookup, union_by_name
from earshot.operators.recommend import itemsets, metrics
from earshot.operators.recommend.baskets import SAMPLED_USERS
from earshot.operators.recommend.experiment import HYBRIDS, RECOMMENDERS, Experiment
from earshot.operators.recommend.itemsets import MIN_CONFIDENCE, MIN_SUPPORT
from earshot.operators.recommend.rules import validate_rule_order
from earshot.plans.inputs import load_clustered_entries, labelling_name, stored_rules
from earshot.runtime import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)
from earshot.sources.rules import RULE_COLUMNS
from earshot.sources.scores import (
    read_scores,
    write_rule_activation,
    write_scores,
    write_tiers,
)
from earshot.sources.store import Store

LABEL = "cluster_id"
CONTRIBUTION_BINS = 20


def evaluate(
    experiment: Experiment, store: Store, recommender: str = "cf"
) -> DataFrame:
    """Write a recommender's scores, top-cluster averages and rule statistics if missing, and return the scores."""
    scores = _load_or_compute_scores(experiment, store, [recommender])[recommender]
    folder = store.folder(recommender)
    writers = {
        "top_cluster_averages": lambda: write_tiers(
            folder, metrics.tier_averages(scores)
        )
    }
    if recommender != "cf":
        writers["rule_activation_stats"] = lambda: write_rule_activation(
            folder, experiment.activation(recommender)
        )
    run_concurrently(
        store.spark,
        *(write for table, write in writers.items() if not folder.has(table)),
    )
    return scores


def _load_or_compute_scores(
    experiment: Experiment, store: Store, recommenders: Sequence[str]
) -> dict[str, DataFrame]:
    """Read each recommender's scores from its folder, first computing and writing any that are missing."""
    missing = [name for name in recommenders if not store.folder(name).has("scores")]
    if missing:
        experiment.prepare(*missing)
        map_concurrently(
            store.spark,
            lambda name: write_scores(store.folder(name), experiment.scores(name)),
            missing,
        )
    return {name: read_scores(store.folder(name)) for name in recommenders}


def _build_experiment(
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    label_column: str,
    sampled_users: int | None = None,
) -> Experiment:
    def load_entries(clusters: DataFrame | None) -> DataFrame:
        entries = load_clustered_entries(spark, data_dir, path, label_column, clusters)
        return (
            entries.filter("boolean(is_contextual)")
            if "is_contextual" in entries.columns
            else entries
        )

    return Experiment(load_entries(None), sampled_users, entries_in=load_entries)


def _open(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    path: str | None,
    label_column: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> tuple[Experiment, Store]:
    folder_name = f"evaluation_{labelling_name(path, label_column)}"
    if (min_support, min_confidence) != (MIN_SUPPORT, MIN_CONFIDENCE):
        folder_name += f"_support{min_support}_confidence{min_confidence}"
    experiment = _build_experiment(spark, data_dir, path, label_column)
    experiment = replace(
        experiment, min_support=min_support, min_confidence=min_confidence
    )
    return experiment, Store(spark, output_dir).folder(folder_name)


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Score each user's collaborative filtering recommendations against their held-out tracks at five depths."""
    return _build_experiment(spark, data_dir, path, label_column).user_metrics()


def cf_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Evaluate a clustering by how well collaborative filtering within each cluster predicts held-out tracks."""
    return evaluate(*_open(spark, data_dir, output_dir, path, label_column), "cf")


def hybrid_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Evaluate the hybrid that ranks tracks from a cluster's association rules ahead of collaborative filtering."""
    return evaluate(
        *_open(
            spark, data_dir, output_dir, path, label_column, min_support, min_confidence
        ),
        "hybrid",
    )


def refined_hybrid_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Evaluate the hybrid that ranks only high-lift rule tracks, by descending confidence, ahead of CF results."""
    return evaluate(
        *_open(
            spark, data_dir, output_dir, path, label_column, min_support, min_confidence
        ),
        "refined",
    )


def stored_rule_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the plain and refined hybrids using ``stored_rules``, mining rules only for clusters that have none.

    ``origin`` indicates whether a cluster's rules were stored or mined. The rule store is not modified.
    """
    store = Store(spark, output_dir).folder("stored_rule_evaluation")
    existing_rules = stored_rules(spark, data_dir, "rule_id", *RULE_COLUMNS)
    experiment = replace(
        _build_experiment(spark, data_dir, None, LABEL), stored_rules=existing_rules
    )

    def evaluate_variant(variant: str) -> DataFrame:
        scores = evaluate(experiment, store, variant).join(
            experiment.rule_reach(variant), "cluster_id", "left"
        )
        origins = experiment.stored_clusters.withColumn("origin", lit("stored"))
        return (
            lookup(scores, origins, ["cluster_id"], "left")
            .fillna({"origin": "mined", "rule_items": 0})
            .select(
                lit(variant).alias("variant"),
                "cluster_id",
                "p",
                "origin",
                "n_users",
                "rule_items",
                "f_score",
            )
        )

    return union_by_name(
        store.folder(variant).stage("result", partial(evaluate_variant, variant))
        for variant in HYBRIDS
    )


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
    supports: str = "0.015,0.05",
    confidences: str = "0.1,0.3",
) -> DataFrame:
    """Report rule counts, user coverage and hybrid scores for each pair of minimum support and confidence.

    ``supports`` and ``confidences`` are comma-separated. All combinations share one train/test split and its
    collaborative filtering recommendations. Results from earlier runs are reused.
    """
    experiment, store = _open(spark, data_dir, output_dir, path, label_column)
    min_confidences = sorted(set(map(float, confidences.split(","))))

    @cache
    def count_rules_by_confidence(support: float) -> DataFrame:
        train = experiment.baskets.train
        with scratch_scope() as retain:
            mined_rules = itemsets.association_rules(
                itemsets.frequent_itemsets(train, support), min_confidences[0]
            )
            return retain(
                materialize(mined_rules.groupBy("cluster_id", "confidence").count())
            )

    def evaluate_thresholds(support: float, confidence: float) -> DataFrame:
        trial = experiment.with_thresholds(support, confidence)

        def count_rules() -> DataFrame:
            # Each side is a single division of two integers, so the floats compare the same way as the exact ratios.
            filtered_counts = count_rules_by_confidence(support).filter(
                col("confidence") >= float(as_fraction(confidence))
            )
            return filtered_counts.groupBy("cluster_id").agg(
                F.sum("count").alias("n_rules")
            )

        scores, rule_counts = run_concurrently(
            spark, lambda: trial.scores("hybrid"), count_rules
        )
        results = scores.join(rule_counts, "cluster_id", "left").join(
            trial.rule_reach("hybrid"), "cluster_id", "left"
        )
        key_exprs = [
            f"{support}D AS min_support",
            f"{confidence}D AS min_confidence",
            "cluster_id",
            "p",
        ]
        return results.fillna(0).selectExpr(
            *key_exprs,
            "n_users",
            "n_rules",
            "rule_items",
            "users_with_rules",
            "f_score",
        )

    return union_by_name(
        store.stage(
            f"sweep_support{support}_confidence{confidence}",
            partial(evaluate_thresholds, support, confidence),
        )
        for support in sorted(set(map(float, supports.split(","))))
        for confidence in min_confidences
    )


def rule_order_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
    orders: str = "support,confidence,lift",
) -> DataFrame:
    """Compare plain and refined hybrid scores across different orderings of the mined rules.

    A track gets its rank and metrics from the first rule that recommends it. ``orders`` is a comma-separated list of
    sort keys: 'length' for shortest first, or a rule metric to sort by in descending order. Each result is stored as
    ``<variant>_by_<order>``, and results from earlier runs are reused.
    """
    experiment, store = _open(spark, data_dir, output_dir, path, label_column)
    rule_orders = list(dict.fromkeys(order.strip() for order in orders.split(",")))
    for order in rule_orders:
        validate_rule_order(order)
    get_experiment = cache(experiment.with_rule_order)

    def evaluate_order(order: str, variant: str) -> DataFrame:
        scores = (
            get_experiment(order)
            .scores(variant)
            .join(get_experiment(order).rule_reach(variant), "cluster_id", "left")
        )
        key_exprs = [
            f"'{order}' AS rule_order",
            f"'{variant}' AS variant",
            "cluster_id",
            "p",
        ]
        return scores.fillna(0).selectExpr(
            *key_exprs, "n_users", "rule_items", "f_score"
        )

    runs = [(order, variant) for order in rule_orders for variant in HYBRIDS]
    return union_by_name(
        store.stage(f"{variant}_by_{order}", partial(evaluate_order, order, variant))
        for order, variant in runs
    )


def context_gain_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Measure the benefit of contexts by comparing per-cluster collaborative filtering with a pooled baseline.

    Both recommenders are evaluated on the same users and held-out tracks. Their scores are stored under ``cf`` and
    ``pooled_cf``, and ``gain`` is the per-cluster F-score minus the baseline F-score.
    """
    experiment, store = _open(spark, data_dir, output_dir, path, label_column)
    cf_scores = _load_or_compute_scores(experiment, store, ["cf"])["cf"]
    pooled_store = store.folder("pooled_cf")
    if not pooled_store.has("scores"):
        write_scores(pooled_store, experiment.pooled_scores())
    baseline = read_scores(pooled_store).selectExpr(
        "cluster_id", "p", "f_score AS baseline_f"
    )
    comparison = cf_scores.withColumnRenamed("f_score", "context_f").join(
        baseline, ["cluster_id", "p"]
    )
    return comparison.withColumn(
        "gain",
        expr("IF(abs(context_f - baseline_f) < 1e-12, 0D, context_f - baseline_f)"),
    )


def sampled_cf_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
    n: int = SAMPLED_USERS,
) -> DataFrame:
    """Evaluate a clustering quickly on ``n`` sampled users per cluster; all users remain candidate neighbours."""
    experiment = _build_experiment(spark, data_dir, path, label_column, n)
    store = Store(spark, output_dir).folder(
        f"evaluation_{labelling_name(path, label_column)}/cf_sample{n}"
    )
    return store.save("scores", experiment.sampled_scores("cf"), "json")


def sampled_hybrid_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
    n: int = SAMPLED_USERS,
) -> DataFrame:
    """Evaluate the plain and refined hybrids on ``n`` sampled users per cluster; rules are mined from all users."""
    experiment = _build_experiment(spark, data_dir, path, label_column, n)
    experiment.prepare(*RECOMMENDERS)
    variant_scores = (
        experiment.sampled_scores(name).selectExpr(f"'{name}' AS variant", "*")
        for name in HYBRIDS
    )
    store = Store(spark, output_dir).folder(
        f"evaluation_{labelling_name(path, label_column)}/hybrids_sample{n}"
    )
    return store.save("scores", union_by_name(variant_scores), "json")


def top_cluster_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Summarise a clustering by the mean scores of its top 1, 5, 10 and all clusters."""
    scores = _load_or_compute_scores(
        *_open(spark, data_dir, output_dir, path, label_column), ["cf"]
    )
    return metrics.tier_averages(scores["cf"])


def top_cluster_averages_per_depth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Average the stored scores of the top 1, 5, 10 and all clusters, ranking clusters separately at each depth."""
    scores = _load_or_compute_scores(
        *_open(spark, data_dir, output_dir, path, label_column), ["cf"]
    )
    return metrics.tier_averages_per_depth(scores["cf"])


def hybrid_vs_cf_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Compare the plain and refined hybrids with collaborative filtering on the same train/test split."""
    experiment, store = _open(spark, data_dir, output_dir, path, label_column)
    scores = _load_or_compute_scores(experiment, store, RECOMMENDERS)
    tiers = {name: metrics.tier_averages(df) for name, df in scores.items()}
    comparison = store.save("comparison", metrics.compare_tiers(tiers, baseline="cf"))
    for delta_column in ("hybrid_delta", "refined_delta"):
        store.write(
            delta_column,
            metrics.pivot_tiers_by_depth(comparison, delta_column),
            "csv",
            header=True,
        )
    return comparison


def rule_activation_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Compute each cluster's share of rule-based hybrid recommendations and their mean lift, confidence and support."""
    experiment, store = _open(spark, data_dir, output_dir, path, label_column)
    statistics = materialize(experiment.activation())
    write_rule_activation(store.folder("hybrid"), statistics)
    return statistics


def recommendation_trace(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Report per-cluster rule coverage of recommended tracks and users for the plain and refined hybrids."""
    experiment = _build_experiment(spark, data_dir, path, label_column)
    return union_by_name(experiment.trace(variant) for variant in HYBRIDS)


def rule_contribution_summary(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL,
) -> DataFrame:
    """Return a histogram of the per-cluster share of rule-based recommendations."""
    statistics = materialize(
        _build_experiment(spark, data_dir, path, label_column).activation()
    )
    (bins,) = compute_bins(statistics, ["rule_vs_cf_ratio"], CONTRIBUTION_BINS)
    counts = histogram(statistics, bins, "n_clusters", decimals=9)
    return counts.withColumn("mean_ratio", lit(bins.mean).cast("double"))
