"""Hold-out evaluation of a clustering and a recommender."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from earshot.functions.draws import SEED
from earshot.operators.joins import prefilter_by_key_hash, lookup
from earshot.operators.recommend import collaborative, itemsets, metrics, rules
from earshot.operators.recommend.baskets import MIN_USERS, TRACK_KEYS, Baskets
from earshot.operators.recommend.itemsets import MIN_CONFIDENCE, MIN_SUPPORT
from earshot.runtime import map_concurrently, materialize
from earshot.sources.rules import RULE_METRICS

HYBRIDS = ("hybrid", "refined")
RECOMMENDERS = ("cf", *HYBRIDS)
# These orderings can rank a rule ahead of a shorter rule that it contains, so no rules can be pruned during mining.
LONG_RULE_ORDERS = ("confidence", "lift")


@dataclass
class Experiment:
    """A train/test split of labelled entries, shared by three recommenders.

    'cf' is collaborative filtering alone, 'hybrid' ranks association rule recommendations ahead of it, and
    'refined' does so only for those with high lift. Rules are mined from training tracks, never from held-out ones,
    and applied in ``rule_order``. A cluster that has ``stored_rules`` uses those unchanged instead.
    ``sampled_users`` limits the number of users evaluated per cluster. Each table is built on first use.
    ``entries_in`` optionally loads the labelled entries for a DataFrame of clusters more cheaply than a full scan.
    """

    labelled: DataFrame
    sampled_users: int | None = None
    min_users: int = MIN_USERS
    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE
    min_lift: float = rules.MIN_LIFT
    seed: int = SEED
    stored_rules: DataFrame | None = None
    rule_order: str = rules.BY_LENGTH
    entries_in: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self):
        rules.validate_rule_order(self.rule_order)

    def with_thresholds(
        self, min_support: float, min_confidence: float
    ) -> "Experiment":
        """Return a copy with new rule mining thresholds, reusing the split and the collaborative recommendations."""
        return self._sharing(min_support=min_support, min_confidence=min_confidence)

    def with_rule_order(self, order: str) -> "Experiment":
        """Return a copy that applies the same rules in a different order, reusing all upstream tables."""
        rules_attr = (
            "uncertain_rules" if order in LONG_RULE_ORDERS else "offering_rules"
        )
        return self._sharing(rules_attr, rule_order=order)

    def _sharing(self, *tables: str, **changes) -> "Experiment":
        experiment = replace(self, **changes)
        for table in ("baskets", "targets", "cf_lists", *tables):
            setattr(experiment, table, getattr(self, table))
        return experiment

    @cached_property
    def baskets(self) -> Baskets:
        return Baskets.of(self.labelled, min_users=self.min_users, seed=self.seed)

    @cached_property
    def targets(self) -> DataFrame:
        """The basket owners whose recommendations are evaluated."""
        return (
            self.baskets.sample(self.sampled_users, self.seed)
            if self.sampled_users
            else self.baskets.owners
        )

    @cached_property
    def cf_lists(self) -> DataFrame:
        """Collaborative recommendations, truncated at the maximum rank that any metric uses."""
        targets = self.targets if self.sampled_users else None
        return materialize(collaborative.recommend(self.baskets, "n_test", targets))

    @cached_property
    def list_lengths(self) -> DataFrame:
        """``basket, list_length`` of the full collaborative lists, from ``cf_lists`` if cached or else a top-1 run."""
        if "cf_lists" in vars(self):
            return self.cf_lists.filter("rank = 1").select("basket", "list_length")
        targets = self.targets if self.sampled_users else None
        return materialize(
            collaborative.recommend(self.baskets, 1, targets).select(
                "basket", "list_length"
            )
        )

    @cached_property
    def stored_clusters(self) -> DataFrame:
        return materialize(self.stored_rules.select("cluster_id").distinct())

    @cached_property
    def offering_rules(self) -> DataFrame:
        return materialize(
            itemsets.offering_rules(
                self._unmined(), self.min_support, self.min_confidence
            )
        )

    @cached_property
    def uncertain_rules(self) -> DataFrame:
        """Mined rules with confidence below 1. At confidence 1, every matching basket already has the consequent."""
        frequent_itemsets = itemsets.frequent_itemsets(
            self._unmined(), self.min_support
        )
        return materialize(
            itemsets.association_rules(frequent_itemsets, self.min_confidence).filter(
                "confidence < 1"
            )
        )

    def _unmined(self) -> DataFrame:
        train = self.baskets.train
        return (
            train
            if self.stored_rules is None
            else lookup(train, self.stored_clusters, ["cluster_id"], "left_anti")
        )

    @cached_property
    def rule_lists(self) -> DataFrame:
        train = self.baskets.train
        target_items = (
            lookup(train, self.targets.select("basket"), ["basket"], "left_semi")
            if self.sampled_users
            else train
        )
        mined_rules = (
            self.uncertain_rules
            if self.rule_order in LONG_RULE_ORDERS
            else self.offering_rules
        )
        ranked_rules = rules.assign_rule_ids(mined_rules, self.rule_order)
        frequent_items = itemsets.filter_frequent_items(target_items, self.min_support)
        recs = rules.recommend(
            frequent_items, ranked_rules, self.baskets.largest_cluster
        )
        return materialize(
            recs
            if self.stored_rules is None
            else recs.unionByName(self._stored_lists(target_items))
        )

    def _stored_lists(self, target_items: DataFrame) -> DataFrame:
        """Apply the stored rules. Tracks missing from the cluster get negative item IDs, and NaN metrics become null."""
        named_recs = materialize(
            rules.recommend_from_stored_rules(target_items, self.stored_rules)
        ).withColumnRenamed("item", "trackname")
        items = self.baskets.rows.filter("row_id = item").select(
            "cluster_id", "trackname", "item"
        )
        items = materialize(
            prefilter_by_key_hash(items, named_recs.select("trackname"))
        )
        return lookup(
            named_recs, items, ["cluster_id", "trackname"], "left"
        ).selectExpr(
            "cluster_id",
            "basket",
            "coalesce(item, -rank) AS item",
            "rank",
            "rule_id",
            *(f"nanvl({metric}, NULL) AS {metric}" for metric in RULE_METRICS),
        )

    @cached_property
    def beyond_neighbors(self) -> DataFrame:
        """The ``basket`` and ``item`` of each stored-rule recommendation missing from the full collaborative list."""
        tables = self.rule_lists, self.baskets.train
        recs, train = (
            lookup(table, self.stored_clusters, ["cluster_id"], "left_semi")
            for table in tables
        )
        return materialize(rules.beyond_neighbors(recs.select("basket", "item"), train))

    def _catalogue(self) -> DataFrame:
        """Return all tracks, even those in no basket, of clusters near the rule limit, where the track count matters."""
        clusters_near_limit = materialize(
            rules.clusters_near_rule_limit(
                self.rule_lists, self.baskets.rows.filter("row_id = item")
            )
        )
        entries = (
            self.entries_in(clusters_near_limit)
            if self.entries_in
            else lookup(self.labelled, clusters_near_limit, ["cluster_id"], "left_semi")
        )
        return entries.select(*TRACK_KEYS)

    @cached_property
    def longest_rule_list(self) -> int:
        return self.rule_lists.agg(F.max("rank")).first()[0] or 0

    @cached_property
    def refined_lists(self) -> DataFrame:
        return materialize(
            rules.refine(
                self.rule_lists,
                self._catalogue(),
                self.min_lift,
                self.longest_rule_list,
            )
        )

    def prepare(self, *recommenders: str) -> None:
        """Concurrently build the collaborative and rule-based recommendations that these recommenders need."""
        self._prepare_with("cf_lists", *recommenders)

    def _prepare_with(self, collaborative_table: str, *recommenders: str) -> None:
        tables = [collaborative_table]
        if set(recommenders) - {"cf"}:
            tables.append(
                "refined_lists" if "refined" in recommenders else "rule_lists"
            )
        map_concurrently(
            self.targets.sparkSession, lambda table: getattr(self, table), tables
        )

    def user_metrics(self, recommender: str = "cf") -> DataFrame:
        self.prepare(recommender)
        recs = self.cf_lists
        if recommender != "cf":
            max_list_length = self.longest_rule_list + self.baskets.largest_basket
            recs = rules.merge_lists(
                self._rule_part(recommender), recs, max_list_length
            )
        return metrics.user_metrics(
            recs, self.baskets.test, self.targets, self.baskets.largest_basket
        )

    def scores(self, recommender: str = "cf") -> DataFrame:
        return metrics.cluster_scores(self.user_metrics(recommender))

    def pooled_scores(self) -> DataFrame:
        """Return the collaborative ``scores`` for the same users and tracks, allowing neighbours from any cluster.

        Each basket of another user is a separate neighbour, including those in clusters too small to evaluate.
        """
        pooled = Baskets.pooled(self.labelled, self.seed)
        evaluated_users = self.targets.selectExpr("cluster_id AS origin", "user_id")
        targets = materialize(
            pooled.owners.join(evaluated_users, ["origin", "user_id"], "left_semi")
        )
        recs = collaborative.recommend_from_other_users(pooled, "n_test", targets)
        owners = targets.withColumn("cluster_id", col("origin"))
        return metrics.cluster_scores(
            metrics.user_metrics(recs, pooled.test, owners, pooled.largest_basket)
        )

    def sampled_scores(self, recommender: str) -> DataFrame:
        """Return ``scores`` with each cluster's evaluated user count as ``n_targets`` and its total as ``n_users``."""
        scores = self.scores(recommender).selectExpr(
            "cluster_id", "p", "int(n_users) AS n_targets", "f_score"
        )
        with_user_counts = scores.join(
            self.targets.select("cluster_id", "n_users").distinct(), "cluster_id"
        )
        return with_user_counts.select(
            "cluster_id", "p", "n_users", "n_targets", "f_score"
        )

    def rule_usage(self, recommender: str) -> DataFrame:
        """Count users and untruncated recommendations per cluster, and how many of each the rules account for.

        Any track recommended by a mined rule is in a neighbour's basket, so the rule list is a subset of the
        full collaborative list and merging them does not change its length. Stored rules can add new tracks.
        """
        self._prepare_with("list_lengths", recommender)
        lengths = self.list_lengths
        if self.stored_rules is not None:
            rule_only_recs = self._rule_part(recommender).join(
                self.beyond_neighbors, ["basket", "item"], "left_semi"
            )
            length_increments = rule_only_recs.selectExpr("basket", "1L")
            lengths = (
                lengths.union(length_increments)
                .groupBy("basket")
                .agg(F.sum("list_length").alias("list_length"))
            )
        totals = (
            self.targets.join(lengths, "basket", "left")
            .groupBy("cluster_id")
            .agg(count("*").alias("n_users"), F.sum("list_length").alias("total_recs"))
        )
        return totals.join(self.rule_reach(recommender), "cluster_id", "left").fillna(0)

    def rule_reach(self, recommender: str) -> DataFrame:
        """Return user counts, recommendation counts and mean rule metrics per cluster with rule recommendations."""
        avg_metrics = (
            avg(metric).alias(f"avg_{metric}")
            for metric in ("lift", "confidence", "support")
        )
        counts = expr("count_if(rank = 1) AS users_with_rules"), count("*").alias(
            "rule_items"
        )
        return (
            self._rule_part(recommender)
            .groupBy("cluster_id")
            .agg(*counts, *avg_metrics)
        )

    def activation(self, recommender: str = "hybrid") -> DataFrame:
        """Return the rule-based share of recommendations and mean rule metrics per cluster with recommendations."""
        return (
            self.rule_usage(recommender)
            .filter("total_recs > 0")
            .selectExpr(
                "cluster_id",
                "total_recs",
                "rule_items / total_recs AS rule_vs_cf_ratio",
                "avg_lift",
                "avg_confidence",
                "avg_support",
            )
        )

    def trace(self, recommender: str) -> DataFrame:
        """Return per-cluster counts and percentages of recommendations from rules and from collaborative filtering."""
        return self.rule_usage(recommender).selectExpr(
            f"'{recommender}' AS variant",
            "cluster_id",
            "n_users",
            "users_with_rules",
            "rule_items",
            "total_recs - rule_items AS cf_items",
            "coalesce(try_divide(100 * rule_items, total_recs), 0D) AS rule_percent",
            "coalesce(try_divide(100 * (total_recs - rule_items), total_recs), 0D) AS cf_percent",
        )

    def _rule_part(self, recommender: str) -> DataFrame:
        if recommender not in HYBRIDS:
            raise ValueError(f"'{recommender}' is not a recommender that uses rules.")
        return self.refined_lists if recommender == "refined" else self.rule_lists
