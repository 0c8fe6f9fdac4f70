"""Recommendations based on association rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    size,
)

from earshot.errors import InputError
from earshot.limits import GROUP_ROWS
from earshot.operators.joins import prefilter_by_key_hash, lookup, union_by_name
from earshot.operators.windows import rank_within_group
from earshot.runtime import checkpoint, materialize
from earshot.sources.rules import RULE_METRICS

MIN_LIFT = 2.0
# Refined recommendation lists are capped at this percentage of a cluster's distinct tracks.
CATALOGUE_PERCENT = 20
# Rules are applied in ascending order of length, or in descending order of a rule metric.
BY_LENGTH = "length"
RULE_ORDERS = (BY_LENGTH, *RULE_METRICS)


def validate_rule_order(order: str) -> None:
    if order not in RULE_ORDERS:
        raise InputError(
            f"Rules cannot be ordered by '{order}'; choose from {', '.join(RULE_ORDERS)}."
        )


def assign_rule_ids(mined_rules: DataFrame, order: str = BY_LENGTH) -> DataFrame:
    """Assign a ``rule_id`` in one of the ``RULE_ORDERS``, breaking ties by length, antecedents and consequents."""
    validate_rule_order(order)
    metric_order = [] if order == BY_LENGTH else [desc(order)]
    length = size("antecedents") + size("consequents")
    sorted_rules = mined_rules.orderBy(
        "cluster_id", *metric_order, length, "antecedents", "consequents"
    )
    return materialize(
        sorted_rules.withColumn("rule_id", monotonically_increasing_id())
    )


def normalize_rules(stored_rules: DataFrame) -> DataFrame:
    """Remove nulls from each side of a rule, then deduplicate and sort it. Drop rules left with an empty side."""
    sides = ("antecedents", "consequents")
    normalized = stored_rules.withColumns(
        {
            side: expr(f"sort_array(array_distinct(array_compact({side})))")
            for side in sides
        }
    )
    return normalized.filter("size(antecedents) > 0 AND size(consequents) > 0")


def recommend(
    train: DataFrame, rules: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return ``cluster_id, basket, item, rank, rule_id`` and the metrics of the first rule recommending each item.

    A rule matches the baskets in its cluster that contain all its antecedents, and recommends the consequents they
    lack. Each distinct antecedent set is matched once: a join on its first track finds candidate baskets, and a semi
    join on each remaining track filters them. ``at_most`` is an optional known upper bound on list length.
    Unless a cluster's rules exceed the per-task limit, candidates are filtered, deduplicated and ranked in one shuffle.
    """
    basket_items = train.select("cluster_id", "basket", "item")
    antecedent_sets = checkpoint(
        rules.selectExpr(
            "cluster_id", "antecedents[0] AS item", "antecedents"
        ).distinct()
    )
    size_aggs = expr("max(size(antecedents)) AS longest"), expr(
        "sum(size(consequents)) AS offers"
    )
    stats = (
        rules.groupBy("cluster_id")
        .agg(*size_aggs)
        .agg(F.max("longest"), F.max("offers"))
        .first()
    )
    max_antecedents, max_candidates = (stat or 1 for stat in stats)
    matches = lookup(basket_items, antecedent_sets, ["cluster_id", "item"])
    for index in range(1, max_antecedents):
        required_items = matches.withColumn(
            "item", expr(f"coalesce(get(antecedents, {index}), item)")
        )
        matches = required_items.join(
            basket_items.drop("cluster_id"), ["basket", "item"], "left_semi"
        )
    matches = materialize(matches.drop("item"))
    candidates = rules.select("cluster_id", "antecedents", "consequents", "rule_id")
    candidates = lookup(matches, candidates, ["cluster_id", "antecedents"])
    candidates = candidates.selectExpr(
        "basket", "explode(consequents) AS item", "rule_id", "false AS is_own"
    )
    combined = union_by_name(
        [candidates, basket_items.selectExpr("basket", "item", "true AS is_own")]
    )
    if max_candidates <= GROUP_ROWS.of(rules):
        combined = combined.repartition("basket")
        at_most = max_candidates
    deduped = combined.groupBy("basket", "item").agg(
        F.min("rule_id").alias("rule_id"), F.max("is_own").alias("barred")
    )
    ranked = rank_within_group(
        deduped.filter("NOT barred"), ["basket"], ["rule_id", "item"], at_most=at_most
    )
    return ranked.drop("barred").join(
        rules.select("rule_id", "cluster_id", *RULE_METRICS), "rule_id"
    )


def recommend_from_stored_rules(train: DataFrame, stored_rules: DataFrame) -> DataFrame:
    """Run ``recommend`` with external rules. These identify tracks by name, so ``item`` is a track name."""
    valid_rules = materialize(normalize_rules(stored_rules))
    n_consequents = valid_rules.selectExpr("sum(size(consequents))").first()[0] or 0
    cluster_col = col("cluster_id").cast(train.schema["cluster_id"].dataType)
    rule_items = valid_rules.select(
        cluster_col, explode(concat("antecedents", "consequents")).alias("item")
    )
    basket_items = materialize(
        prefilter_by_key_hash(
            train.selectExpr("cluster_id", "basket", "trackname AS item"), rule_items
        )
    )
    return recommend(basket_items, valid_rules, at_most=n_consequents)


def beyond_neighbors(recs: DataFrame, train: DataFrame) -> DataFrame:
    """Return rule recommendations that collaborative filtering misses because no neighbouring basket has the track."""
    # Only tracks that appear in multiple baskets can link neighbours.
    shared_items = train.filter("holders > 1").selectExpr("basket", "item AS companion")
    item_baskets = prefilter_by_key_hash(
        train.select("basket", "item"), recs.select("item")
    )
    cooccurrences = (
        item_baskets.join(shared_items, "basket").select("item", "companion").distinct()
    )
    neighbor_recs = (
        recs.select("basket", "item")
        .join(shared_items, "basket")
        .join(cooccurrences, ["item", "companion"], "left_semi")
    )
    return recs.join(neighbor_recs, ["basket", "item"], "left_anti")


def _rule_limit_sql(n_tracks: str) -> str:
    return f"greatest(1, {n_tracks} * {CATALOGUE_PERCENT} DIV 100)"


def clusters_near_rule_limit(recs: DataFrame, known_tracks: DataFrame) -> DataFrame:
    """Return clusters where ``refine`` may truncate a list, given they have at least the distinct ``known_tracks``."""
    max_ranks = recs.groupBy("cluster_id").agg(F.max("rank").alias("longest"))
    limits = known_tracks.groupBy("cluster_id").agg(
        expr(f"{_rule_limit_sql('count(*)')} AS allowance")
    )
    return (
        max_ranks.join(limits, "cluster_id")
        .filter("longest > allowance")
        .select("cluster_id")
    )


def refine(
    recs: DataFrame,
    labelled: DataFrame,
    min_lift: float = MIN_LIFT,
    at_most: int | None = None,
) -> DataFrame:
    """Keep recommendations above ``min_lift``, rerank by confidence and cap at a percentage of the cluster's tracks.

    ``labelled`` must include every entry of the clusters returned by ``clusters_near_rule_limit``.
    """
    limits = labelled.groupBy("cluster_id").agg(
        expr(f"{_rule_limit_sql('count(DISTINCT trackname)')} AS allowance")
    )
    high_lift_recs = recs.filter(col("lift") > min_lift).withColumnRenamed(
        "rank", "earlier_rank"
    )
    ranked = rank_within_group(
        high_lift_recs,
        ["basket"],
        [desc("confidence"), "earlier_rank"],
        at_most=at_most,
    )
    with_limits = lookup(
        ranked, checkpoint(limits), ["cluster_id"], "left", key_source=recs
    )
    return with_limits.filter("allowance IS NULL OR rank <= allowance").select(
        *recs.columns
    )


def merge_lists(
    rule_recs: DataFrame,
    cf_recs: DataFrame,
    at_most: int | None = None,
    co_partitioned: bool = False,
) -> DataFrame:
    """Return ``basket, item, rank, source``: rule recommendations, then any additional collaborative filtering ones.

    If ``at_most`` is within the per-task row limit, this takes one shuffle, or none for ``co_partitioned`` inputs.
    """
    # Offset rule ranks below zero so that a single sort key orders both lists.
    offset_rule_recs = rule_recs.selectExpr(
        "basket", "item", f"rank - {2**31}L AS place"
    )
    combined = cf_recs.selectExpr("basket", "item", "bigint(rank) AS place").union(
        offset_rule_recs
    )
    if (
        at_most is not None
        and at_most <= GROUP_ROWS.of(combined)
        and not co_partitioned
    ):
        combined = combined.repartition("basket")
    deduped = combined.groupBy("basket", "item").agg(F.min("place").alias("place"))
    merged = rank_within_group(deduped, ["basket"], ["place"], at_most=at_most)
    return merged.selectExpr(
        "basket", "item", "rank", "IF(place < 0, 'rule', 'cf') AS source"
    )
