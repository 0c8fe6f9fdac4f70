"""Exact collaborative filtering for clusters skewed by popular tracks and large baskets.

A popular track (``hit``) makes all baskets that contain it neighbours, and a large basket (``is_giant``)
contributes to nearly every recommendation list. Either makes pairwise scoring quadratic. However, the
similarity of two baskets that share only popular tracks depends only on their sizes and popular tracks, so
baskets that match on both are compared as a single group (``crowd``). Baskets with identical weights for all
groups and large baskets form a ``cohort``, which shares one candidate list.

A basket's score for a track is then its cohort's score plus a correction from the neighbours with which it
shares a non-popular track. Its top tracks either have a correction or are at the top of the cohort's list,
so only those are ranked and the result matches pairwise scoring.

Each additional popular track or large basket splits the groups and cohorts further. The number handled this
way is therefore not fixed, but chosen per cluster by counting the groups that would result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, inline, lit

from earshot.limits import LARGE_PLAYLIST_TRACKS, POPULAR_TERM_THRESHOLD
from earshot.operators.joins import lookup, union_by_name
from earshot.operators.recommend.baskets import Baskets
from earshot.operators.recommend.offers import (
    baskets_as_sources,
    rank_by_score,
    self_exclusion_weights,
    rank_candidates,
    aggregate_scores,
)
from earshot.operators.recommend.similarity import (
    JACCARD,
    find_neighbors_by_tracks,
    overlaps,
    total,
)
from earshot.operators.windows import rank_within_group, with_group_aggregates
from earshot.runtime import materialize, release


def recommend_by_cohort(
    baskets: Baskets, target_baskets: DataFrame, popular_items: DataFrame
) -> DataFrame:
    """Return ``basket, item, rank, score, list_length`` for the top ``depth`` items of each target basket."""
    train = _flag_popular_items(baskets, popular_items)
    at_most = baskets.largest_cluster
    basket_groups = _group_by_popular_items(train, at_most)
    weights = materialize(
        compute_similarity_corrections(train, basket_groups, target_baskets)
    )
    large_baskets = _select_large_baskets(baskets, weights, basket_groups)
    weights = union_by_name(
        [
            lookup(weights, large_baskets, ["source"], "left"),
            self_exclusion_weights(target_baskets),
        ]
    ).fillna({"is_giant": False})
    members = _assign_cohorts(
        target_baskets, basket_groups, weights.filter("is_giant"), at_most
    )

    # Baskets with neither a popular track nor a large neighbour have no cohort scores to correct.
    individual_weights = weights.filter("NOT is_giant").drop("is_giant")
    member_weights, non_member_weights = (
        individual_weights.join(members, "basket", how)
        for how in ("left_semi", "left_anti")
    )
    source_items = baskets_as_sources(train)
    cohort_recs = _rank_cohort_candidates(
        train,
        basket_groups,
        members,
        source_items.join(large_baskets, "source", "left_semi"),
        at_most,
    )
    corrections = union_by_name(
        scores
        for scores, _ in aggregate_scores(
            member_weights, source_items, total(member_weights, "source_size"), at_most
        )
    )
    recs = [
        rank_candidates(
            non_member_weights,
            source_items,
            total(non_member_weights, "source_size"),
            at_most,
        ),
        _rerank_with_corrections(members, cohort_recs, corrections, at_most),
    ]
    return union_by_name(recs).filter("rank <= depth").drop("depth")


def hit_tracks(baskets: Baskets) -> DataFrame:
    """Select the popular tracks whose baskets are cheaper to compare in groups than pairwise.

    Returns ``cluster_id, item, work``, where ``work`` is the cluster's remaining cost of popular tracks, in pairs.
    """
    popular_rows = baskets.train.filter(
        f"holders > {POPULAR_TERM_THRESHOLD.of(baskets.rows)}"
    )
    edges = popular_rows.selectExpr(
        "cluster_id", "n_users", "basket", "size AS kind", "item AS source"
    )
    popular_items = _select_sources_to_group(
        edges.selectExpr("*", "1 AS source_size", "1 AS weight"), "takers * takers"
    )
    return popular_items.withColumnRenamed("source", "item")


def _flag_popular_items(baskets: Baskets, popular_items: DataFrame) -> DataFrame:
    flagged = lookup(
        baskets.train, popular_items.selectExpr("item", "true AS hit"), ["item"], "left"
    )
    return materialize(
        flagged.selectExpr(
            "basket", "size", "is_guest", "item", "holders", "hit IS NOT NULL AS is_hit"
        )
    )


def _select_large_baskets(
    baskets: Baskets, weights: DataFrame, basket_groups: DataFrame
) -> DataFrame:
    """Return the ``source`` of each large basket that is cheaper to score once per cohort than once per neighbour."""
    edges = (
        weights.filter(f"source_size > {LARGE_PLAYLIST_TRACKS.of(weights)}")
        .join(baskets.owners.select("basket", "cluster_id", "n_users"), "basket")
        .join(basket_groups.selectExpr("basket", "crowd AS kind"), "basket", "left")
    )
    return _select_sources_to_group(edges, "takers * source_size").selectExpr(
        "source", "true AS is_giant"
    )


def _select_sources_to_group(edges: DataFrame, cost_expr: str) -> DataFrame:
    """Select each cluster's 1, 2, 4, ... most expensive sources, using the count that minimizes its total cost.

    ``edges`` link a ``basket`` of some ``kind`` to a ``source`` with a ``weight``. ``cost_expr`` computes a source's
    cost from ``takers``, its number of linked baskets. For a selected source, ``takers`` is capped at the number of
    groups of baskets with the same kind and the same edges to selected sources. Each group also adds the cost of
    a candidate list, whose length is roughly the size of the cluster.
    """
    sources = edges.groupBy("cluster_id", "n_users", "source", "source_size").agg(
        expr("double(count(*)) AS takers")
    )
    ranked = materialize(
        rank_within_group(sources, ["cluster_id"], [expr(cost_expr).desc(), "source"])
    )
    if not (max_rank := ranked.agg(F.max("rank")).first()[0]):
        return ranked.selectExpr("cluster_id", "source", "0D AS work")
    group_counts = (
        lookup(edges, ranked.select("source", "rank"), ["source"])
        .withColumn(
            "chosen",
            explode(
                lit([1 << power for power in range((max_rank - 1).bit_length() + 1)])
            ),
        )
        .filter("rank <= chosen")
        .groupBy("cluster_id", "chosen", "basket", "kind")
        .agg(expr("bit_xor(xxhash64(source, weight)) AS pattern"))
        .groupBy("cluster_id", "chosen")
        .agg(expr("count(DISTINCT xxhash64(kind, pattern)) AS groups"))
    )
    best_cutoffs = (
        ranked.join(group_counts, "cluster_id")
        .withColumn("takers", expr("IF(rank <= chosen, least(takers, groups), takers)"))
        .groupBy("cluster_id", "chosen")
        .agg(expr(f"sum({cost_expr}) + max(double(groups) * n_users) AS work"))
        .groupBy("cluster_id")
        .agg(
            expr("min_by(chosen, struct(work, chosen)) AS chosen"),
            F.min("work").alias("work"),
        )
    )
    selected = ranked.join(best_cutoffs, "cluster_id").filter("rank <= chosen")
    selected = materialize(selected.select("cluster_id", "source", "work"))
    release(ranked)
    return selected


def _group_by_popular_items(train: DataFrame, at_most: int) -> DataFrame:
    """Return ``basket, size, hits, crowd`` for baskets with a popular track. Group IDs are negative, unlike basket IDs."""
    popular_by_basket = (
        train.filter("is_hit")
        .groupBy("basket", "size")
        .agg(expr("sort_array(collect_list(item)) AS hits"))
    )
    grouped = with_group_aggregates(
        popular_by_basket, ["hits", "size"], at_most, leader=F.min("basket")
    )
    return materialize(
        grouped.selectExpr("basket", "size", "hits", "-1 - leader AS crowd")
    )


def compute_similarity_corrections(
    train: DataFrame, basket_groups: DataFrame, target_baskets: DataFrame
) -> DataFrame:
    """Compute the similarity not explained by popular tracks for neighbours that share a non-popular track."""
    return (
        find_neighbors_by_tracks(train.filter("NOT is_hit"), target_baskets)
        .join(basket_groups.select("basket", "hits"), "basket", "left")
        .join(
            basket_groups.selectExpr("basket AS neighbor", "hits AS neighbor_hits"),
            "neighbor",
            "left",
        )
        .withColumn(
            "both",
            expr("coalesce(array_size(array_intersect(hits, neighbor_hits)), 0)"),
        )
        .selectExpr(
            "basket",
            "depth",
            "neighbor AS source",
            "neighbor_size AS source_size",
            "(shared + both) / (size + neighbor_size - shared - both) - both / (size + neighbor_size - both) AS weight",
        )
    )


def _assign_cohorts(
    target_baskets: DataFrame,
    basket_groups: DataFrame,
    large_basket_weights: DataFrame,
    at_most: int,
) -> DataFrame:
    """Return ``basket, size, depth, crowd, giants, cohort`` for targets with a popular track or a large neighbour."""
    large_neighbors = large_basket_weights.groupBy("basket").agg(
        expr("sort_array(collect_list(struct(source, source_size, weight))) AS giants")
    )
    signatures = (
        target_baskets.join(basket_groups.select("basket", "crowd"), "basket", "left")
        .join(large_neighbors, "basket", "left")
        .filter("crowd IS NOT NULL OR giants IS NOT NULL")
        .withColumn("likeness", expr("to_json(struct(crowd, giants))"))
    )
    return materialize(
        with_group_aggregates(
            signatures, ["likeness"], at_most, cohort=F.min("basket")
        ).drop("likeness")
    )


def _rank_cohort_candidates(
    train: DataFrame,
    basket_groups: DataFrame,
    members: DataFrame,
    large_basket_items: DataFrame,
    at_most: int,
) -> DataFrame:
    """Rank each cohort's candidates from groups and large baskets, as ``cohort, item, score, rank, list_length``."""
    group_items = (
        train.filter("NOT is_guest")
        .join(basket_groups.selectExpr("basket", "crowd AS source"), "basket")
        .groupBy("source", "item")
        .agg(expr("double(count(*)) AS strength"))
    )
    group_items = materialize(
        with_group_aggregates(group_items, ["source"], at_most, source_size=count("*"))
    )
    popular_by_group = basket_groups.filter("crowd = -1 - basket").selectExpr(
        "crowd AS basket", "size", "explode(hits) AS item"
    )
    popular_by_group = materialize(
        with_group_aggregates(popular_by_group, ["item"], at_most, holders=count("*"))
    )
    group_similarities = (
        overlaps(popular_by_group, popular_by_group, total(popular_by_group, "holders"))
        .selectExpr("basket AS crowd", "neighbor AS source", f"{JACCARD} AS weight")
        .join(group_items.select("source", "source_size").distinct(), "source")
    )
    cohorts = members.filter("basket = cohort")
    weights = materialize(
        cohorts.join(group_similarities, "crowd")
        .select("basket", "depth", "source", "source_size", "weight")
        .unionByName(cohorts.select("basket", "depth", inline("giants")))
    )
    recs = rank_candidates(
        weights,
        group_items.unionByName(large_basket_items),
        total(weights, "source_size"),
        at_most,
    )
    return materialize(
        recs.selectExpr("basket AS cohort", "item", "score", "rank", "list_length")
    )


def _rerank_with_corrections(
    members: DataFrame, cohort_recs: DataFrame, corrections: DataFrame, at_most: int
) -> DataFrame:
    """Rank each member's corrected tracks, which include its own, together with its cohort's top candidates."""
    # At least depth of the cohort's top depth + size tracks are not already in the basket.
    member_ranks = members.selectExpr(
        "basket", "depth", "cohort", "explode(sequence(1, int(depth + size))) AS rank"
    )
    top_items = lookup(
        member_ranks, cohort_recs.select("cohort", "rank", "item"), ["cohort", "rank"]
    )
    candidates = materialize(
        corrections.unionByName(
            top_items.selectExpr("basket", "depth", "item", "0D AS score")
        )
        .groupBy("basket", "depth", "item")
        .agg(F.sum("score").alias("correction"))
        .join(members.select("basket", "size", "cohort"), "basket")
    )
    scored = with_group_aggregates(
        lookup(candidates, cohort_recs.drop("rank"), ["cohort", "item"], "left"),
        ["basket"],
        at_most,
        in_common=F.max("list_length"),
        beyond_common=expr("count_if(score IS NULL)"),
    ).selectExpr(
        "basket",
        "depth",
        "item",
        "correction + coalesce(score, 0) AS score",
        "coalesce(in_common, 0) + beyond_common - size AS list_length",
    )
    return rank_by_score(scored.filter("score > 0"), at_most)
