"""User-based collaborative filtering: a track's score is the summed similarity of the neighbours who have it.

Results are exact. Full recommendation lists are computed pairwise, and top-k lists in batches of users (``lots``).
Only clusters whose cost is dominated by popular tracks and large baskets are scored by groups of similar baskets
(``cohorts``) or by bitset matrix multiplication (``products``), whichever is cheaper for the measured workload.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from earshot.limits import (
    CLUSTER_ROWS,
    LARGE_PLAYLIST_TRACKS,
    GROUP_ROWS,
    POPULAR_TERM_THRESHOLD,
    SKEW_FACTOR,
)
from earshot.operators.joins import lookup, union_by_name
from earshot.operators.recommend.baskets import Baskets
from earshot.operators.recommend.cohorts import hit_tracks, recommend_by_cohort
from earshot.operators.recommend.lots import (
    recommend_in_small_clusters,
    recommend_sharded,
)
from earshot.operators.recommend.offers import (
    baskets_as_sources,
    rank_by_score,
    self_exclusion_weights,
    rank_candidates,
    aggregate_scores,
)
from earshot.operators.recommend.products import (
    recommend_by_matmul,
    select_matmul_clusters,
)
from earshot.operators.recommend.similarity import (
    JACCARD,
    Workload,
    estimate_basket_loads,
    find_neighbors_by_tracks,
    overlaps,
    total,
)
from earshot.operators.windows import group_size_bound, with_group_aggregates
from earshot.runtime import checkpoint, materialize, release

UNLIMITED_DEPTH = 2**31 - 1
NEIGHBOR_WEIGHT_EXPRS = (
    "basket",
    "depth",
    "neighbor AS source",
    "neighbor_size AS source_size",
    f"{JACCARD} AS weight",
)
# Smaller than any real similarity, but larger than the floating-point error left when similarities cancel out.
ROUNDING_TOLERANCE = 1e-11


def recommend(
    baskets: Baskets,
    depth: int | str = UNLIMITED_DEPTH,
    targets: DataFrame | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Return exact recommendations as ``basket, item, rank, score, list_length``, with the length before truncation.

    ``targets``, a subset of ``baskets.owners``, limits who gets recommendations; all non-guest baskets still serve
    as neighbours. ``depth`` truncates each list, and is a number or a column of the targets or owners such as 'n_test'.
    ``by_name`` returns the track name as ``item``, which avoids a shuffle to look up names for long lists.
    """
    owners = baskets.owners if targets is None else targets
    target_baskets = owners.selectExpr(
        "cluster_id", "basket", "size", f"{depth} AS depth"
    )
    if targets is None:
        train = baskets.train.withColumn("depth", expr(str(depth)))
    else:
        train = lookup(
            baskets.train, target_baskets.select("basket", "depth"), ["basket"], "left"
        )
    if depth == UNLIMITED_DEPTH:
        source_items = baskets.named_train if by_name else baskets.train
        return _recommend_pairwise(
            baskets, train, target_baskets, source_items, Workload.of(baskets.train)
        )
    recs = _recommend_top_k(baskets, train, target_baskets)
    return baskets.by_name(recs) if by_name else recs


def _recommend_pairwise(
    baskets: Baskets,
    train: DataFrame,
    target_baskets: DataFrame,
    source_items: DataFrame,
    load: Workload,
) -> DataFrame:
    """Compute lists of any length pairwise. ``train`` has each target's ``depth``; ``source_items`` has the candidates."""
    target_items = train.filter("holders > 1 AND depth > 0").select(
        "basket", "size", "depth", "item", "holders"
    )
    pairs = overlaps(
        target_items, baskets.train.filter("holders > 1 AND NOT is_guest"), load.matches
    )
    weights = (
        pairs.filter("basket != neighbor")
        .selectExpr(*NEIGHBOR_WEIGHT_EXPRS)
        .unionByName(self_exclusion_weights(target_baskets))
    )
    recs = rank_candidates(
        weights,
        baskets_as_sources(source_items),
        load.offers,
        min(load.most_offers, baskets.largest_cluster),
    )
    return recs.filter("rank <= depth").drop("depth")


def choose_cluster_strategies(train: DataFrame) -> DataFrame:
    """Classify each cluster as 'small', 'large' or 'skewed', returning ``cluster_id, cluster_offers, plan``.

    A cluster is skewed if popular tracks and large baskets dominate its cost.
    """
    is_skewed = f"holders > {POPULAR_TERM_THRESHOLD.of(train)} OR size > {LARGE_PLAYLIST_TRACKS.of(train)}"
    strategy_expr = f"""CASE WHEN skewed_offers > {SKEW_FACTOR.of(train)} * (offers - skewed_offers) THEN 'skewed'
        WHEN n_rows <= {min(CLUSTER_ROWS.of(train), GROUP_ROWS.of(train))} THEN 'small' ELSE 'large' END"""
    clusters = train.groupBy("cluster_id", "n_users").agg(
        count("*").alias("n_rows"),
        expr("sum(double(holders) * size) AS offers"),
        expr(f"sum(IF({is_skewed}, double(holders) * size, 0)) AS skewed_offers"),
    )
    candidate_bound_expr = "least(offers, double(n_users) * n_rows) AS cluster_offers"
    return clusters.selectExpr(
        "cluster_id", candidate_bound_expr, f"{strategy_expr} AS plan"
    )


def _recommend_top_k(
    baskets: Baskets, train: DataFrame, target_baskets: DataFrame
) -> DataFrame:
    clusters = checkpoint(choose_cluster_strategies(baskets.train))
    strategy_stats = sorted(
        clusters.groupBy("plan").agg(count("*"), F.sum("cluster_offers")).collect()
    ) or [("small", 0, 0)]

    def run_strategy(strategy: str, n_clusters: int, n_candidates: float) -> DataFrame:
        selected_clusters = clusters.filter(col("plan") == strategy).drop("plan")
        if strategy == "small":
            return recommend_in_small_clusters(
                lookup(train, selected_clusters, ["cluster_id"], "inner", n_clusters),
                n_candidates,
            )
        rows, subset_train, subset_targets = (
            (
                lookup(
                    table, selected_clusters, ["cluster_id"], "left_semi", n_clusters
                )
                if len(strategy_stats) > 1
                else table
            )
            for table in (baskets.rows, train, target_baskets)
        )
        subset = replace(baskets, rows=rows)
        return (
            _recommend_in_skewed_clusters(subset, subset_targets)
            if strategy == "skewed"
            else _recommend_in_large_clusters(subset, subset_train, subset_targets)
        )

    return union_by_name(run_strategy(*stats) for stats in strategy_stats)


def _recommend_in_large_clusters(
    baskets: Baskets, train: DataFrame, target_baskets: DataFrame
) -> DataFrame:
    """Use sharded scoring, but score targets with too many candidates for one task pairwise to distribute the load."""
    workload = Workload.of(baskets.train)
    limit = GROUP_ROWS.of(train)
    if workload.most_offers <= limit:
        return recommend_sharded(train, workload)
    hot_baskets = materialize(
        estimate_basket_loads(baskets.train).filter(f"offers > {limit}").drop("size")
    )
    hot_load = replace(
        workload,
        matches=total(hot_baskets, "matches"),
        offers=total(hot_baskets, "offers"),
    )
    flagged = lookup(train, hot_baskets, ["basket"], "left")
    hot_targets = lookup(target_baskets, hot_baskets, ["basket"], "left_semi")
    pairwise_recs = _recommend_pairwise(
        baskets,
        flagged.filter("offers IS NOT NULL"),
        hot_targets,
        baskets.train,
        hot_load,
    )
    sharded_train = flagged.withColumn("depth", expr("IF(offers IS NULL, depth, NULL)"))
    return union_by_name([recommend_sharded(sharded_train, workload), pairwise_recs])


def _recommend_in_skewed_clusters(
    baskets: Baskets, target_baskets: DataFrame
) -> DataFrame:
    popular_items = hit_tracks(baskets)
    matmul_clusters = materialize(select_matmul_clusters(baskets, popular_items))
    if matmul_clusters.isEmpty():
        release(matmul_clusters)
        return recommend_by_cohort(
            baskets, target_baskets.drop("cluster_id"), popular_items
        )

    def filter_clusters(how: str) -> tuple[Baskets, DataFrame]:
        rows, subset_targets = (
            lookup(table, matmul_clusters, ["cluster_id"], how)
            for table in (baskets.rows, target_baskets)
        )
        return replace(baskets, rows=rows), subset_targets.drop("cluster_id")

    cohort_baskets, cohort_targets = filter_clusters("left_anti")
    matmul_recs = recommend_by_matmul(*filter_clusters("left_semi"))
    return (
        matmul_recs
        if cohort_targets.isEmpty()
        else union_by_name(
            [
                recommend_by_cohort(cohort_baskets, cohort_targets, popular_items),
                matmul_recs,
            ]
        )
    )


def recommend_from_other_users(
    baskets: Baskets, depth: int | str, targets: DataFrame
) -> DataFrame:
    """Return ``basket, item, rank, score`` without counting a user's other baskets in the cluster as neighbours.

    Recommendations are first computed with those baskets included, increasing the depth by the number of tracks
    they contribute. Their contribution is then subtracted from the scores.
    """
    at_most = baskets.largest_cluster
    target_baskets = targets.selectExpr(
        "cluster_id", "basket", "size", f"{depth} AS depth"
    )
    max_user_baskets = group_size_bound(baskets.owners, ["user_id"], at_most)
    users = with_group_aggregates(
        baskets.owners,
        ["user_id"],
        max_user_baskets,
        person=F.min("basket"),
        n_baskets=count("*"),
    )
    users = materialize(users.filter("n_baskets > 1").select("basket", "person"))
    shared_tracks = baskets.train.filter("holders > 1").select(
        "basket", "size", "is_guest", "item", "row_id"
    )
    duplicate_aggregates = {"first": F.min("row_id"), "copies": count("*")}
    user_tracks = with_group_aggregates(
        lookup(shared_tracks, users, ["basket"]),
        ["person", "item"],
        max_user_baskets,
        **duplicate_aggregates,
    )
    user_item_columns = {"item": col("first"), "holders": col("copies")}
    user_tracks = materialize(
        user_tracks.filter("copies > 1").withColumns(user_item_columns)
    )
    same_user_weights = materialize(
        find_neighbors_by_tracks(user_tracks, target_baskets).selectExpr(
            *NEIGHBOR_WEIGHT_EXPRS
        )
    )
    source_baskets = materialize(
        same_user_weights.selectExpr("source AS basket").distinct()
    )
    source_items = baskets_as_sources(
        lookup(baskets.train, source_baskets, ["basket"], "left_semi")
    )
    # A basket's candidates here come only from the same user's other baskets.
    max_candidates = min(max_user_baskets * baskets.largest_basket, at_most)
    score_parts = aggregate_scores(
        same_user_weights,
        source_items,
        total(same_user_weights, "source_size"),
        max_candidates,
    )
    same_user_scores = materialize(
        union_by_name(scores for scores, _ in score_parts).selectExpr(
            "basket", "item", "score AS unearned"
        )
    )
    release(users, user_tracks, same_user_weights, source_baskets)

    extra_depths = same_user_scores.groupBy("basket").agg(count("*").alias("offered"))
    extended_targets = materialize(
        target_baskets.join(extra_depths, "basket", "left").fillna(0)
    )
    scores = (
        recommend(baskets, "depth + offered", extended_targets)
        .join(same_user_scores, ["basket", "item"], "left")
        .selectExpr("basket", "item", "score - coalesce(unearned, 0) AS score")
        .filter(col("score") > ROUNDING_TOLERANCE)
    )
    max_depth = extended_targets.selectExpr("max(depth + offered)").first()[0] or 0
    ranked = rank_by_score(scores, max_depth).join(
        extended_targets.select("basket", "depth"), "basket"
    )
    return ranked.filter("rank <= depth").drop("depth")
