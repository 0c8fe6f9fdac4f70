"""Metrics for evaluating ranked recommendations against held-out tracks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
)

from earshot.functions.numbers import rank_key
from earshot.operators.joins import union_by_name
from earshot.operators.windows import top_n_rows, top_n_per_group
from earshot.runtime import create_local_dataframe

# Evaluation cutoffs, as fractions of the number of held-out tracks.
DEPTHS = (0.1, 0.3, 0.5, 0.7, 1.0)
# F-beta with beta = 0.1, which weights precision far above recall.
BETA_SQUARED = 0.01
# Reports average over the top N clusters for each of these sizes, and over all clusters.
TIER_SIZES = (1, 5, 10)
TIERS = (*(f"top_{size}" for size in TIER_SIZES), "top_all")
# Maximum basket size for which held-out tracks are collected into one array for lookups.
SEARCHED_TRACKS = 20_000


def _cutoff_sql(p: str) -> str:
    return f"greatest(1, floor(n_test * {p}))"


def user_metrics(
    recommendations: DataFrame,
    test: DataFrame,
    users: DataFrame,
    max_basket_size: int | None = None,
) -> DataFrame:
    """Compute precision, recall and F-score per user and depth ``p``. Users without recommendations score 0.

    If ``max_basket_size`` <= ``SEARCHED_TRACKS``, all steps key on basket and recommendations shuffle at most once.
    """
    if max_basket_size is not None and max_basket_size <= SEARCHED_TRACKS:
        held_out = (
            test.repartition("basket")
            .groupBy("basket", "n_test")
            .agg(collect_list("item").alias("items"))
        )
        labeled = recommendations.join(held_out.hint("shuffle_hash"), "basket", "left")
        labeled = labeled.withColumn(
            "n_test", expr("IF(array_contains(items, item), n_test, NULL)")
        )
    else:
        labeled = recommendations.join(
            test.select("basket", "item", "n_test"), ["basket", "item"], "left"
        )
    hits_sql = ", ".join(
        f"count_if(n_test IS NOT NULL AND rank <= {_cutoff_sql(f'{p}D')})"
        for p in DEPTHS
    )
    hit_counts = labeled.groupBy("basket").agg(
        count("*").alias("listed"), expr(f"array({hits_sql}) AS hits")
    )
    return (
        users.join(hit_counts, "basket", "left")
        .select("*", posexplode(lit(list(DEPTHS))).alias("step", "p"))
        .selectExpr(
            "cluster_id",
            "user_id",
            "p",
            "n_test",
            f"CAST(least(coalesce(listed, 0), {_cutoff_sql('p')}) AS INT) AS n_returned",
            "CAST(coalesce(hits[step], 0) AS INT) AS hits",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(hits, n_returned), 0D) AS precision",
            "hits / n_test AS recall",
            f"{1 + BETA_SQUARED}D * hits / ({BETA_SQUARED}D * n_test + n_returned) AS f_score",
        )
    )


def cluster_scores(metrics: DataFrame) -> DataFrame:
    """Return ``cluster_id, p, n_users, f_score``: the unweighted mean over each cluster's users."""
    return metrics.groupBy("cluster_id", "p").agg(
        count("*").alias("n_users"), avg("f_score").alias("f_score")
    )


def mean_over_depths(scores: DataFrame) -> DataFrame:
    """Return ``cluster_id, mean_f``: each cluster's mean F-score over all depths."""
    return scores.groupBy("cluster_id").agg(avg("f_score").alias("mean_f"))


def tier_averages(scores: DataFrame) -> DataFrame:
    """Return ``tier, p, n_clusters, f_score``, ranking clusters once by their mean over all depths."""
    top_clusters = top_n_rows(
        mean_over_depths(scores),
        [rank_key("mean_f").desc(), "cluster_id"],
        max(TIER_SIZES),
    )
    return _average_tiers(scores, scores.join(broadcast(top_clusters), "cluster_id"))


def tier_averages_per_depth(scores: DataFrame) -> DataFrame:
    """Return ``tier, p, n_clusters, f_score``, ranking clusters separately at each depth."""
    return _average_tiers(
        scores,
        top_n_per_group(
            scores, ["p"], [desc("f_score"), "cluster_id"], max(TIER_SIZES)
        ),
    )


def _average_tiers(scores: DataFrame, top_scores: DataFrame) -> DataFrame:
    tier_scores = (
        top_scores.withColumn("tier_size", explode(lit(list(TIER_SIZES))))
        .filter("rank <= tier_size")
        .selectExpr("concat('top_', tier_size) AS tier", "p", "f_score")
        .union(scores.selectExpr("'top_all'", "p", "f_score"))
    )
    return tier_scores.groupBy("tier", "p").agg(
        count("*").alias("n_clusters"), avg("f_score").alias("f_score")
    )


def compare_tiers(tier_scores: dict[str, DataFrame], baseline: str) -> DataFrame:
    """Return each recommender's ``<name>_f`` and its ``<name>_delta`` from the baseline, per tier and depth.

    A recommender's missing tiers count as 0.
    """
    spark = tier_scores[baseline].sparkSession
    grid = create_local_dataframe(
        spark, [(tier, p) for tier in TIERS for p in DEPTHS], "tier string, p double"
    )
    scores = [
        df.selectExpr("tier", "p", f"f_score AS {name}_f")
        for name, df in tier_scores.items()
    ]
    deltas = {
        name: f"{name}_f - {baseline}_f" for name in tier_scores if name != baseline
    }
    return (
        union_by_name([grid, *scores])
        .groupBy("tier", "p")
        .agg(
            *(expr(f"coalesce(max({name}_f), 0D) AS {name}_f") for name in tier_scores)
        )
        .selectExpr(
            "*",
            *(
                f"IF(abs({delta}) < 1e-12, 0D, {delta}) AS {name}_delta"
                for name, delta in deltas.items()
            ),
        )
    )


def pivot_tiers_by_depth(df: DataFrame, value_col: str) -> DataFrame:
    """Pivot to one row per tier and one column per depth, for display."""
    depth_columns = (
        expr(f"max({value_col}) FILTER (WHERE p = {p}D) AS `p={p}`") for p in DEPTHS
    )
    pivoted = df.groupBy("tier").agg(*depth_columns)
    return pivoted.coalesce(1).sortWithinPartitions(
        array_position(lit(list(TIERS)), col("tier"))
    )
