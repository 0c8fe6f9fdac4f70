"""Size and coverage statistics for entries and their clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from earshot.operators.joins import combine_summaries
from earshot.operators.windows import top_n_per_group
from earshot.runtime import materialize

# 2^13 HyperLogLog registers give a standard error of about 1.2%, and small counts are exact.
SKETCH_PRECISION = 13


def dataset_statistics(entries: DataFrame, flagged_names: DataFrame) -> DataFrame:
    """Return a one-row summary: row count, distinct users, tracks and names, and contextual share of rows and names."""
    entry_stats_df = entries.selectExpr(
        "count(*) AS n_rows",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT trackname) AS n_tracks",
    )
    name_stats_df = flagged_names.selectExpr(
        "count(*) AS n_names",
        "coalesce(sum(n_entries) FILTER (WHERE is_contextual), 0) AS contextual_rows",
        "count_if(is_contextual) AS contextual_names",
    )
    return combine_summaries(entry_stats_df, name_stats_df).selectExpr(
        "n_rows",
        "n_users",
        "n_tracks",
        "n_names",
        "contextual_rows",
        "n_rows - contextual_rows AS other_rows",
        "contextual_names",
        "try_divide(contextual_rows, n_rows) AS row_share",
        "try_divide(contextual_names, n_names) AS name_share",
    )


def column_coverage(table: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, n_null, n_filled`` per column, plus the distinct count ``n_labels`` for label columns."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            expr(f"count_if(`{column}` IS NULL) AS n_null"),
            expr(f"count(`{column}`) AS n_filled"),
            expr(
                f"count(DISTINCT `{column}`)"
                if column in label_columns
                else "bigint(NULL)"
            ).alias("n_labels"),
        )
        for column in table.columns
    ]
    return table.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def cluster_sizes(labelled_entries: DataFrame) -> DataFrame:
    """Return ``cluster_id, n_entries, share`` for each cluster, excluding unassigned entries."""
    sizes_df = (
        labelled_entries.filter("cluster_id IS NOT NULL")
        .groupBy("cluster_id")
        .agg(count("*").alias("n_entries"))
    )
    return sizes_df.withColumn(
        "share", col("n_entries") / sizes_df.select(F.sum("n_entries")).scalar()
    )


def cluster_profile(labelled_entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Count entries, distinct names and distinct tracks per cluster, and rank the ``top_n`` clusters by each metric."""
    counts_df = materialize(
        labelled_entries.filter("cluster_id IS NOT NULL")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("playlistname").alias("n_names"),
            count_distinct("trackname").alias("n_tracks"),
        )
    )
    metrics = ("entries", "names", "tracks")
    unpivoted_df = counts_df.unpivot(
        "cluster_id", [f"n_{metric}" for metric in metrics], "measure", "n"
    )
    ranks_df = (
        top_n_per_group(unpivoted_df, ["measure"], [desc("n"), "cluster_id"], top_n)
        .groupBy("cluster_id")
        .agg(
            *(
                expr(
                    f"max(rank) FILTER (WHERE measure = 'n_{metric}') AS {metric}_rank"
                )
                for metric in metrics
            )
        )
    )
    return counts_df.join(ranks_df, "cluster_id", "left")


def approximate_profile(entries: DataFrame) -> DataFrame:
    """Return exact entry counts and approximate distinct user, track and name counts, per cluster and overall.

    A single scan builds mergeable HyperLogLog sketches per cluster; the overall row is their union.
    """
    metric_columns = {
        "n_users": "user_id",
        "n_tracks": "trackname",
        "n_names": "playlistname",
    }
    # Hash the values first because sketches ignore empty strings.
    sketches_df = materialize(
        entries.groupBy("cluster_id").agg(
            count("*").alias("n_entries"),
            *(
                expr(
                    f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_PRECISION}) AS {metric}"
                )
                for metric, column in metric_columns.items()
            ),
        )
    )
    per_cluster_df = sketches_df.filter("cluster_id IS NOT NULL").selectExpr(
        "'cluster' AS scope", "*"
    )
    overall_df = sketches_df.selectExpr(
        "'all' AS scope",
        "CAST(NULL AS BIGINT) AS cluster_id",
        "coalesce(sum(n_entries), 0) AS n_entries",
        *(f"hll_union_agg({metric}, true) AS {metric}" for metric in metric_columns),
    )
    return per_cluster_df.unionByName(overall_df).withColumns(
        {metric: hll_sketch_estimate(metric) for metric in metric_columns}
    )
