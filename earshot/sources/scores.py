"""Storage for evaluation results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.store import Store

SCORES_SCHEMA = "cluster_id bigint, p double, n_users bigint, f_score double"
TIERS_SCHEMA = "tier string, p double, n_clusters bigint, f_score double"
REPORTED_DECIMALS = 4


def write_scores(store: Store, scores: DataFrame) -> None:
    """Write scores per cluster and cutoff as JSON."""
    store.write("scores", scores, "json")


def read_scores(store: Store) -> DataFrame:
    return store.read("scores", SCORES_SCHEMA, "json", mode="FAILFAST")


def write_tiers(store: Store, tiers: DataFrame) -> None:
    """Write the 20 top-cluster averages to a single CSV file; tier 'top_all' counts all evaluated clusters."""
    sorted_tiers = tiers.coalesce(1).sortWithinPartitions("n_clusters", "tier", "p")
    store.write("top_cluster_averages", sorted_tiers, "csv", header=True)


def read_tiers(store: Store) -> DataFrame:
    return store.read("top_cluster_averages", TIERS_SCHEMA, "csv", header=True)


def write_rule_activation(store: Store, stats: DataFrame) -> None:
    """Write per-cluster rule activation statistics as JSON, rounded to four decimal places."""
    double_columns = [column for column, dtype in stats.dtypes if dtype == "double"]
    rounded_stats = stats.withColumns(
        {column: F.round(column, REPORTED_DECIMALS) for column in double_columns}
    )
    store.write("rule_activation_stats", rounded_stats, "json")
