"""Jobs that label entries, compute profiling statistics and sample clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from earshot.functions.draws import SEED
from earshot.functions.text import truncate_text
from earshot.operators import inspection, names, profiling
from earshot.operators.labels import cast_label_column, join_labels
from earshot.plans.inputs import load_clustered_entries, load_entries_with_labels
from earshot.plans.names import NameStages
from earshot.sources.lexicon import Lexicon
from earshot.sources.store import Store
from earshot.sources.tables import (
    check_column_presence,
    load_table,
    read_table,
    require_columns,
    table_path,
)

FEATURE_PREVIEW_LENGTH = 200


def attach_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "cluster_id",
) -> DataFrame:
    """Write each entry's cluster ID to ``column`` of the stored ``entries`` table.

    Label columns from other runs are preserved. This is a no-op if ``column`` already exists.
    """
    store = Store(spark, output_dir)
    entries = (
        store.read("entries")
        if store.has("entries")
        else read_table(spark, data_dir, "playlist_entries")
    )
    if column in entries.columns:
        return entries
    labels = read_table(spark, data_dir, "name_labels").withColumnRenamed(
        "cluster_id", column
    )
    return store.save("entries", join_labels(entries, labels))


def dataset_statistics(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count rows, users, tracks and names, and compute the share of rows and names that are contextual.

    ``path`` overrides the entries table in ``data_dir``.
    """
    entries = load_table(spark, path or table_path(data_dir, "playlist_entries"))
    return profiling.dataset_statistics(
        entries, NameStages(entries, Lexicon(spark, data_dir), Store(spark)).flagged()
    )


def column_coverage(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_columns: str = "cluster_id",
) -> DataFrame:
    """Count null and non-null values in each column of the processed, labelled entries.

    ``path`` selects a stored table to profile instead. ``label_columns`` is a comma-separated list of its label columns.
    """
    if path is None:
        entries = names.enrich(
            load_entries_with_labels(spark, data_dir),
            NameStages.open(spark, data_dir).expanded(),
        )
    else:
        entries = load_table(spark, path)
    require_columns(entries, label_columns.split(","), "the labelled table")
    return profiling.column_coverage(entries, label_columns.split(","))


def cluster_profile(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = "cluster_id",
) -> DataFrame:
    """Count entries, names and tracks per cluster and rank the top ten clusters by each count.

    ``path`` selects an already labelled Parquet or CSV table to profile instead of the tables in ``data_dir``.
    """
    entries = (
        load_table(spark, path) if path else load_clustered_entries(spark, data_dir)
    )
    require_columns(
        entries,
        check_column_presence(entries, ["playlistname", "trackname", label_column]),
        "the labelled table",
    )
    return profiling.cluster_profile(cast_label_column(entries, label_column))


def cluster_profile_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of users, tracks and names per cluster and overall, in one scan."""
    return profiling.approximate_profile(load_entries_with_labels(spark, data_dir))


def cluster_size_distribution(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = "cluster_id",
) -> DataFrame:
    """Return each cluster's entry count and share of all clustered entries."""
    return profiling.cluster_sizes(
        load_clustered_entries(spark, data_dir, path, label_column)
    )


def _sample_entries_with_features(
    stages: NameStages, entries: DataFrame, n: int, seed: int
) -> DataFrame:
    sampled = inspection.sample_entries(entries, n, seed)
    features = truncate_text("expanded_features", FEATURE_PREVIEW_LENGTH).alias(
        "features"
    )
    return sampled.join(stages.expanded(), "playlistname", "left").select(
        *sampled.columns, features
    )


def cluster_sample_rows(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n`` entries per cluster, with truncated features, for manual inspection."""
    return _sample_entries_with_features(
        NameStages.open(spark, data_dir),
        load_clustered_entries(spark, data_dir),
        n,
        seed,
    )


def inspect_cluster(
    spark: SparkSession,
    data_dir: str,
    cluster_id: int | None = None,
    n: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``n`` entries from one cluster, by default the largest, for manual inspection."""
    entries = load_clustered_entries(spark, data_dir)
    if cluster_id is None:
        largest = (
            profiling.cluster_sizes(entries)
            .orderBy(desc("n_entries"), "cluster_id")
            .first()
        )
        cluster_id = largest.cluster_id if largest else None
    cluster_entries = entries.filter(col("cluster_id") == cluster_id)
    return _sample_entries_with_features(
        NameStages.open(spark, data_dir), cluster_entries, n, seed
    )


def cluster_digest(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = "cluster_id",
    seed: int = SEED,
) -> DataFrame:
    """Sample three clusters and five tracks from each, with playlist names they appear under, for spot checks."""
    return inspection.sample_cluster_tracks(
        load_clustered_entries(spark, data_dir, path, label_column), seed=seed
    )


def sample_cluster_playlist_names(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = "cluster_id",
    seed: int = SEED,
) -> DataFrame:
    """Sample three clusters and five playlist names from each, for spot checks."""
    return inspection.sample_cluster_names(
        load_clustered_entries(spark, data_dir, path, label_column), seed=seed
    )
