"""Input table loaders shared across jobs."""

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.joins import lookup
from earshot.operators.labels import labelled_entries, cast_label_column, join_labels
from earshot.operators.tfidf import TermMatrix, deduplicate_texts
from earshot.sources.features import load_or_fit_term_matrix
from earshot.sources.rules import load_rules
from earshot.sources.store import Store
from earshot.sources.tables import load_table, read_table, require_columns, table_path


def load_entries_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all entries with the ``cluster_id`` of their playlist name, or null if it is unlabelled."""
    return join_labels(
        read_table(spark, data_dir, "playlist_entries"),
        read_table(spark, data_dir, "name_labels"),
    )


def load_clustered_entries(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = "cluster_id",
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Load the entries with a non-null ``cluster_id``, optionally filtered to ``clusters``.

    Cluster IDs come from ``name_labels``, or from ``label_column`` of an already labelled table at ``path``.
    """
    labels = (
        read_table(spark, data_dir, "name_labels")
        if path is None
        else load_table(spark, path)
    )
    labels = cast_label_column(labels, label_column).filter("cluster_id IS NOT NULL")
    if clusters is not None:
        labels = lookup(labels, clusters, ["cluster_id"], "left_semi")
    return (
        labelled_entries(read_table(spark, data_dir, "playlist_entries"), labels)
        if path is None
        else labels
    )


def stored_rules(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``columns`` from the ``stored_rules`` table, validating that they exist."""
    rules = load_rules(spark, table_path(data_dir, "stored_rules"))
    require_columns(rules, columns, "stored_rules")
    return rules.select(*columns)


def labelling_name(path: str | None, label_column: str) -> str:
    """Return the output folder name for a labelling, with a hash of any ``path`` to avoid collisions between tables."""
    return (
        label_column
        if path is None
        else f"{label_column}_{md5(str(path).rstrip('/').encode()).hexdigest()[:12]}"
    )


def load_context_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``context_texts``, drop its labels and deduplicate the texts."""
    return deduplicate_texts(
        read_table(spark, data_dir, "context_texts").drop("label_id")
    )


def get_or_fit_term_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> TermMatrix:
    """Return the TF-IDF matrix of ``context_texts``. Jobs that share an ``output_dir`` fit it once and cache it there."""
    if output_dir is None:
        return TermMatrix.fit(load_context_texts(spark, data_dir))
    return load_or_fit_term_matrix(
        Store(spark, output_dir), lambda: load_context_texts(spark, data_dir)
    )
