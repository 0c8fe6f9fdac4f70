"""Propagate cluster labels to entries and back to contexts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnan, when

from earshot.operators.joins import fits_broadcast, salted_join
from earshot.operators.windows import number_rows
from earshot.runtime import checkpoint
from earshot.sources.tables import require_columns

NOISE_LABEL = -1


def join_labels(
    entries: DataFrame, labels: DataFrame, key: str = "playlistname", how: str = "left"
) -> DataFrame:
    """Deduplicate ``labels`` and join its columns to the entries on ``key``."""
    label_columns = [column for column in labels.columns if column != key]
    distinct_labels = checkpoint(labels.distinct())
    if fits_broadcast(distinct_labels):
        return entries.join(broadcast(distinct_labels), key, how).select(
            *entries.columns, *label_columns
        )
    return salted_join(entries, distinct_labels, [key], how, is_unique=True).select(
        *entries.columns, *label_columns
    )


def labelled_entries(
    entries: DataFrame, labels: DataFrame, key: str = "playlistname"
) -> DataFrame:
    """Add ``cluster_id`` from ``labels`` to the entries, dropping those without one."""
    return join_labels(
        entries,
        labels.filter("cluster_id IS NOT NULL").select(key, "cluster_id"),
        key,
        "inner",
    )


def cast_label_column(
    df: DataFrame, label_column: str, output_column: str = "cluster_id"
) -> DataFrame:
    """Cast ``label_column`` to bigint and store it in ``output_column``.

    Also handles labels such as '32.0' that were round-tripped through CSV or a floating-point column.
    """
    require_columns(df, [label_column], "the labelled table")
    label = col(f"`{label_column}`")
    dtype = dict(df.dtypes)[label_column]
    if dtype in ("float", "double"):
        label = when(~isnan(label), label)
    elif dtype == "string":
        label = label.cast("decimal(38, 0)")
    return df.withColumn(output_column, label.cast("bigint"))


def label_contexts_by_vote(processed: DataFrame, votes: Column) -> DataFrame:
    """Return ``expanded_features, label, id`` for each distinct text in the contextual rows of ``processed``.

    Each text gets the ``label`` with the most ``votes``, with ties broken by the smaller label. The noise label is
    ignored, and a text with no other label gets null.
    """
    require_columns(
        processed, ["is_contextual", "expanded_features"], "the processed table"
    )
    return (
        processed.filter("boolean(is_contextual) AND expanded_features IS NOT NULL")
        .groupBy("expanded_features", "label")
        .agg(F.sum(votes).alias("votes"))
        .groupBy("expanded_features")
        .agg(
            expr(
                f"min_by(label, struct(-votes, label)) FILTER (WHERE label != {NOISE_LABEL}) AS label"
            )
        )
        .transform(number_rows, ["expanded_features"], "id")
    )
