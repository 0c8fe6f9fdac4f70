"""Jobs that evaluate the cluster labels of ``context_texts`` and assign missing ones, using TF-IDF vectors.

``path`` and ``label_column`` override the input table and label column. The table holds either texts with a
``context_id``, or processed entries, in which case each distinct context takes the most frequent label of its rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from earshot.operators.clustering import quality
from earshot.operators.clustering.centres import extend_labels
from earshot.operators.joins import combine_summaries
from earshot.operators.labels import (
    NOISE_LABEL,
    cast_label_column,
    label_contexts_by_vote,
)
from earshot.operators.linalg.svd import truncated_svd
from earshot.operators.linalg.vectors import Vectors
from earshot.operators.tfidf import TermMatrix, deduplicate_texts
from earshot.runtime import materialize
from earshot.sources.tables import load_table, require_columns, table_path

log = logging.getLogger(__name__)

LABEL_COLUMN = "label_id"
OUTPUT_COLUMN_NAMES = {"id": "context_id", "label": "label_id"}


def _load_contexts(
    spark: SparkSession, data_dir: str, path: str | None, label_column: str
) -> DataFrame:
    """Load contexts with the columns ``context_id, expanded_features, label_id``."""
    path = path or table_path(data_dir, "context_texts")
    df = cast_label_column(load_table(spark, path), label_column, "label")
    if "context_id" not in df.columns:
        df = label_contexts_by_vote(df, lit(1)).withColumnRenamed("id", "context_id")
    require_columns(df, ["expanded_features"], path)
    return df.selectExpr(
        "bigint(context_id) AS context_id", "expanded_features", "label AS label_id"
    )


def _vectorize_all_contexts(
    spark: SparkSession, data_dir: str, path: str | None, label_column: str
) -> Vectors:
    """Fit TF-IDF on all texts and return their vectors, each with a nullable label."""
    return TermMatrix.fit(
        deduplicate_texts(_load_contexts(spark, data_dir, path, label_column))
    ).vectors


def _vectorize_labelled_contexts(
    spark: SparkSession, data_dir: str, path: str | None, label_column: str
) -> Vectors:
    """Fit TF-IDF on the labelled texts only and return their vectors."""
    texts = _load_contexts(spark, data_dir, path, label_column)
    matrix = TermMatrix.fit(deduplicate_texts(texts.filter("label_id IS NOT NULL")))
    if not matrix.n_contexts:
        log.warning(
            "No text in %s has a label in '%s', so there is nothing to show.",
            path or data_dir,
            label_column,
        )
    return matrix.vectors


def _with_mean(metrics: DataFrame, metric_column: str, mean_column: str) -> DataFrame:
    metrics = materialize(metrics.drop("run").withColumnsRenamed(OUTPUT_COLUMN_NAMES))
    return metrics.withColumn(mean_column, metrics.select(avg(metric_column)).scalar())


def silhouette_by_context(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute the cosine silhouette score of each labelled context."""
    vectors = _vectorize_labelled_contexts(spark, data_dir, path, label_column)
    scores = quality.cosine_silhouettes(quality.labelled(vectors), vectors.width)
    return _with_mean(scores, "silhouette", "mean_silhouette")


def context_map_2d(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Project the labelled contexts into two dimensions using truncated SVD."""
    vectors = _vectorize_labelled_contexts(spark, data_dir, path, label_column)
    points = (
        truncated_svd(vectors, 2, tolerance=1e-5)
        .project(vectors)
        .table.withColumnsRenamed(OUTPUT_COLUMN_NAMES)
    )
    return points.selectExpr(
        "context_id", "label_id", "values[0] AS x", "coalesce(get(values, 1), 0D) AS y"
    )


def silhouette_cosine(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute the exact mean cosine silhouette score over all labelled contexts."""
    vectors = _vectorize_all_contexts(spark, data_dir, path, label_column)
    labelled = quality.labelled(vectors)
    mean_silhouette = quality.cosine_silhouettes(labelled, vectors.width).selectExpr(
        "avg(silhouette) AS silhouette"
    )
    return combine_summaries(quality.label_counts(labelled), mean_silhouette)


def silhouette_euclidean(
    spark: SparkSession,
    data_dir: str,
    error: float = quality.SILHOUETTE_ERROR,
    path: str | None = None,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Estimate the mean silhouette score using non-squared Euclidean distance; an ``error`` of 0 makes it exact."""
    vectors = _vectorize_all_contexts(spark, data_dir, path, label_column)
    labelled = quality.labelled(vectors)
    estimate = quality.euclidean_silhouette(labelled, vectors.width, error)
    return combine_summaries(quality.label_counts(labelled), estimate.drop("run"))


def davies_bouldin(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute the Davies-Bouldin index (within-cluster scatter relative to centroid distance); lower is better."""
    vectors = _vectorize_all_contexts(spark, data_dir, path, label_column)
    return _with_mean(
        quality.davies_bouldin(quality.labelled(vectors), vectors.width),
        "worst_ratio",
        "db_index",
    )


def cluster_compactness(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute the mean cosine similarity of each cluster's contexts to its centroid, excluding noise (label -1)."""
    vectors = _vectorize_all_contexts(spark, data_dir, path, label_column)
    metrics = quality.compactness(
        quality.labelled(vectors).filter(col("label") != NOISE_LABEL), vectors.width
    )
    return _with_mean(metrics, "compactness", "mean_compactness")


def label_unlabelled_contexts(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Assign each unlabelled context the label of its nearest centroid, without reclustering."""
    vectors = _vectorize_all_contexts(spark, data_dir, path, label_column)
    return extend_labels(vectors).toDF("context_id", "label_id", "sq_distance")
