"""Models updated incrementally from a stream of context texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, sha2, unhex

from earshot.operators.clustering import birch
from earshot.operators.clustering.kmeans import N_CLUSTERS
from earshot.operators.tfidf import select_vocabulary, term_counts
from earshot.plans.inputs import get_or_fit_term_matrix
from earshot.runtime import checkpoint, materialize, scratch_scope
from earshot.sources.store import Store
from earshot.streaming.feeds import (
    FILES_PER_BATCH,
    read_input_stream,
    process_available_batches,
    replay_as_stream,
)
from earshot.streaming.upserts import UpsertTable

MODEL_SCHEMA = "shard long, id long, size long, energy double, members array<long>, indices array<int>, values array<double>"


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the counts of all terms and flag those in the vocabulary.

    Texts are deduplicated by a hash kept in Spark's state store. The document count is stored with
    the term counts, under the empty-string term, so both are updated atomically.
    """
    store = Store(spark, output_dir).folder("stream_vocabulary")
    table = UpsertTable(
        store, "term_counts", ["term"], "term string, df bigint, n_occurrences bigint"
    )

    def merge_counts(texts: DataFrame, batch_id: int) -> DataFrame:
        counts = term_counts(texts).union(texts.selectExpr("''", "count(*)", "0L"))
        combined = counts.unionByName(table.read(batch_id, counts.select("term")))
        return combined.groupBy("term").agg(
            F.sum("df").alias("df"), F.sum("n_occurrences").alias("n_occurrences")
        )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits deduplication state as the batch is consumed, so even a retried batch must be read.
        texts = materialize(batch_df.select("expanded_features"))
        table.upsert(batch_id, lambda: merge_counts(texts, batch_id))

    deduplicated_texts = (
        read_input_stream(store, data_dir, "context_texts", inbox, files_per_batch)
        .filter("expanded_features IS NOT NULL")
        .select(
            "expanded_features", unhex(sha2("expanded_features", 256)).alias("digest")
        )
        .dropDuplicates(["digest"])
    )
    process_available_batches(
        deduplicated_texts.writeStream.foreachBatch(process_batch), store
    )

    stored_counts = materialize(table.read())
    n_texts = (
        stored_counts.filter("term = ''").selectExpr("coalesce(max(df), 0)").first()[0]
    )
    counts = stored_counts.filter("term != ''")
    # The vocabulary size is capped, so it is safe to broadcast.
    vocabulary = select_vocabulary(counts, n_texts).selectExpr(
        "term", "true AS in_vocabulary"
    )
    return counts.join(broadcast(vocabulary), "term", "left").fillna(
        {"in_vocabulary": False}
    )


def stream_birch_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = N_CLUSTERS,
    threshold: float = birch.THRESHOLD,
    branching: int = birch.BRANCHING,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Fit BIRCH incrementally, then label all contexts with the final model.

    Vectors and shard assignments are precomputed on the full table. Each batch loads the affected
    shards from the stored model, inserts its contexts and upserts the subclusters that changed.
    The shards are merged at the end, as in a batch run.
    """
    store = Store(spark, output_dir).folder(
        f"stream_birch_threshold{threshold}_branching{branching}"
    )
    vectors = get_or_fit_term_matrix(spark, data_dir, output_dir).vectors
    model = UpsertTable(store, "model", ["id"], MODEL_SCHEMA, filed_by=["shard"])

    def update_subclusters(batch_df: DataFrame, batch_id: int) -> DataFrame:
        affected_shards = model.read(batch_id, batch_df.select("shard").distinct())
        return birch.absorb(
            batch_df,
            vectors.count,
            vectors.width,
            threshold,
            branching,
            affected_shards,
        )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        model.upsert(batch_id, lambda: update_subclusters(batch_df, batch_id))

    stream = replay_as_stream(
        store, lambda: checkpoint(birch.as_summaries(vectors)), files_per_batch
    )
    process_available_batches(stream.writeStream.foreachBatch(process_batch), store)
    subclusters = birch.Subclusters.of(model.read(), vectors.width, threshold)
    return subclusters.label(vectors, k).withColumnRenamed("id", "context_id")
