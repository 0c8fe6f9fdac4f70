"""Streaming ingestion and outcome counts for export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from earshot.operators.ingest import heal_lines, kept_entries
from earshot.runtime import materialize, scratch_scope
from earshot.sources.store import Store
from earshot.streaming.feeds import (
    FILES_PER_BATCH,
    read_input_stream,
    process_available_batches,
)
from earshot.streaming.upserts import UpsertTable


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Repair and ingest export lines as they arrive.

    Spark's file sink appends each line exactly once to ``healed``, which is partitioned by outcome;
    rejected lines go to ``outcome=rejected``.
    """
    store = Store(spark, output_dir).folder("stream_ingest")
    repaired = heal_lines(
        read_input_stream(
            store, data_dir, "export_lines", inbox, files_per_batch
        ).select("line_id", "line")
    )
    path = f"{store.root}/healed"
    process_available_batches(
        repaired.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path),
        store,
    )
    return kept_entries(spark.read.schema(repaired.schema).parquet(path))


def stream_ingest_daily_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily export line counts by outcome: clean, healed, padded, rejected or skipped.

    No watermark is set: late data is always counted, and state grows by at most five rows per day.
    """
    store = Store(spark, output_dir).folder("stream_outcomes")
    table = UpsertTable(
        store,
        "counts",
        ["export_day", "outcome"],
        "export_day date, outcome string, n_lines bigint",
    )
    counts = (
        heal_lines(
            read_input_stream(store, data_dir, "export_lines", inbox, files_per_batch)
        )
        .groupBy(col("exported_at").cast("date").alias("export_day"), "outcome")
        .agg(count("*").alias("n_lines"))
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state as the batch is consumed, so even a retried batch must be read.
        batch_df = materialize(batch_df)
        table.upsert(batch_id, lambda: batch_df.coalesce(1))

    process_available_batches(
        counts.writeStream.outputMode("update").foreachBatch(process_batch), store
    )
    return table.read()
