"""Helpers for reading file streams and running queries with the ``availableNow`` trigger."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from earshot.sources.store import Store
from earshot.sources.tables import SCHEMAS, read_table

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
REPLAY_FILES_PER_BATCH = 4


def read_input_stream(
    store: Store, data_dir: str, name: str, inbox: str | None, files_per_batch: int
) -> DataFrame:
    """Stream ``inbox`` with the declared schema of table ``name``, or replay that table if ``inbox`` is None."""
    spark = store.spark
    if inbox is None:
        return replay_as_stream(
            store, lambda: read_table(spark, data_dir, name), files_per_batch
        )
    schema = ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(inbox))
    )


def replay_as_stream(
    store: Store, build: Callable[[], DataFrame], files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Replay a table in micro-batches. It is split into files only once, so a restart reads the same files."""
    if not store.has("replay"):
        source_df = build()
        rows_per_file = math.ceil(
            source_df.count() / (REPLAY_BATCHES * REPLAY_FILES_PER_BATCH)
        )
        store.write("replay", source_df, maxRecordsPerFile=rows_per_file)
    replay_df = store.read("replay")
    files_per_trigger = min(
        files_per_batch, math.ceil(len(replay_df.inputFiles()) / REPLAY_BATCHES)
    )
    reader = store.spark.readStream.schema(replay_df.schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(store.path("replay"))


def process_available_batches(writer: DataStreamWriter, store: Store) -> None:
    """Process all available data, resuming from the checkpoint in ``store``."""
    query = (
        writer.option("checkpointLocation", f"{store.root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
