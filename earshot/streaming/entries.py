"""Tables updated incrementally from a stream of playlist entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, size

from earshot.operators import names
from earshot.operators.labels import labelled_entries
from earshot.operators.recommend.baskets import BASKET_KEYS, distinct_interactions
from earshot.runtime import materialize, scratch_scope
from earshot.sources.lexicon import Lexicon
from earshot.sources.store import Store
from earshot.sources.tables import read_table
from earshot.streaming.feeds import (
    FILES_PER_BATCH,
    read_input_stream,
    process_available_batches,
)
from earshot.streaming.upserts import UpsertTable

NAME_FLAGS_SCHEMA = "playlistname string, homogenized_playlist string, is_contextual boolean, n_entries bigint"
BASKETS_SCHEMA = "cluster_id bigint, user_id string, tracks array<string>"


def stream_name_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the entry count and contextual flag of each playlist name.

    Each batch reclassifies its own playlist names and any stored names that match a new artist, since a
    late-arriving artist makes a matching name non-contextual.
    """
    store = Store(spark, output_dir).folder("stream_names")
    lexicon = Lexicon(spark, data_dir)
    known_names = UpsertTable(store, "known", ["name"], "name string")
    flags = UpsertTable(store, "names", ["playlistname"], NAME_FLAGS_SCHEMA)

    def reclassify_names(
        entries: DataFrame, new_known_names: DataFrame, batch_id: int
    ) -> DataFrame:
        batch_counts = names.count_names(entries)
        playlist_matches = flags.read(batch_id, batch_counts.select("playlistname"))
        known_name_matches = flags.read(
            batch_id, new_known_names.toDF("homogenized_playlist")
        )
        existing = (
            playlist_matches.union(known_name_matches)
            .select("playlistname", "n_entries")
            .distinct()
        )
        counts = (
            batch_counts.unionByName(existing)
            .groupBy("playlistname")
            .agg(F.sum("n_entries").alias("n_entries"))
        )
        normalized = materialize(names.homogenize(counts, lexicon.lemmas))
        flagged = names.flag_contextual(
            normalized,
            known_names.read(batch_id + 1),
            lexicon.entities,
            lexicon.word_pos,
        )
        return flagged.drop("normalized", "reason")

    @scratch_scope()
    def process_batch(entries: DataFrame, batch_id: int) -> None:
        batch_names = names.known_names(entries).select("name")
        new_known_names = materialize(
            batch_names.join(
                known_names.read(batch_id, batch_names), "name", "left_anti"
            )
        )
        known_names.upsert(batch_id, lambda: new_known_names)
        flags.upsert(
            batch_id, lambda: reclassify_names(entries, new_known_names, batch_id)
        )

    stream = read_input_stream(
        store, data_dir, "playlist_entries", inbox, files_per_batch
    )
    process_available_batches(
        stream.select("artistname", "playlistname").writeStream.foreachBatch(
            process_batch
        ),
        store,
    )
    return flags.read()


def stream_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each user's track set per cluster, upserting only new or changed baskets."""
    store = Store(spark, output_dir).folder("stream_baskets")
    labels = read_table(spark, data_dir, "name_labels")
    baskets = UpsertTable(store, "baskets", BASKET_KEYS, BASKETS_SCHEMA)

    def merge_baskets(entries: DataFrame, batch_id: int) -> DataFrame:
        interactions = distinct_interactions(labelled_entries(entries, labels))
        incoming = materialize(
            interactions.groupBy(*BASKET_KEYS).agg(
                collect_list("trackname").alias("arrived")
            )
        )
        return (
            incoming.join(
                baskets.read(batch_id, incoming.select(*BASKET_KEYS)),
                list(BASKET_KEYS),
                "left",
            )
            .selectExpr(
                *BASKET_KEYS,
                "tracks",
                "sort_array(array_union(arrived, coalesce(tracks, array()))) AS merged"
            )
            .filter("tracks IS NULL OR size(merged) > size(tracks)")
            .selectExpr(*BASKET_KEYS, "merged AS tracks")
        )

    @scratch_scope()
    def process_batch(entries: DataFrame, batch_id: int) -> None:
        baskets.upsert(batch_id, lambda: merge_baskets(entries, batch_id))

    stream = read_input_stream(
        store, data_dir, "playlist_entries", inbox, files_per_batch
    )
    process_available_batches(
        stream.drop("artistname").writeStream.foreachBatch(process_batch), store
    )
    return baskets.read().withColumn("n_tracks", size("tracks"))
