"""Small seeded samples of clusters for manual inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)

from earshot.functions.draws import SEED, draw_order, exponential
from earshot.operators.windows import top_n_per_group
from earshot.runtime import materialize


def sample_entries(labelled: DataFrame, n: int = 5, seed: int = SEED) -> DataFrame:
    """Sample ``n`` entries uniformly from each cluster, adding ``sample_no`` and ``cluster_entries``.

    Each entry gets an exponential arrival time and the earliest are selected. Exact duplicates are counted first and
    only their ``n`` earliest arrivals are generated: with c duplicates remaining, the inter-arrival time has rate c.
    """
    entry_key = to_json(struct("user_id", "trackname", "playlistname"))
    arrival_time = aggregate(
        expr("sequence(1, copy)"),
        lit(0.0),
        lambda acc, step: acc
        + exponential(entry_key, step, seed=seed) / (col("copies") - step + 1),
    )
    candidates = (
        labelled.groupBy("cluster_id", "user_id", "trackname", "playlistname")
        .agg(count("*").alias("copies"))
        .withColumn("copy", expr(f"explode(sequence(1, least(copies, {n})))"))
        .withColumn("arrival", arrival_time)
    )
    cluster_sizes = labelled.groupBy("cluster_id").agg(
        count("*").alias("cluster_entries")
    )
    return (
        top_n_per_group(
            candidates,
            ["cluster_id"],
            ["arrival", "user_id", "trackname", "playlistname"],
            n,
            "sample_no",
        )
        .join(cluster_sizes, "cluster_id")
        .select(
            "cluster_id",
            "sample_no",
            "cluster_entries",
            "user_id",
            "trackname",
            "playlistname",
        )
    )


def _sample_clusters(labelled: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` clusters that have a track and return their distinct ``cluster_id, trackname, playlistname``."""
    clusters = labelled.filter("trackname IS NOT NULL").select("cluster_id").distinct()
    sampled_ids = [
        row.cluster_id
        for row in clusters.orderBy(draw_order("cluster_id", seed=seed)).take(n)
    ]
    entries = labelled.filter(col("cluster_id").isin(sampled_ids))
    return materialize(
        entries.select("cluster_id", "trackname", "playlistname").distinct()
    )


def _count_names_per_cluster(playlist_tracks: DataFrame) -> DataFrame:
    return playlist_tracks.groupBy("cluster_id").agg(
        count_distinct("playlistname").alias("cluster_names")
    )


def sample_cluster_tracks(
    labelled: DataFrame,
    n_clusters: int = 3,
    n_tracks: int = 5,
    n_names: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Sample clusters and tracks within them, listing up to ``n_names`` playlist names for each track."""
    playlist_tracks = _sample_clusters(labelled, n_clusters, seed)
    track_keys = ["cluster_id", "trackname"]
    tracks = (
        playlist_tracks.filter("trackname IS NOT NULL")
        .groupBy(*track_keys)
        .agg(count("playlistname").alias("listed"))
    )
    sampled_tracks = top_n_per_group(
        tracks, ["cluster_id"], [draw_order("trackname", seed=seed)], n_tracks
    ).drop("rank")
    return (
        top_n_per_group(
            playlist_tracks.join(sampled_tracks, track_keys),
            track_keys,
            ["playlistname"],
            n_names,
        )
        .groupBy(*track_keys, "listed")
        .agg(sort_array(collect_list("playlistname")).alias("names"))
        .join(_count_names_per_cluster(playlist_tracks), "cluster_id")
        .selectExpr(
            *track_keys, "cluster_names", "names", "listed - size(names) AS n_more"
        )
    )


def sample_cluster_names(
    labelled: DataFrame, n_clusters: int = 3, n_names: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample clusters and playlist names within them, with the distinct track count for each name."""
    playlist_tracks = _sample_clusters(labelled, n_clusters, seed)
    track_counts = playlist_tracks.groupBy("cluster_id", "playlistname").agg(
        count("trackname").alias("n_tracks")
    )
    return (
        top_n_per_group(
            track_counts,
            ["cluster_id"],
            [draw_order("playlistname", seed=seed)],
            n_names,
            "draw_no",
        )
        .join(_count_names_per_cluster(playlist_tracks), "cluster_id")
        .select("cluster_id", "draw_no", "cluster_names", "playlistname", "n_tracks")
    )
