"""Basket similarity, computed by joining on shared tracks."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from earshot.limits import GROUP_ROWS
from earshot.operators.joins import TILE_COLUMNS, lookup, add_tile_columns
from earshot.operators.recommend.baskets import Baskets
from earshot.runtime import materialize, task_count

JACCARD = "shared / (size + neighbor_size - shared)"
# Each cluster's users are hashed into buckets of roughly this many shared-track matches.
MATCHES_PER_BUCKET = 500_000


@dataclass(frozen=True)
class Workload:
    """Upper bounds on basket join cardinality, used to size shuffles and choose the execution plan."""

    matches: float
    offers: float
    most_offers: float

    @classmethod
    def of(cls, train: DataFrame) -> "Workload":
        stats = estimate_basket_loads(train).selectExpr(
            "sum(matches)", "sum(offers)", "max(offers)"
        )
        return cls(*(stat or 0 for stat in stats.first()))


def estimate_basket_loads(train: DataFrame) -> DataFrame:
    """Return upper bounds on join ``matches`` and candidate recommendations (``offers``) for each ``basket``."""
    return train.groupBy("basket", "size").agg(
        expr("sum(double(holders)) AS matches"),
        expr("sum(double(holder_tracks - size)) + size AS offers"),
    )


def overlaps(seekers: DataFrame, others: DataFrame, matches: float) -> DataFrame:
    """Count the items each query basket in ``seekers`` shares with each basket in ``others``, including self-pairs.

    Both inputs have ``basket, size, item, holders``. The result has ``neighbor, neighbor_size, shared`` after the
    query basket's columns. Only baskets with a common item are paired, and popular items are split into tiles to
    prevent join skew.
    """
    n_splits_sql = f"ceil(holders / {math.isqrt(GROUP_ROWS.of(seekers))})"
    left, right = add_tile_columns(
        seekers, others, "basket", n_splits_sql, n_splits_sql
    )
    right = right.selectExpr(
        "item", *TILE_COLUMNS, "basket AS neighbor", "size AS neighbor_size"
    )
    n_partitions = task_count(seekers, matches, least=20_000, most=20_000_000)
    join_keys = ["item", *TILE_COLUMNS]
    return (
        left.repartition(n_partitions, *join_keys)
        .join(
            right.repartition(n_partitions, *join_keys).hint("shuffle_hash"), join_keys
        )
        .groupBy(*seekers.drop("item", "holders").columns, "neighbor", "neighbor_size")
        .agg(count("*").alias("shared"))
    )


def total(table: DataFrame, column: str) -> float:
    return table.selectExpr(f"sum(double({column}))").first()[0] or 0


def find_neighbors_by_tracks(tracks: DataFrame, seekers: DataFrame) -> DataFrame:
    """Return ``overlaps`` on the given training ``tracks`` between ``seekers`` and their neighbours, with ``depth``."""
    shared_items = tracks.filter("holders > 1")
    query_items = shared_items.select("basket", "size", "item", "holders").join(
        seekers.select("basket", "depth"), "basket"
    )
    return overlaps(
        query_items, shared_items.filter("NOT is_guest"), total(shared_items, "holders")
    ).filter("basket != neighbor")


def jaccard_neighbors(baskets: Baskets) -> DataFrame:
    """Return the Jaccard similarity of every ordered pair of distinct users in a cluster who share a training track.

    Pairs far outnumber users and tracks, so the plan avoids shuffling them. User IDs are joined first, and users are
    hashed into buckets (``lot``). Each track's user list is replicated to every bucket containing one of those users,
    where pairs are generated and counted locally. Only skewed users, whose matches exceed the per-task limit, get
    negative bucket IDs and are partitioned by track instead.
    """
    row_limit = GROUP_ROWS.of(baskets.rows)
    shared_items = baskets.train.filter("holders > 1").select(
        "cluster_id", "basket", "size", "item", "holders"
    )
    match_counts = shared_items.groupBy("basket").agg(F.sum("holders").alias("matches"))
    users = materialize(
        baskets.owners.select("basket", "user_id").join(match_counts, "basket")
    )
    bucket_counts = materialize(
        shared_items.groupBy("cluster_id").agg(
            expr(f"ceil(sum(holders) / {MATCHES_PER_BUCKET}) AS lots")
        )
    )
    total_matches, max_matches = (
        stat or 0 for stat in users.agg(F.sum("matches"), F.max("matches")).first()
    )
    n_partitions = task_count(
        shared_items, total_matches, least=20_000, most=2 * MATCHES_PER_BUCKET
    )

    n_splits_sql = f"ceil(holders / {math.isqrt(row_limit)})"
    user_list_sql = "collect_list(struct(user_id, size))"
    salt_sql = f"pmod(xxhash64(basket), {n_splits_sql})"
    posting_lists = (
        lookup(
            lookup(shared_items, users, ["basket"]),
            bucket_counts,
            ["cluster_id"],
            key_source=shared_items,
        )
        .withColumn(
            "lot",
            expr(
                f"IF(matches <= {row_limit}, pmod(xxhash64(basket), lots), -1 - {salt_sql})"
            ),
        )
        .withColumn("part", expr(f"explode(sequence(0L, {n_splits_sql} - 1))"))
        .selectExpr(
            "cluster_id",
            "item",
            "part",
            "lot",
            "user_id",
            "size",
            f"part = {salt_sql} AS is_listed",
        )
        .repartition(n_partitions, "item", "part")
        .groupBy("item", "part", "cluster_id", "lot")
        .agg(
            expr(f"{user_list_sql} AS seekers"),
            expr(f"{user_list_sql} FILTER (WHERE is_listed) AS others"),
        )
        .withColumn(
            "others",
            expr("flatten(collect_list(others) OVER (PARTITION BY item, part))"),
        )
    )

    def score_pairs(postings: DataFrame, *keys: str) -> DataFrame:
        return (
            postings.selectExpr(*keys, "others", "inline(seekers)")
            .selectExpr(
                *keys,
                "user_id",
                "size",
                "inline(others) AS (neighbor_id, neighbor_size)",
            )
            .filter("user_id != neighbor_id")
            .groupBy(
                *keys, "user_id", "neighbor_id", expr("size + neighbor_size AS sizes")
            )
            .agg(count("*").alias("n_shared"))
            .selectExpr(
                "cluster_id",
                "user_id",
                "neighbor_id",
                "n_shared",
                "sizes - n_shared AS n_union",
            )
            .withColumn("jaccard", expr("n_shared / n_union"))
        )

    regular_pairs = score_pairs(
        posting_lists.filter("lot >= 0").repartition(n_partitions, "cluster_id", "lot"),
        "cluster_id",
        "lot",
    )
    if max_matches <= row_limit:
        return regular_pairs
    return regular_pairs.union(
        score_pairs(
            posting_lists.filter("lot < 0").repartition(
                n_partitions, "item", "part", "lot"
            ),
            "cluster_id",
        )
    )
