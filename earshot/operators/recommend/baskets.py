"""Build baskets: the distinct tracks of one user in one cluster."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
)

from earshot.functions.draws import SEED, draw_order
from earshot.limits import GROUP_ROWS
from earshot.operators.joins import lookup, union_by_name
from earshot.operators.windows import (
    group_size_bound,
    rank_within_group,
    top_n_per_group,
    with_group_aggregates,
)
from earshot.runtime import (
    checkpoint,
    freeing_shuffles,
    materialize,
    release,
    scratch_scope,
)
from earshot.sources.tables import require_columns

BASKET_KEYS = ("cluster_id", "user_id")
TRACK_KEYS = ("cluster_id", "trackname")
HAS_USER_ID = "user_id IS NOT NULL"
MIN_TRACKS = 3
MIN_USERS = 50
SAMPLED_USERS = 200
# Basket data is mostly track names, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"


def distinct_interactions(labelled: DataFrame) -> DataFrame:
    """The distinct, complete ``cluster_id, user_id, trackname`` of labelled entries."""
    return _select_interactions(labelled).distinct()


def _select_interactions(labelled: DataFrame) -> DataFrame:
    require_columns(labelled, [*BASKET_KEYS, "trackname"], "the labelled table")
    return labelled.select(*BASKET_KEYS, "trackname").dropna()


def _filter_by_basket_size(
    interactions: DataFrame, at_most: int, **aggregates
) -> DataFrame:
    return with_group_aggregates(
        interactions, BASKET_KEYS, at_most, n_tracks=count("*"), **aggregates
    ).filter(f"n_tracks >= {MIN_TRACKS}")


def _add_random_position(
    interactions: DataFrame, seed: int, at_most: int, **aggregates
) -> DataFrame:
    """Add ``n_tracks`` and a seeded random ``position`` within the basket, and drop baskets too small to split."""
    randomized = _filter_by_basket_size(interactions, at_most, **aggregates).withColumn(
        "draw", draw_order("user_id", "trackname", seed=seed)
    )
    return rank_within_group(
        randomized, BASKET_KEYS, ["draw", "trackname"], "position", at_most
    ).drop("draw")


def holdout_split(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """``cluster_id, user_id, trackname, is_train``: two thirds of each basket train, the rest test."""
    interactions = materialize(distinct_interactions(labelled))
    randomized = _add_random_position(
        interactions, seed, group_size_bound(interactions, BASKET_KEYS)
    )
    return randomized.selectExpr(
        *BASKET_KEYS, "trackname", "position <= 2 * n_tracks DIV 3 AS is_train"
    )


def sample_users(
    labelled: DataFrame,
    n: int = SAMPLED_USERS,
    min_users: int = MIN_USERS,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``n`` users per cluster large enough to evaluate, as ``cluster_id, user_id, draw_no, n_users``."""
    sizes = materialize(_basket_sizes(distinct_interactions(labelled)))
    large_clusters = _filter_large_clusters(sizes, min_users).select(
        "cluster_id", "n_users"
    )
    return _sample_per_cluster(sizes.select(*BASKET_KEYS), n, seed).join(
        large_clusters, "cluster_id"
    )


def _basket_sizes(interactions: DataFrame) -> DataFrame:
    return (
        interactions.groupBy(*BASKET_KEYS)
        .agg(count("*").alias("n_tracks"))
        .filter(f"n_tracks >= {MIN_TRACKS}")
    )


def _filter_large_clusters(basket_sizes: DataFrame, min_users: int) -> DataFrame:
    clusters = basket_sizes.groupBy("cluster_id").agg(
        count("*").alias("n_users"),
        F.sum("n_tracks").alias("n_rows"),
        F.max("n_tracks").alias("most_tracks"),
    )
    return clusters.filter(f"n_users >= {min_users}")


def _sample_per_cluster(owners: DataFrame, n: int, seed: int) -> DataFrame:
    return top_n_per_group(
        owners,
        ["cluster_id"],
        [draw_order("user_id", seed=seed), "user_id"],
        n,
        "draw_no",
    )


def _build_baskets(
    labelled: DataFrame, hold_out: bool, seed: int, min_users: int = 1
) -> DataFrame:
    """Return deduplicated interactions with their ``basket`` ID, its ``n_tracks`` and ``size``, and ``is_train``.

    Deduplication, counting and random ordering share one shuffle unless a user exceeds the per-task row limit.
    Clusters with fewer than ``min_users`` baskets even before deduplication are dropped ahead of that shuffle.
    """
    interactions = _select_interactions(labelled)
    if min_users > 1:
        candidate_clusters = checkpoint(
            _filter_large_clusters(_basket_sizes(interactions), min_users)
        )
        n_clusters, at_most = candidate_clusters.selectExpr(
            "count(*)", "coalesce(max(most_tracks), 0)"
        ).first()
        interactions = lookup(
            interactions,
            candidate_clusters.select("cluster_id"),
            ["cluster_id"],
            "left_semi",
            n_clusters,
        )
    else:
        at_most = group_size_bound(interactions, BASKET_KEYS)
    fits_in_task = at_most <= GROUP_ROWS.of(interactions)

    def deduplicate_with_row_ids() -> DataFrame:
        if not fits_in_task:
            return materialize(
                interactions.distinct().withColumn(
                    "row_id", monotonically_increasing_id()
                )
            )
        ordered = (
            interactions.repartition(*BASKET_KEYS)
            .distinct()
            .sortWithinPartitions(*BASKET_KEYS, "trackname")
        )
        return ordered.withColumn("row_id", monotonically_increasing_id())

    if hold_out:
        randomized = (
            _deduplicate_and_randomize(interactions, seed)
            if fits_in_task
            else _add_random_position(
                deduplicate_with_row_ids(), seed, at_most, basket=F.min("row_id")
            )
        )
        randomized = randomized.withColumn("size", expr("2 * n_tracks DIV 3"))
        split = randomized.withColumn("is_train", expr("position <= size")).drop(
            "position"
        )
    else:
        split = _filter_by_basket_size(
            deduplicate_with_row_ids(), at_most, basket=F.min("row_id")
        ).selectExpr("*", "n_tracks AS size", "true AS is_train")
    return materialize(_keep_user_id_on_first_row(split), COMPRESSION)


def _deduplicate_and_randomize(interactions: DataFrame, seed: int) -> DataFrame:
    """Deduplicate interactions, order them as ``_add_random_position`` does, and add ``row_id`` and ``basket``.

    Duplicates are adjacent in the seeded order, so comparing each row with the previous one finds them all.
    """
    # Sorting is fastest when the leading sort key has high cardinality.
    sort_prefix = expr(
        "shiftleft(xxhash64(cluster_id), 32) | shiftrightunsigned(xxhash64(user_id), 32)"
    )
    ordered_window = Window.partitionBy("lead", *BASKET_KEYS).orderBy(
        "draw", "trackname"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        interactions.repartition(*BASKET_KEYS)
        .withColumns(
            {"lead": sort_prefix, "draw": draw_order("user_id", "trackname", seed=seed)}
        )
        .withColumn("before", lag("trackname").over(ordered_window))
        .filter("before IS DISTINCT FROM trackname")
        .withColumn("row_id", monotonically_increasing_id())
        .withColumns(
            {
                "n_tracks": count("*").over(unbounded_window),
                "basket": F.min("row_id").over(unbounded_window),
            }
        )
        .filter(f"n_tracks >= {MIN_TRACKS}")
        .selectExpr(
            *interactions.columns,
            "row_id",
            "n_tracks",
            "basket",
            "row_id - basket + 1 AS position",
        )
    )


def _keep_user_id_on_first_row(basket_rows: DataFrame) -> DataFrame:
    return basket_rows.withColumn(
        "user_id", expr("IF(row_id = basket, user_id, NULL)")
    ).drop("row_id")


def _with_items(split: DataFrame, max_users: int) -> DataFrame:
    """Add item IDs and per-track aggregates, reusing the sorted partitions unless a track exceeds the per-task limit."""
    limit = GROUP_ROWS.of(split)
    max_track_rows = group_size_bound(
        split.filter(f"n_users > {limit}"), TRACK_KEYS, max_users
    )
    partitioned = split.repartitionByRange(
        *TRACK_KEYS, *(["basket"] if max_track_rows > limit else [])
    )
    indexed = partitioned.sortWithinPartitions(*TRACK_KEYS, "basket").withColumn(
        "row_id", monotonically_increasing_id()
    )
    aggregates = {
        "item": F.min("row_id"),
        "holders": count_if("is_train"),
        "holder_tracks": F.sum(expr("IF(is_train, size, 0)")),
    }
    rows = with_group_aggregates(indexed, TRACK_KEYS, max_track_rows, **aggregates)
    return materialize(
        rows.withColumn("n_test", expr("int(n_tracks - size)")), COMPRESSION
    )


@dataclass(frozen=True)
class Baskets:
    """Baskets of the clusters that have enough users, materialized once with numeric surrogate keys.

    ``basket`` identifies a cluster and user, and ``item`` a cluster and track. Item IDs sort in track name order,
    so recommendations can be joined, aggregated and ranked by ID, with names looked up only at the end.
    ``size`` is a basket's number of training tracks, ``holders`` the number of baskets that train on an item and
    ``holder_tracks`` the sum of their sizes. ``largest_cluster`` is a row count, so it bounds any list's length.
    A guest basket (``is_guest``) can receive collaborative recommendations but is never used as a neighbour.
    ``user_id`` is stored on only one row per basket; use ``with_owner`` to join it to the others.
    """

    rows: DataFrame
    largest_cluster: int
    largest_basket: int

    @classmethod
    def of(
        cls,
        labelled: DataFrame,
        hold_out: bool = True,
        min_users: int = MIN_USERS,
        seed: int = SEED,
    ) -> "Baskets":
        """Build baskets from labelled entries. Without ``hold_out`` every track is a training track."""
        with freeing_shuffles(labelled.sparkSession), scratch_scope() as keep:
            interactions = _build_baskets(labelled, hold_out, seed, min_users)
            clusters = checkpoint(
                _filter_large_clusters(interactions.filter(HAS_USER_ID), min_users)
            )
            bounds = clusters.selectExpr(
                "count(*)", "max(n_users)", "max(n_rows)", "max(most_tracks)"
            ).first()
            n_clusters, max_users, largest_cluster, max_tracks = (
                bound or 0 for bound in bounds
            )

            eligible = lookup(
                interactions,
                clusters.select("cluster_id", "n_users"),
                ["cluster_id"],
                dimension_rows=n_clusters,
            )
            rows = keep(
                _with_items(eligible.withColumn("is_guest", lit(False)), max_users)
            )
        return cls(rows, largest_cluster, max_tracks)

    @classmethod
    def of_split(cls, split: DataFrame) -> "Baskets":
        """Build baskets from distinct, already split ``cluster_id, user_id, origin, trackname, is_train, is_guest`` rows.

        A user has one basket for each ``origin`` in a cluster.
        """
        with freeing_shuffles(split.sparkSession), scratch_scope() as keep:
            interactions = materialize(
                split.withColumn("row_id", monotonically_increasing_id())
            )
            keys = [*BASKET_KEYS, "origin"]
            clusters = checkpoint(
                _filter_large_clusters(
                    interactions.groupBy(*keys).agg(count("*").alias("n_tracks")), 1
                )
            )
            bounds = clusters.selectExpr(
                "max(n_users)", "max(n_rows)", "max(most_tracks)"
            ).first()
            max_users, largest_cluster, max_tracks = (bound or 0 for bound in bounds)

            eligible = lookup(
                interactions, clusters.select("cluster_id", "n_users"), ["cluster_id"]
            )
            aggregates = {
                "basket": F.min("row_id"),
                "size": count_if("is_train"),
                "n_tracks": count("*"),
            }
            rows = keep(
                _with_items(
                    _keep_user_id_on_first_row(
                        with_group_aggregates(eligible, keys, max_tracks, **aggregates)
                    ),
                    max_users,
                )
            )
        return cls(rows, largest_cluster, max_tracks)

    @classmethod
    def pooled(cls, labelled: DataFrame, seed: int = SEED) -> "Baskets":
        """Pool the split baskets of all clusters, of any size, into one. ``origin`` is the original cluster ID."""
        with freeing_shuffles(labelled.sparkSession), scratch_scope() as keep:
            interactions = _build_baskets(labelled, True, seed)
            bounds = (
                interactions.filter(HAS_USER_ID)
                .selectExpr("count(*)", "sum(n_tracks)", "max(n_tracks)")
                .first()
            )
            n_users, n_rows, max_tracks = (bound or 0 for bound in bounds)

            passthrough_columns = interactions.drop("cluster_id").columns
            pooled_rows = interactions.selectExpr(
                "0L AS cluster_id",
                "cluster_id AS origin",
                f"{n_users}L AS n_users",
                *passthrough_columns,
            )
            rows = keep(
                _with_items(pooled_rows.withColumn("is_guest", lit(False)), n_users)
            )
        return cls(rows, n_rows, max_tracks)

    def with_guests(self, labelled: DataFrame) -> "Baskets":
        """Add a guest basket for each user in ``labelled``, keeping only the clusters present in both datasets.

        Guest baskets may contain any number of tracks.
        """
        existing = self.with_owner(self.rows.select("basket", "trackname")).drop(
            "basket"
        )
        guests = materialize(distinct_interactions(labelled))
        existing_clusters = self.owners.select("cluster_id").distinct()
        shared_clusters = materialize(
            guests.select("cluster_id").distinct().intersect(existing_clusters)
        )
        combined = union_by_name(
            [
                existing.withColumn("is_guest", lit(False)),
                guests.withColumn("is_guest", lit(True)),
            ]
        )
        combined = lookup(
            combined, shared_clusters, ["cluster_id"], "left_semi", key_source=self.rows
        )
        baskets = Baskets.of_split(
            combined.selectExpr("*", "is_guest AS origin", "true AS is_train")
        )
        release(guests, shared_clusters)
        return baskets

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("is_train")

    @property
    def named_train(self) -> DataFrame:
        """Training rows with the track name as ``item``, for results used outside the job."""
        return self.train.withColumn("item", col("trackname"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("NOT is_train")

    @property
    def owners(self) -> DataFrame:
        """One row per basket."""
        origin_columns = [name for name in self.rows.columns if name == "origin"]
        return self.rows.filter(HAS_USER_ID).select(
            "basket", *BASKET_KEYS, *origin_columns, "size", "n_test", "n_users"
        )

    @property
    def guests(self) -> DataFrame:
        """The ``owners`` rows of the guest baskets."""
        return replace(self, rows=self.rows.filter("is_guest")).owners

    def sample(self, n: int = SAMPLED_USERS, seed: int = SEED) -> DataFrame:
        """Sample up to ``n`` ``owners`` per cluster, selecting the same users as ``sample_users``."""
        return materialize(_sample_per_cluster(self.owners, n, seed).drop("draw_no"))

    def with_owner(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` and ``user_id`` of each ``basket``."""
        return lookup(
            df.drop(*BASKET_KEYS),
            self.owners.select("basket", *BASKET_KEYS),
            ["basket"],
            key_source=self.rows,
        )

    def named(self, recs: DataFrame) -> DataFrame:
        """Add the owner of each ``basket`` and the track name of each ``item``.

        If ``recs`` already uses track names (see ``by_name``) and is partitioned by basket, only the owners are shuffled.
        """
        if dict(recs.dtypes)["item"] != "string":
            return self.with_owner(self._with_trackname(recs))
        owners = self.owners.select("basket", *BASKET_KEYS).hint("shuffle_hash")
        return (
            recs.drop(*BASKET_KEYS)
            .join(owners, "basket")
            .withColumn("trackname", col("item"))
        )

    def by_name(self, recs: DataFrame) -> DataFrame:
        """Replace each ``item`` ID with its track name."""
        return (
            self._with_trackname(recs)
            .withColumn("item", col("trackname"))
            .select(*recs.columns)
        )

    def _with_trackname(self, recs: DataFrame) -> DataFrame:
        tracks = self.rows.filter("row_id = item").select("item", "trackname")
        return lookup(recs, tracks, ["item"], key_source=self.rows)
