"""Exact top-k collaborative filtering, computed for one bucket of target baskets at a time.

Candidates (one per target, neighbour and track) far outnumber baskets and recommendations, so they are never
materialized as rows. Each task receives a bounded bucket of targets and one copy of each neighbour's basket, and
returns only the top-k results. Most tracks are rare and occur in only one of those baskets. A neighbour's unique
tracks all have the same score, so at most k (the target's ``depth``) of them are considered.

A small cluster forms its own bucket, and its tracks are shuffled once. The baskets of large clusters are hashed into
shards (the ``depot`` column), together with the targets that share a track with them. Each shard sends each bucket
(the ``lot`` column) a payload with the data it needs.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import collect_list, expr

from earshot.limits import GROUP_ROWS
from earshot.operators.joins import union_by_name
from earshot.operators.linalg.blocks import SparseRows, spans
from earshot.operators.recommend.similarity import Workload
from earshot.runtime import task_count

# Approximate work sizes: candidates summed per bucket and per batch, and track matches counted per shard.
LOT_OFFERS = 6_000_000
CANDIDATES_PER_BATCH = 1 << 16
MATCHES_PER_SHARD = 2_000_000
# Cap the targets per batch so that a target index and an item or score fit into one sort key.
TARGETS_PER_BATCH = 1024

RECOMMENDATION_SCHEMA = (
    "basket bigint, item bigint, score double, list_length bigint, rank int"
)
PAYLOAD_COLUMNS = ("sizes", "depths", "items", "n_takers", "takers", "shared")
PAYLOAD_SCHEMA = "lot int, depot int, " + ", ".join(
    f"{name} array<bigint>" for name in PAYLOAD_COLUMNS
)


class TargetBatch(NamedTuple):
    """Target baskets with their rows in an item matrix (``own``) and their overlap with its rows (``shared``)."""

    ids: np.ndarray
    depths: np.ndarray
    own: np.ndarray
    shared: SparseRows


class IndexedItemMatrix(NamedTuple):
    """A matrix (``stock``) of indices into the sorted ``items``. Each row starts with its ``n_common`` shared items."""

    stock: SparseRows
    items: np.ndarray
    n_common: np.ndarray


def recommend_in_small_clusters(train: DataFrame, offers: float) -> DataFrame:
    """Return ``basket, item, score, list_length, rank`` for clusters whose training data fits in one task."""
    return group_by_replica(replicate_clusters(train), offers).applyInArrow(
        _score_cluster, RECOMMENDATION_SCHEMA
    )


def recommend_sharded(train: DataFrame, workload: Workload) -> DataFrame:
    """Compute recommendations for clusters of any size. Rows of target baskets must have ``depth`` set."""
    n_buckets = choose_bucket_count(train, workload)
    return group_by_bucket(
        build_payloads(train, workload, n_buckets), n_buckets
    ).applyInArrow(_score_payloads, RECOMMENDATION_SCHEMA)


def replicate_clusters(train: DataFrame) -> DataFrame:
    """Replicate clusters that have too many candidates and split their targets across the replicas.

    Rows of target baskets must have ``depth`` set, and every row must have its cluster's ``cluster_offers``.
    """
    n_replicas_sql = f"ceil(cluster_offers / {4 * LOT_OFFERS})"
    depth_sql = (
        f"IF(pmod(xxhash64(basket), {n_replicas_sql}) = copy, depth, NULL) AS depth"
    )
    replicated = train.withColumn(
        "copy", expr(f"explode(sequence(0L, {n_replicas_sql} - 1))")
    )
    return replicated.selectExpr(
        "cluster_id", "copy", "basket", "item", "is_guest", depth_sql
    )


def group_by_replica(table: DataFrame, offers: float) -> GroupedData:
    n_partitions = task_count(table, offers, least=200_000, most=4 * LOT_OFFERS)
    return table.repartition(n_partitions, "cluster_id", "copy").groupBy(
        "cluster_id", "copy"
    )


def choose_bucket_count(train: DataFrame, workload: Workload) -> int:
    return task_count(train, workload.offers, least=200_000, most=LOT_OFFERS)


def hash_to_bucket(
    basket_ids: Column | np.ndarray, n_buckets: int
) -> Column | np.ndarray:
    """Assign buckets by multiplicative hashing, which also spreads regularly spaced IDs evenly. Cannot overflow."""
    return basket_ids % 2_147_483_647 * 1_327_217_885 % 2_147_483_647 % n_buckets


def group_by_bucket(table: DataFrame, n_buckets: int) -> GroupedData:
    return table.repartitionById(n_buckets, "lot").groupBy("lot")


def build_payloads(
    train: DataFrame, workload: Workload, n_buckets: int, item_sql: str = "item"
) -> DataFrame:
    """Build each shard's payload for each bucket. Baskets are joined on ``item`` and sent as ``item_sql`` values."""
    n_shards = task_count(train, workload.matches, least=20_000, most=MATCHES_PER_SHARD)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack_shard_payloads(pa.Table.from_batches(list(batches)), n_buckets)

    shared_items = train.filter("holders > 1")
    n_salts_sql = f"ceil(holders / {math.isqrt(GROUP_ROWS.of(train))})"
    postings = (
        shared_items.filter("depth > 0")
        .selectExpr("item", f"pmod(xxhash64(basket), {n_salts_sql}) AS part", "basket")
        .repartition(n_shards, "item", "part")
        .groupBy("item", "part")
        .agg(collect_list("basket").alias("takers"))
    )
    matches = (
        shared_items.filter("NOT is_guest")
        .selectExpr(
            "basket", "item", f"explode(sequence(0L, {n_salts_sql} - 1)) AS part"
        )
        .repartition(n_shards, "item", "part")
        .join(postings.hint("shuffle_hash"), ["item", "part"])
    )
    # Long runs of null lists are far slower to transfer to Python than empty ones.
    tracks = train.selectExpr(
        "basket",
        f"{item_sql} AS item",
        "depth",
        "CAST(array() AS array<bigint>) AS takers",
    )
    return (
        union_by_name([tracks, matches.select("basket", "takers")])
        .withColumn("depot", expr(f"int(pmod(xxhash64(basket), {n_shards}))"))
        .repartitionById(n_shards, "depot")
        .groupBy("depot")
        .applyInArrow(pack_shard, PAYLOAD_SCHEMA)
    )


def _build_basket_matrix(tracks: pa.Table) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Return the sorted basket IDs, their depths (0 if null) and an item matrix with one row per basket."""
    baskets = tracks["basket"].to_numpy()
    items = tracks["item"].to_numpy()
    order = np.argsort(baskets)
    starts = np.flatnonzero(np.diff(baskets[order], prepend=-1))
    item_matrix = build_item_matrix(np.diff(starts, append=len(order)), items[order])
    return (
        baskets[order[starts]],
        tracks["depth"].fill_null(0).to_numpy()[order[starts]],
        item_matrix,
    )


def build_item_matrix(sizes: np.ndarray, items: np.ndarray) -> SparseRows:
    return SparseRows(sizes, items, np.ones(len(items), np.int32), int(items.max()) + 1)


def batch_by_load(loads: np.ndarray) -> Iterator[slice]:
    """Slice targets into batches whose load, excluding the last target, is within ``CANDIDATES_PER_BATCH``."""
    loads = np.maximum(loads, CANDIDATES_PER_BATCH // TARGETS_PER_BATCH)
    starts = np.flatnonzero(
        np.diff((np.cumsum(loads) - loads) // CANDIDATES_PER_BATCH, prepend=-1)
    )
    return map(slice, starts, [*starts[1:], len(loads)])


def _score_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item_matrix, target_batches = find_cluster_overlaps(
        pa.Table.from_batches(list(batches))
    )
    indexed_matrix = _reindex_items(item_matrix)
    for targets in target_batches:
        yield from _score_targets(*targets, indexed_matrix)


def find_cluster_overlaps(
    tracks: pa.Table, join_key_fn: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> tuple[SparseRows, Iterator[TargetBatch]]:
    """Return a cluster's item matrix and target batches. Items match on equal, non-negative ``join_key_fn`` keys."""
    ids, depths, item_matrix = _build_basket_matrix(tracks)
    join_keys = join_key_fn(item_matrix.indices)
    key_matrix = build_item_matrix(
        item_matrix.lengths, np.unique(join_keys, return_inverse=True)[1]
    )
    is_matchable = ~np.isin(
        ids, tracks["basket"].filter(tracks["is_guest"]).to_numpy()
    )[key_matrix.rows] & (join_keys >= 0)
    return item_matrix, _iter_overlap_batches(ids, depths, key_matrix, is_matchable)


def _iter_overlap_batches(
    ids: np.ndarray, depths: np.ndarray, key_matrix: SparseRows, mask: np.ndarray
) -> Iterator[TargetBatch]:
    postings = SparseRows.from_cells(
        key_matrix.indices[mask],
        key_matrix.rows[mask],
        key_matrix.values[mask],
        key_matrix.shape[::-1],
    )
    target_rows = np.flatnonzero(depths > 0)
    for batch in batch_by_load(
        np.bincount(key_matrix.rows, postings.lengths[key_matrix.indices])[target_rows]
    ):
        batch_rows = target_rows[batch]
        target_keys = key_matrix[batch_rows]
        matches = postings[target_keys.indices]
        rows = np.append(target_keys.rows[matches.rows], np.arange(len(batch_rows)))
        sources = np.append(matches.indices, batch_rows)
        overlaps = SparseRows.from_cells(
            rows, sources, np.ones(len(rows)), (len(batch_rows), len(ids))
        )
        yield TargetBatch(ids[batch_rows], depths[batch_rows], batch_rows, overlaps)


def _pack_shard_payloads(rows: pa.Table, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Yield one payload per bucket: the baskets it needs from this shard, with their targets and overlap counts.

    Each target also receives its own basket, marked by an overlap count of 0.
    """
    matches = rows.filter(pc.is_null(rows["item"]))
    ids, depths, item_matrix = _build_basket_matrix(
        rows.select(["basket", "item", "depth"]).filter(pc.is_valid(rows["item"]))
    )
    postings = matches["takers"].combine_chunks()
    target_rows = np.flatnonzero(depths > 0)
    sources = np.searchsorted(ids, matches["basket"].to_numpy())[
        postings.value_parent_indices().to_numpy()
    ]
    target_ids, targets = np.unique(
        np.append(postings.flatten().to_numpy(), ids[target_rows]), return_inverse=True
    )
    routing_keys = hash_to_bucket(target_ids, n_buckets)[targets] * len(
        ids
    ) + np.append(sources, target_rows)
    pair_keys, overlaps = np.unique(
        routing_keys * len(target_ids) + targets, return_counts=True
    )
    offsets = np.searchsorted(
        pair_keys, np.arange(n_buckets + 1) * len(ids) * len(target_ids)
    )
    for bucket in np.flatnonzero(np.diff(offsets)):
        bucket_slice = slice(offsets[bucket], offsets[bucket + 1])
        source_idx, target_idx = np.divmod(
            pair_keys[bucket_slice] - bucket * len(ids) * len(target_ids),
            len(target_ids),
        )
        source_rows, n_targets = np.unique(source_idx, return_counts=True)
        counts = np.where(
            target_ids[target_idx] == ids[source_idx], 0, overlaps[bucket_slice]
        )
        payload = (
            item_matrix.lengths[source_rows],
            depths[source_rows],
            item_matrix[source_rows].indices,
            n_targets,
            target_ids[target_idx],
            counts,
        )
        list_arrays = (
            pa.ListArray.from_arrays([0, len(values)], values.astype(np.int64))
            for values in payload
        )
        key_columns = {
            "lot": np.int32([bucket]),
            "depot": np.int32([rows["depot"][0].as_py()]),
        }
        yield pa.record_batch(key_columns | dict(zip(PAYLOAD_COLUMNS, list_arrays)))


def _score_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item_matrix, targets = unpack_payloads(pa.Table.from_batches(list(batches)))
    yield from _score_targets(*targets, _reindex_items(item_matrix))


def unpack_payloads(payloads: pa.Table) -> tuple[SparseRows, TargetBatch]:
    """Unpack a bucket's payloads into its item matrix and targets."""
    payloads = payloads.sort_by("depot")
    sizes, depths, items, n_targets, target_ids, counts = (
        pc.list_flatten(payloads[name]).to_numpy() for name in PAYLOAD_COLUMNS
    )
    ids, rows = np.unique(target_ids, return_inverse=True)
    overlaps = SparseRows.from_cells(
        rows,
        np.repeat(np.arange(len(sizes)), n_targets),
        counts,
        (len(ids), len(sizes)),
    )
    target_rows = overlaps.indices[overlaps.values == 0]
    return build_item_matrix(sizes, items), TargetBatch(
        ids, depths[target_rows], target_rows, overlaps
    )


def _reindex_items(item_matrix: SparseRows) -> IndexedItemMatrix:
    """Reindex items from 0 to save sort key bits, and move items unique to one basket to the row's end, in order."""
    rows, items = _sort_by_key(item_matrix.indices, item_matrix.rows)
    is_first = np.diff(items, prepend=-1) != 0
    is_unique = is_first & np.append(is_first[1:], True)
    _, item_indices = np.divmod(
        np.sort((2 * rows + is_unique) * len(items) + np.cumsum(is_first) - 1),
        len(items),
    )
    n_common = np.bincount(rows[~is_unique], minlength=len(item_matrix))
    return IndexedItemMatrix(
        build_item_matrix(item_matrix.lengths, item_indices.astype(np.int32)),
        items[is_first],
        n_common,
    )


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values`` and ``keys`` sorted by key. Both inputs must be non-negative, and ``values`` ascending.

    When a key and value fit into one integer, sorting the packed integers is several times faster than an argsort.
    """
    value_bits = int(values[-1]).bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return values[order], keys[order]
    packed = keys << value_bits
    packed |= values
    packed.sort()
    return packed & (1 << value_bits) - 1, packed >> value_bits


def _score_targets(
    ids: np.ndarray,
    depths: np.ndarray,
    target_rows: np.ndarray,
    overlaps: SparseRows,
    indexed_matrix: IndexedItemMatrix,
) -> Iterator[pa.RecordBatch]:
    """Yield each target's top-k recommendations from its ``overlaps`` with the matrix rows, including its own row."""
    item_matrix, items, n_common = indexed_matrix
    sizes = item_matrix.lengths[overlaps.indices]
    is_neighbor = overlaps.indices != target_rows[overlaps.rows]
    union_sizes = (
        item_matrix.lengths[target_rows][overlaps.rows] + sizes - overlaps.values
    )
    weights = overlaps.with_values(
        np.divide(
            overlaps.values,
            union_sizes,
            out=np.full(len(sizes), -np.inf),
            where=is_neighbor,
        )
    )
    candidate_counts = overlaps.with_values(
        np.minimum(sizes, n_common[overlaps.indices] + depths[overlaps.rows])
    )
    n_pruned = np.bincount(
        overlaps.rows, (sizes - candidate_counts.values) * is_neighbor
    ).astype(np.int64)
    for batch in batch_by_load(candidate_counts.row_sums()):
        scores = _scores(weights[batch], candidate_counts[batch].values, item_matrix)
        top_indices, ranks = top_k_per_row(scores, depths[batch])
        rows = scores.rows[top_indices]
        result = {
            "basket": ids[batch][rows],
            "item": items[scores.indices[top_indices]],
            "score": scores.values[top_indices],
        }
        yield pa.record_batch(
            result
            | {"list_length": (scores.lengths + n_pruned[batch])[rows], "rank": ranks}
        )


def top_k_per_row(
    scores: SparseRows, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each row's top ``depths`` entries. Ties at nine decimals keep their order."""
    k = np.minimum(depths, scores.lengths)
    keys = np.rint(scores.values * 1e9).astype(np.int64)
    keys = scores.rows * (keys.max(initial=0) + 1) - keys
    top_indices = np.flatnonzero(
        keys <= np.sort(keys)[(scores.starts + k - 1)[scores.rows]]
    )
    top_indices = top_indices[np.argsort(keys[top_indices], kind="stable")]
    ranks = (
        np.arange(len(top_indices))
        - np.searchsorted(scores.rows[top_indices], scores.rows[top_indices])
        + 1
    )
    is_top_k = ranks <= k[scores.rows[top_indices]]
    return top_indices[is_top_k], ranks[is_top_k].astype(np.int32)


def _scores(
    weights: SparseRows, sizes: np.ndarray, item_matrix: SparseRows
) -> SparseRows:
    """Return the matrix product's positive entries in item order. Each weight uses a row's first ``sizes`` items."""
    width = item_matrix.shape[1]
    cells = (
        np.repeat(weights.rows * width, sizes)
        + item_matrix.indices[spans(item_matrix.starts[weights.indices], sizes)]
    )
    weight_indices, cells = _sort_by_key(cells, np.repeat(np.arange(len(sizes)), sizes))
    is_first = np.r_[True, cells[1:] != cells[:-1]]
    sums = np.bincount(np.cumsum(is_first), weights.values[weight_indices])[1:]
    return build_positive_matrix(cells[is_first], sums, len(weights), width)


def build_positive_matrix(
    cells: np.ndarray, sums: np.ndarray, height: int, width: int
) -> SparseRows:
    """Build a sparse matrix from the positive ``sums`` at the sorted flat indices ``cells``."""
    cells, sums = cells[sums > 0], sums[sums > 0]
    offsets = np.arange(height + 1) * width
    lengths = np.diff(np.searchsorted(cells, offsets))
    return SparseRows(lengths, cells - np.repeat(offsets[:-1], lengths), sums, width)
