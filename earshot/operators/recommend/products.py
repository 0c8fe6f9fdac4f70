"""Exact collaborative filtering for clusters where baskets differ, but popular tracks make nearly all of them neighbours.

A cluster's tracks are split into *heavy* tracks, held by a large share of its users, and light tracks. A basket's heavy
tracks are stored as a bitset, and their overlaps are counted within tasks, one tile at a time: a block of target
baskets against an item shard (the ``shelf`` column). Only light-track overlaps are shuffled as pairs. A shard has every
basket containing its tracks, so the task computes their complete scores and emits only the top k per target. A track
too popular for one shard is split across several, and its partial scores are summed afterwards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from earshot.limits import BLOCK_ROWS, POPULAR_TERM_THRESHOLD, PRODUCT_ADVANTAGE
from earshot.operators.joins import lookup, union_by_name
from earshot.operators.linalg.blocks import SparseRows
from earshot.operators.linalg.vectors import Columns
from earshot.operators.recommend.baskets import Baskets
from earshot.operators.recommend.offers import (
    baskets_as_sources,
    rank_by_score,
    self_exclusion_weights,
    rank_candidates,
)
from earshot.operators.recommend.similarity import (
    JACCARD,
    find_neighbors_by_tracks,
    total,
)
from earshot.operators.windows import rank_within_group, with_group_aggregates
from earshot.runtime import materialize, release, task_count

# A track is heavy if more than 1 / HEAVY_ITEM_DIVISOR of its cluster's users hold it, which bounds the bitset width.
HEAVY_ITEM_DIVISOR = 32
IS_HEAVY = f"holders > 1 AND {HEAVY_ITEM_DIVISOR} * holders > n_users"
# Basket-item rows per shard, as a multiple of the block size, and matrix cells that a task multiplies at a time.
SHELF_BLOCKS = 16
PRODUCT_CELLS = 1 << 21
# Penalty added to the scores of a target's own tracks. It must be finite because the sparse product pads with zeros.
EXCLUDED_SCORE = -1e30

SCORE_SCHEMA = (
    "basket bigint, depth bigint, item bigint, score double, passed_over bigint"
)


def select_matmul_clusters(baskets: Baskets, hits: DataFrame) -> DataFrame:
    """Return each ``cluster_id`` for which matrix multiplication is cheaper than the ``work`` estimate in ``hits``."""
    is_popular = f"holders > {POPULAR_TERM_THRESHOLD.of(hits)}"
    costs = baskets.train.groupBy("cluster_id", "n_users").agg(
        expr(f"double(least(n_users, count_if({IS_HEAVY}))) * n_users AS cells"),
        expr(
            f"sum(IF({is_popular} AND NOT ({IS_HEAVY}), double(holders), 0)) AS pairs"
        ),
    )
    comparison = costs.join(hits.select("cluster_id", "work").distinct(), "cluster_id")
    return comparison.filter(
        f"cells < {PRODUCT_ADVANTAGE.of(hits)} * (work - pairs)"
    ).select("cluster_id")


def recommend_by_matmul(baskets: Baskets, targets: DataFrame) -> DataFrame:
    """Return ``basket, item, rank, score, list_length`` for the top ``depth`` items of each basket in ``targets``."""
    train = baskets.train
    at_most = baskets.largest_cluster
    bitsets = _build_bitsets(train, at_most)
    light_overlaps = materialize(
        find_neighbors_by_tracks(train.filter(f"NOT ({IS_HEAVY})"), targets)
    )

    pair_weights = light_overlaps.selectExpr(
        "basket", "depth", "neighbor AS source", "neighbor_size AS source_size", JACCARD
    )
    weights = (
        self_exclusion_weights(targets)
        .union(pair_weights)
        .join(bitsets, "basket", "left_anti")
    )
    light_only = rank_candidates(
        weights, baskets_as_sources(train), total(weights, "source_size"), at_most
    )

    scores = (
        _compute_tile_scores(
            train, bitsets, targets.join(bitsets, "basket"), light_overlaps
        )
        .groupBy("basket", "depth", "item")
        .agg(F.sum("score").alias("score"), F.sum("passed_over").alias("passed_over"))
        .filter("score > 0")
    )
    with_lengths = with_group_aggregates(
        scores, ["basket"], at_most, list_length=expr("sum(1 + passed_over)")
    )
    return (
        union_by_name(
            [light_only, rank_by_score(with_lengths.drop("passed_over"), at_most)]
        )
        .filter("rank <= depth")
        .drop("depth")
    )


def _build_bitsets(train: DataFrame, at_most: int) -> DataFrame:
    """Return ``cluster_id, basket, bits``: the per-cluster bit positions of each basket's heavy tracks."""
    heavy_rows = train.filter(IS_HEAVY)
    ranked_items = rank_within_group(
        heavy_rows.select("cluster_id", "item").distinct(),
        ["cluster_id"],
        ["item"],
        at_most=at_most,
    )
    bit_positions = materialize(ranked_items.selectExpr("item", "rank - 1 AS bit"))
    indexed_rows = lookup(heavy_rows, bit_positions, ["item"])
    bitsets = materialize(
        indexed_rows.groupBy("cluster_id", "basket").agg(
            collect_list("bit").alias("bits")
        )
    )
    release(bit_positions)
    return bitsets


def _compute_tile_scores(
    train: DataFrame, bitsets: DataFrame, targets: DataFrame, light_overlaps: DataFrame
) -> DataFrame:
    """Co-locate each target block with each item shard of its cluster and their light overlaps, then score the tile."""
    block_rows = BLOCK_ROWS.of(train)
    shard_rows = SHELF_BLOCKS * block_rows
    layout = materialize(
        train.groupBy("cluster_id")
        .agg(expr(f"ceil(count(*) / {shard_rows}) AS shelves"))
        .join(
            targets.groupBy("cluster_id").agg(
                expr(f"ceil(count(*) / {block_rows}) AS blocks")
            ),
            "cluster_id",
        )
    )
    n_salts_sql = f"ceil(holders / {shard_rows // 4})"
    holders = materialize(
        lookup(train, layout, ["cluster_id"])
        .withColumn(
            "shelf",
            expr(
                f"pmod(xxhash64(item, pmod(xxhash64(basket), {n_salts_sql})), shelves)"
            ),
        )
        .groupBy("cluster_id", "blocks", "shelf", "basket", "size", "is_guest")
        .agg(
            expr(f"collect_list(struct(item, {n_salts_sql} > 1 AS is_spread)) AS stock")
        )
        .join(bitsets.drop("cluster_id"), "basket", "left")
    )
    target_blocks = lookup(targets, layout, ["cluster_id"]).withColumn(
        "block", expr("pmod(xxhash64(basket), blocks)")
    )
    overlaps = (
        light_overlaps.select("basket", "neighbor", "shared")
        .join(target_blocks.select("basket", "cluster_id", "block"), "basket")
        .join(holders.selectExpr("basket AS neighbor", "shelf"), "neighbor")
    )
    rows = union_by_name(
        [
            target_blocks.withColumn(
                "shelf", expr("explode(sequence(0L, shelves - 1))")
            ),
            holders.withColumn("block", expr("explode(sequence(0L, blocks - 1))")),
            overlaps,
        ]
    ).drop("shelves", "blocks")
    tile_keys = ["cluster_id", "block", "shelf"]
    n_partitions = 2 * task_count(
        layout, total(layout, "shelves * blocks"), least=1, most=32
    )
    return (
        rows.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_score_tile, SCORE_SCHEMA)
    )


def _score_tile(rows: pa.Table) -> pa.Table:
    targets, holders, light_overlaps = (
        rows.filter(pc.is_valid(rows[marker_col]))
        for marker_col in ("depth", "stock", "shared")
    )
    empty_columns = {
        name: np.zeros(0, np.int64)
        for name in ("basket", "depth", "item", "score", "passed_over")
    }
    results = (
        _iter_top_scores(
            targets.sort_by("basket"), holders.sort_by("basket"), light_overlaps
        )
        if len(holders)
        else []
    )
    return pa.concat_tables(
        map(pa.table, [empty_columns | {"score": np.zeros(0)}, *results])
    )


def _iter_top_scores(
    targets: pa.Table, holders: pa.Table, light_overlaps: pa.Table
) -> Iterator[Columns]:
    """Yield each target's top complete scores in a shard, its pruned count (``passed_over``) and all partial scores."""
    ids, sizes, depths = (
        targets[name].to_numpy().astype(np.int64)
        for name in ("basket", "size", "depth")
    )
    holder_ids = holders["basket"].to_numpy()
    # Guests must not act as neighbours; an infinite size makes their similarity zero.
    holder_sizes = np.where(
        holders["is_guest"].to_numpy(), np.inf, holders["size"].to_numpy()
    )
    light_rows = np.searchsorted(holder_ids, light_overlaps["neighbor"].to_numpy())
    light_columns = np.searchsorted(ids, light_overlaps["basket"].to_numpy())
    light_counts = light_overlaps["shared"].to_numpy()
    target_words = _pack_bits(targets["bits"])
    holder_words = _pack_bits(holders["bits"])

    item_lists = holders["stock"].combine_chunks()
    flat_items, is_partial = (
        field.to_numpy(zero_copy_only=False) for field in item_lists.flatten().flatten()
    )
    items, first_indices, item_indices = np.unique(
        flat_items, return_index=True, return_inverse=True
    )
    holder_indices = item_lists.value_parent_indices().to_numpy()
    shard_matrix = SparseRows.from_cells(
        item_indices,
        holder_indices,
        np.ones(len(flat_items)),
        (len(items), len(holders)),
    )

    batch_size = max(1, PRODUCT_CELLS // max(shard_matrix.shape))
    for start in range(0, len(ids), batch_size):
        batch = slice(start, start + batch_size)
        overlaps = np.zeros((len(holders), len(ids[batch])), np.int32)
        for target_word, holder_word in zip(target_words, holder_words):
            overlaps += np.bitwise_count(holder_word[:, None] & target_word[batch])
        in_batch = (start <= light_columns) & (light_columns < start + batch_size)
        overlaps[light_rows[in_batch], light_columns[in_batch] - start] += light_counts[
            in_batch
        ]
        similarities = overlaps / (holder_sizes[:, None] + sizes[batch] - overlaps)
        similarities[holder_ids[:, None] == ids[batch]] = EXCLUDED_SCORE

        scores = np.ascontiguousarray((shard_matrix @ similarities).T)
        row, column, n_pruned = _prune_candidates(
            scores, is_partial[first_indices], depths[batch]
        )
        result = {
            "basket": ids[batch][row],
            "depth": depths[batch][row],
            "item": items[column],
        }
        yield result | {"score": scores[row, column], "passed_over": n_pruned}


def _pack_bits(bit_positions: pa.ChunkedArray) -> np.ndarray:
    """Pack lists of bit positions into 64-bit words, with one row per word and one column per list."""
    bit_lists = bit_positions.combine_chunks()
    word, bit = np.divmod(bit_lists.flatten().to_numpy().astype(np.uint64), 64)
    words = np.zeros((int(word.max(initial=0)) + 1, len(bit_lists)), np.uint64)
    np.bitwise_or.at(
        words, (word, bit_lists.value_parent_indices().to_numpy()), 1 << bit
    )
    return words


def _prune_candidates(
    scores: np.ndarray, is_partial: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices to keep, with each row's pruned count at its first kept complete score."""
    is_candidate = (scores > 0) & ~is_partial
    keys = np.where(is_candidate, np.rint(scores * 1e9), -1)
    k = np.minimum(depths, scores.shape[1])
    top_keys = np.sort(np.partition(keys, -k.max(), axis=1)[:, -k.max() :], axis=1)
    cutoff = top_keys[np.arange(len(keys)), -k][:, None]
    is_above, is_tied = keys > cutoff, keys == cutoff
    is_top_k = is_candidate & (
        is_above
        | is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= (k - is_above.sum(axis=1))[:, None]
        )
    )
    rows, columns = np.nonzero(is_top_k | is_partial & (scores != 0))
    return (
        rows,
        columns,
        (is_candidate & ~is_top_k).sum(axis=1)[rows]
        * (columns == is_top_k.argmax(axis=1)[rows]),
    )
