"""An index for hot terms, which have too many queries and indexed vectors for an all-pairs comparison.

A posting holds the *suffix* of its vector, starting at its term. A term's indexed postings are sorted, then
recursively bisected on the highest-variance weight into tiles of similar suffixes, which are stored once. Each group
within a tile has a compact *profile*: the maximum weight of each term, the maximum suffix norm, and a bounding cone
around its suffixes. A query is scored against the profiles and routed only to the tiles whose upper bound reaches its
similarity lower bound. The more postings a term has, the more homogeneous its tiles and the tighter their bounds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, xxhash64

from earshot.limits import BLOCK_ROWS
from earshot.operators.graph.arcs import (
    ARC_SCHEMA,
    SIMILARITY_TOLERANCE,
    arc_columns,
    top_arcs,
)
from earshot.operators.graph.postings import TOP_TERMS_SQL
from earshot.operators.joins import lookup
from earshot.operators.linalg.blocks import SparseRows, inner_products, squared_norms
from earshot.operators.linalg.vectors import (
    Columns,
    arrow_to_block,
    block_to_columns,
    compare,
    map_chunks,
    iter_slices,
    split_by_run,
)
from earshot.runtime import materialize, release, task_count

PROFILES_PER_TILE = 8
# Number of queries, and of profiles, in each scoring batch.
SCORING_BATCH_ROWS = 512
# arccos loses half the significant digits for angles near zero.
ANGLE_TOLERANCE = 1e-6

TAIL_SCHEMA = "indices array<int>, values array<double>"
TILE_SCHEMA = f"""term int, tile bigint,
    profiles array<struct<reach double, opening double, axis array<double>, {TAIL_SCHEMA}>>,
    holders array<struct<id bigint, {TAIL_SCHEMA}>>"""
TILE_KEY_COLUMNS = ["term", "tile"]


@dataclass(frozen=True)
class TileIndex:
    """Tiled postings. ``tiles`` has one row per ``term`` and ``tile``, where ``tile`` is the smallest vector id in it."""

    tiles: DataFrame
    width: int
    k: int
    threshold: float

    @classmethod
    def of(
        cls, postings: DataFrame, width: int, k: int, threshold: float
    ) -> "TileIndex":
        """Index postings ``term, band, id, indices, values`` for top-``k`` searches above ``threshold``."""
        tile_size = BLOCK_ROWS.of(postings)

        def split_into_tiles(chunk: pa.Table) -> Iterator[Columns]:
            # Among postings with identical suffixes, only the first k + 1 can become neighbours through that suffix.
            chunk = chunk.filter(_offsets_within_runs(chunk["digest"].to_numpy()) <= k)
            for term_postings in split_by_run(chunk).values():
                for rows in _group_similar_rows(
                    arrow_to_block(term_postings, width),
                    np.arange(len(term_postings)),
                    tile_size,
                ):
                    yield _build_tile(term_postings.take(rows), width)

        keyed = postings.select(
            "term",
            "band",
            expr(TOP_TERMS_SQL).alias("heaviest"),
            "indices",
            "values",
            "id",
        )
        ordered = keyed.orderBy(*keyed.columns).selectExpr(
            "term AS run", "id", "indices", "values"
        )
        tiles = map_chunks(
            ordered.withColumn("digest", xxhash64("indices", "values")),
            split_into_tiles,
            TILE_SCHEMA,
        )
        return cls(materialize(tiles), width, k, threshold)

    def visits(self, queries: DataFrame, best_only: bool = False) -> DataFrame:
        """Return one probe row for each query and each tile that could improve its neighbour list.

        With ``best_only``, only the most promising tiles are probed. ``queries`` has ``term, id, indices, values``,
        plus the similarity (``floor``) and id (``last_id``) of the current k-th neighbour.
        """
        width = self.width

        def select_tiles(batch: pa.Table, profiles: pa.Table) -> Columns:
            profiles = profiles.sort_by("tile")
            suffixes = arrow_to_block(batch, width)
            bounds = _score_upper_bounds(suffixes, profiles)
            tile_ids, tile_starts = np.unique(
                profiles["tile"].to_numpy(), return_index=True
            )
            bounds = np.maximum.reduceat(bounds, tile_starts, axis=1)
            margins = (
                np.rint(1e9 * (bounds + 1e-13))
                - np.rint(1e9 * batch["floor"].to_numpy())[:, None]
            )
            should_probe = (margins > 0) | (margins == 0) & (
                tile_ids <= batch["last_id"].to_numpy()[:, None]
            )
            if best_only:
                should_probe &= (
                    np.arange(len(tile_ids)) == margins.argmax(axis=1)[:, None]
                )
            query_indices, tile_indices = np.nonzero(should_probe)
            query_columns = {
                name: batch[name].take(query_indices)
                for name in ("term", "id", "floor")
            }
            return (
                query_columns
                | {"tile": tile_ids[tile_indices]}
                | block_to_columns(suffixes[query_indices])
            )

        tile_profiles = self.tiles.select(*TILE_KEY_COLUMNS, inline("profiles"))
        sides = (
            side.withColumn("run", col("term")) for side in (queries, tile_profiles)
        )
        schema = f"term int, id bigint, floor double, tile bigint, {TAIL_SCHEMA}"
        return materialize(compare(*sides, select_tiles, schema, SCORING_BATCH_ROWS))

    def search(self, probes: DataFrame, n_probes: int) -> DataFrame:
        """Return the top arcs for each probe. Hot tiles are replicated to spread their queries across tasks."""
        width = self.width
        k = self.k
        threshold = self.threshold
        block_size = BLOCK_ROWS.of(probes)

        def search_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
            postings = pa.Table.from_struct_array(tile["holders"][0].values)
            block = arrow_to_block(postings, width)
            ids = postings["id"].to_numpy()
            arc_batches = []
            for batch in iter_slices(queries, block_size):
                products = inner_products(arrow_to_block(batch, width), block)
                lower_bounds = batch["floor"].to_numpy() - SIMILARITY_TOLERANCE
                arc_batches.append(
                    top_arcs(
                        products,
                        batch["id"].to_numpy(),
                        ids,
                        k,
                        threshold,
                        lower_bounds,
                    )
                )
            return pa.table(arc_columns(arc_batches))

        salt_counts = probes.groupBy(*TILE_KEY_COLUMNS).agg(
            expr(f"ceil(count(*) / {8 * block_size}) AS parts")
        )
        left = lookup(probes, salt_counts, TILE_KEY_COLUMNS).withColumn(
            "part", expr("pmod(xxhash64(id), parts)")
        )
        right = self.tiles.join(salt_counts, TILE_KEY_COLUMNS).selectExpr(
            *TILE_KEY_COLUMNS, "holders", "explode(sequence(0L, parts - 1)) AS part"
        )
        n_tasks = task_count(probes, n_probes, least=block_size, most=500_000)
        keys = [*TILE_KEY_COLUMNS, "part"]
        left, right = (
            side.toDF(*side.columns).repartition(n_tasks, *keys).groupBy(*keys)
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(search_tile, ARC_SCHEMA)

    def release(self) -> None:
        release(self.tiles)


def _offsets_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run of consecutive equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(
        positions * np.r_[True, values[1:] != values[:-1]]
    )


def _group_similar_rows(
    suffixes: SparseRows, rows: np.ndarray, group_size: int
) -> list[np.ndarray]:
    """Recursively split ``rows`` on the highest-variance dimension into groups of at most ``group_size``.

    The norm is treated as an extra dimension and scaled by two, because it bounds all of the weights.
    """
    if len(rows) <= group_size:
        return [rows]
    block = suffixes[rows]
    norms = np.sqrt(squared_norms(block))
    means, mean_squares = (
        np.bincount(block.indices, block.values**power) / len(rows) for power in (1, 2)
    )
    variances = mean_squares - means**2
    weights = np.bincount(
        block.rows, block.values * (block.indices == variances.argmax()), len(rows)
    )
    ordered = rows[
        np.lexsort([norms, weights] if variances.max() > (2 * norms).var() else [norms])
    ]
    split = group_size * (math.ceil(len(rows) / group_size) // 2)
    return _group_similar_rows(
        suffixes, ordered[:split], group_size
    ) + _group_similar_rows(suffixes, ordered[split:], group_size)


def _build_tile(postings: pa.Table, width: int) -> Columns:
    block = arrow_to_block(postings, width)
    groups = _group_similar_rows(
        block, np.arange(len(block)), math.ceil(len(block) / PROFILES_PER_TILE)
    )
    profiles = pa.concat_batches([_build_profile(block[rows]) for rows in groups])
    ids = postings["id"].to_numpy()
    batches = {
        "profiles": profiles,
        "holders": pa.record_batch({"id": ids} | block_to_columns(block)),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
        for name, batch in batches.items()
    }
    return {"term": postings["run"][:1], "tile": [ids.min()]} | list_columns


def _build_profile(suffixes: SparseRows) -> pa.RecordBatch:
    """Summarize suffixes by maximum ``values``, maximum norm (``reach``) and bounding cone (``axis``, ``opening``)."""
    terms, term_positions = np.unique(suffixes.indices, return_inverse=True)
    norms = np.sqrt(squared_norms(suffixes))
    max_weights = np.zeros(len(terms))
    np.maximum.at(max_weights, term_positions, suffixes.values)
    directions = suffixes.values / norms[suffixes.rows]
    axis = np.bincount(term_positions, directions)
    axis /= np.linalg.norm(axis)
    half_angle = np.arccos(
        np.bincount(suffixes.rows, directions * axis[term_positions]).min(initial=1)
    )
    cone = {
        "reach": [norms.max()],
        "opening": [half_angle + ANGLE_TOLERANCE],
        "axis": [axis],
    }
    return pa.record_batch(
        cone | {"indices": [terms.astype(np.int32)], "values": [max_weights]}
    )


def _score_upper_bounds(suffixes: SparseRows, profiles: pa.Table) -> np.ndarray:
    """Return the tightest of the max-weight, shared-term norm and cone bounds for each suffix and profile."""
    max_weights = arrow_to_block(profiles, suffixes.shape[1])
    norms = np.sqrt(squared_norms(suffixes))[:, None]
    shared_sq_norms = inner_products(
        suffixes.with_values(suffixes.values**2),
        max_weights.with_values(np.ones(len(max_weights.values))),
    )
    projections = inner_products(
        suffixes,
        max_weights.with_values(profiles["axis"].combine_chunks().flatten().to_numpy()),
    )
    angles = np.maximum(
        np.arccos(np.minimum(projections / norms, 1)) - profiles["opening"].to_numpy(),
        0,
    )
    norm_bounds = (
        np.minimum(np.sqrt(shared_sq_norms), norms * np.cos(angles))
        * profiles["reach"].to_numpy()
    )
    return np.minimum(inner_products(suffixes, max_weights), norm_bounds)
