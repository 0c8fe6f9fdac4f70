"""Cosine nearest-neighbour search over sparse, non-negative unit vectors, without an all-pairs comparison.

A linear *candidate generation* pass blocks each vector on a few of its terms and compares it with nearby vectors in
sort order. This finds most neighbours and gives each vector a lower bound on the similarity of its true neighbours.

The *exact* pass then matches vectors through the ``Postings`` inverted index, where the lower bounds prune nearly
all of the long posting lists of common terms.

After pruning, most terms have few queries or few indexed vectors and are processed in linear time. The remaining
*hot* terms are processed in rounds from rare to common, with one ``TileIndex`` per round. Each query searches its most
promising tile first, then only the tiles that can improve its results, so the lower bounds tighten before the longest
posting lists are scanned.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
)

from earshot.functions.draws import SEED, uniform
from earshot.functions.numbers import rank_key
from earshot.limits import BLOCK_ROWS
from earshot.operators.graph.arcs import (
    ARC_SCHEMA,
    SIMILARITY_TOLERANCE,
    Arcs,
    arc_columns,
    top_arcs,
)
from earshot.operators.graph.postings import Postings, Side, term_frequency
from earshot.operators.graph.tile_index import TileIndex
from earshot.operators.joins import lookup
from earshot.operators.linalg.blocks import inner_products
from earshot.operators.linalg.vectors import (
    VECTOR_COLUMNS,
    Columns,
    Vectors,
    arrow_to_block,
    block_to_columns,
    compare,
    map_chunks,
)
from earshot.operators.windows import top_n_per_group
from earshot.runtime import checkpoint, materialize, release, task_count

log = logging.getLogger(__name__)

# The neighbourhood size includes the context itself, leaving up to nine neighbours above the minimum similarity.
NEIGHBORHOOD = 10
MIN_SIMILARITY = 0.15

CANDIDATE_TERMS = 5
CANDIDATE_WINDOW_ROWS = 256
MAX_CANDIDATE_PASSES = 6
RECALL_SAMPLE_SIZE = 1000


def nearest_neighbors(
    vectors: Vectors,
    k: int = NEIGHBORHOOD - 1,
    threshold: float = MIN_SIMILARITY,
    recall: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Return ``src, dst, rank, similarity`` for each vector's top ``k`` neighbours above ``threshold``.

    Ties are broken by the smaller id. With ``recall`` below 1, candidate generation is repeated until a sample of
    vectors reaches that recall, and the exact pass runs only if the target is never met.
    """
    # Duplicates beyond the first k + 1 can never be neighbours. They reuse the neighbours of the last retained copy.
    ranked_copies = top_n_per_group(
        vectors.table.select("id", "indices", "values"),
        ["indices", "values"],
        ["id"],
        k + 1,
        "copy",
    )
    retained = checkpoint(ranked_copies.repartition(vectors.partitions, "id"))
    search = _NeighborSearch(
        retained.drop("copy"), vectors, term_frequency(vectors), k, threshold
    )

    arcs = materialize(search.best(search.scout(seed)))
    recall_met = False
    if recall < 1:
        arcs, recall_met = search.improve(arcs, recall, seed)
    if not recall_met:
        arcs = search.exact(arcs)

    last_retained = retained.filter(f"copy = {k + 1}").selectExpr(
        "indices", "values", "id AS src"
    )
    duplicates = (
        lookup(vectors.table, last_retained, ["indices", "values"])
        .filter("id > src")
        .select("id", "src")
    )
    duplicate_arcs = lookup(
        duplicates,
        arcs.join(last_retained, "src", "left_semi"),
        ["src"],
        dimension_rows=vectors.count,
    )
    return arcs.unionByName(
        duplicate_arcs.selectExpr("id AS src", "dst", "rank", "similarity")
    )


def fill_neighbors(arcs: DataFrame, vectors: Vectors, k: int) -> DataFrame:
    """Return ``src, dst``, padding lists found at threshold 0 to ``k`` with unrelated vectors, smallest ids first."""
    ids = vectors.table.select("id")
    smallest_ids = lit([row.id for row in ids.orderBy("id").take(k + 1)]).cast(
        "array<bigint>"
    )
    neighbors = arcs.groupBy("src").agg(collect_list("dst").alias("found"))
    neighbor_lists = (
        ids.toDF("src")
        .join(neighbors, "src", "left")
        .withColumn("found", expr("coalesce(found, array())"))
    )
    padding_ids = array_except(smallest_ids, array_append("found", col("src")))
    return neighbor_lists.select(
        "src", explode(F.slice(concat("found", padding_ids), 1, k)).alias("dst")
    )


@dataclass(frozen=True)
class _NeighborSearch:
    """Approximate and exact search passes over ``rows``, the vectors with excess duplicates removed."""

    rows: DataFrame
    shape: Vectors
    frequency: np.ndarray
    k: int
    threshold: float

    def best(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate candidate arcs, keeping the maximum similarity, and return the top ``k`` per source."""
        deduplicated = (
            candidates.repartition("src")
            .groupBy("src", "dst")
            .agg(F.max("similarity").alias("similarity"))
        )
        ranked = top_n_per_group(
            deduplicated.withColumn("key", rank_key("similarity")),
            ["src"],
            [desc("key"), "dst"],
            self.k,
        )
        return ranked.select("src", "dst", "rank", "similarity")

    def raised(self, arcs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge ``candidates`` into the neighbour lists, materialize the result and release the old ``arcs``."""
        merged = materialize(self.best(candidates.unionByName(arcs.drop("rank"))))
        release(arcs)
        return merged

    def scout(self, seed: int) -> DataFrame:
        """Generate candidate arcs by comparing vectors within sorted windows.

        Each term gets an exponential random draw, and a vector's signature is the terms with the smallest ratio
        of draw to squared weight. The vector is blocked on each of those terms. Similar vectors tend to have the
        same signature, so sorting by it keeps them close together even within a very common term.
        """
        width = self.shape.width
        k = self.k
        threshold = self.threshold
        term_draws = np.random.default_rng(seed).exponential(size=width)
        salt_counts = (
            np.ceil(self.frequency / (64 * BLOCK_ROWS.of(self.rows)))
            .clip(1)
            .astype(np.int64)
        )

        def assign_blocking_keys(chunk: pa.Table) -> Iterator[Columns]:
            block = arrow_to_block(chunk, width)
            ids = chunk["id"].to_numpy()
            order = np.lexsort(
                (term_draws[block.indices] / block.values**2, block.rows)
            )
            sampled = order[
                np.arange(len(order)) - block.starts[block.rows] < CANDIDATE_TERMS
            ]
            rows = block.rows[sampled]
            terms = block.indices[sampled]
            offsets = np.append(
                0, np.cumsum(np.minimum(block.lengths, CANDIDATE_TERMS))
            ).astype(np.int32)
            signatures = pa.ListArray.from_arrays(offsets, terms).take(rows)
            yield {
                "term": terms,
                "parts": salt_counts[terms],
                "picks": signatures,
                "id": ids[rows],
            } | block_to_columns(block[rows])

        def compare_windows(chunk: pa.Table) -> Iterator[Columns]:
            block = arrow_to_block(chunk, width)
            ids = chunk["id"].to_numpy()
            arc_batches = []
            for window in _split_term_windows(chunk["term"].to_numpy()):
                window_ids, first_offsets = np.unique(ids[window], return_index=True)
                rows = block[window.start + first_offsets]
                arc_batches.append(
                    top_arcs(
                        inner_products(rows, rows), window_ids, window_ids, k, threshold
                    )
                )
            yield arc_columns(arc_batches)

        schema = "term int, parts bigint, picks array<int>, id bigint, indices array<int>, values array<double>"
        n_tasks = task_count(
            self.rows, CANDIDATE_TERMS * self.shape.count, least=2000, most=250_000
        )
        keyed = map_chunks(self.rows, assign_blocking_keys, schema).repartition(
            n_tasks, "term", expr("pmod(xxhash64(id), parts)")
        )
        return map_chunks(
            keyed.sortWithinPartitions("term", "picks", "id").drop("picks"),
            compare_windows,
            ARC_SCHEMA,
        )

    def improve(
        self, arcs: DataFrame, recall: float, seed: int
    ) -> tuple[DataFrame, bool]:
        """Rerun candidate generation with new seeds until a sample reaches ``recall`` or the pass limit is hit."""
        width = self.shape.width
        k = self.k
        threshold = self.threshold

        def find_exact_neighbors(candidates: pa.Table, queries: pa.Table) -> Columns:
            products = inner_products(
                arrow_to_block(queries, width), arrow_to_block(candidates, width)
            )
            return arc_columns(
                [
                    top_arcs(
                        products,
                        queries["id"].to_numpy(),
                        candidates["id"].to_numpy(),
                        k,
                        threshold,
                    )
                ]
            )

        sample = self.rows.filter(
            uniform("id", seed=seed) * self.shape.count <= RECALL_SAMPLE_SIZE
        )
        ground_truth = self.best(
            compare(self.rows, sample, find_exact_neighbors, ARC_SCHEMA)
        )
        expected = materialize(
            ground_truth.groupBy("src").agg(
                count("*").alias("wanted"), F.min("similarity").alias("least")
            )
        )
        for attempt in range(1, MAX_CANDIDATE_PASSES + 1):
            per_query = expected.join(arcs, "src", "left").groupBy("src", "wanted")
            hit_counts = per_query.agg(
                expr("count_if(similarity >= least - 1e-9) AS good")
            )
            measured_recall = hit_counts.selectExpr(
                "coalesce(sum(good) / sum(wanted), 1D)"
            ).first()[0]
            log.info(
                "neighbour scouting pass %d: recall %.3f", attempt, measured_recall
            )
            if measured_recall >= recall:
                return arcs, True
            arcs = self.raised(arcs, self.scout(seed + attempt))
        return arcs, False

    def exact(self, arcs: DataFrame) -> DataFrame:
        """Refine approximate neighbour lists into exact ones. A partial similarity never displaces a true neighbour."""
        k, threshold = self.k, self.threshold

        def select_arcs(products: np.ndarray, queries: Side, indexed: Side) -> Arcs:
            return top_arcs(
                products, queries["id"], indexed["id"], k, threshold, queries["floor"]
            )

        kth_neighbors = arcs.filter(f"rank = {k}").selectExpr("src AS id", "similarity")
        lower_bound_sql = f"greatest(similarity, {float(threshold)}D) - {SIMILARITY_TOLERANCE} AS floor"
        with_bounds = self.rows.join(kth_neighbors, "id", "left").selectExpr(
            "id", lower_bound_sql, "true AS holds", *VECTOR_COLUMNS
        )
        postings = Postings.of(with_bounds, self.frequency)
        hot_term_rounds = postings.crowded_terms()
        arcs = self.raised(
            arcs, postings.without(list(chain(*hot_term_rounds))).meet(select_arcs)
        )
        for terms in hot_term_rounds:
            suffixes = (
                postings.under(terms)
                .tails()
                .select("term", "band", "seeks", "id", *VECTOR_COLUMNS)
            )
            arcs = self._through_index(arcs, suffixes)
        return arcs

    def _through_index(self, arcs: DataFrame, postings: DataFrame) -> DataFrame:
        index = TileIndex.of(
            postings.filter("NOT seeks"), self.shape.width, self.k, self.threshold
        )
        for best_only in (True, False):
            kth_neighbors = arcs.filter(f"rank = {self.k}").selectExpr(
                "src AS id", "similarity AS floor", "dst AS last_id"
            )
            queries = (
                postings.filter("seeks")
                .drop("band", "seeks")
                .join(kth_neighbors, "id", "left")
            )
            probes = index.visits(
                queries.fillna({"floor": float(self.threshold), "last_id": -(2**63)}),
                best_only,
            )
            n_probes = probes.count()
            log.info(
                "neighbour search: %d visits to %s",
                n_probes,
                "the most promising tiles" if best_only else "tiles",
            )
            if n_probes:
                arcs = self.raised(arcs, index.search(probes, n_probes))
            release(probes)
        index.release()
        return arcs


def _split_term_windows(terms: np.ndarray) -> Iterator[slice]:
    """Split sorted terms into windows of at most ``CANDIDATE_WINDOW_ROWS`` rows, at term boundaries where possible."""
    start = 0
    while start < len(terms):
        stop = min(start + CANDIDATE_WINDOW_ROWS, len(terms))
        if stop < len(terms) and terms[stop] != terms[start]:
            stop = np.searchsorted(terms, terms[stop])
        yield slice(start, stop)
        start = stop
