"""Euclidean k-means that fits multiple restarts and values of k at once.

Scanning the data dominates the cost at scale, so fits share each pass: their centres are broadcast and
the vectors are summed per centre. MLlib would scan the data separately for every fit.

Initialization is also shared and considers all rows. A few passes of k-means|| (Bahmani et al., 2012)
place a candidate near every cluster, however small. Rows are then sampled around each candidate into a weighted
coreset whose size depends only on k (Bachem et al., 2017), from which each fit computes its initial centres.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, greatest, least, lit

from earshot.functions.draws import SEED, exponential, uniform
from earshot.limits import BLOCK_ROWS, MODEL_BYTES, SEED_ROWS
from earshot.operators.linalg.blocks import (
    Block,
    group_sums,
    squared_distances,
    squared_norms,
    to_dense,
)
from earshot.operators.linalg.vectors import (
    VECTOR_COLUMNS,
    Vectors,
    arrow_to_block,
    check_model_size,
    columns_except,
    schema_ddl,
    map_chunks,
    iter_slices,
)
from earshot.runtime import checkpoint

log = logging.getLogger(__name__)

N_CLUSTERS = 55
STARTS = 10
MAX_ITERATIONS = 300
# A fit has converged when updating the centres lowers its cost by less than this fraction.
TOLERANCE = 2e-5
# Each seeding pass samples twice as many candidates as there are centres.
SEEDING_PASSES = 3


@dataclass(frozen=True)
class KMeansFit:
    """A fitted model. ``centres`` determine assignments; ``means``, ``sizes`` and ``cost`` describe the clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    def assign(self, vectors: Vectors, keep_vectors: bool = False) -> DataFrame:
        """Add ``cluster_id`` and the ``sq_distance`` to that cluster's mean."""
        width = vectors.width
        centres = self.centres
        means = self.means
        drop_cols = () if keep_vectors else VECTOR_COLUMNS

        def assign_chunk(chunk: pa.Table):
            block = arrow_to_block(chunk, width)
            labels = _nearest_centre(block, centres)
            distances = squared_distances(block, means)[np.arange(len(block)), labels]
            distances[distances < 1e-12] = 0
            yield columns_except(chunk, *drop_cols) | {
                "cluster_id": labels.astype(np.int32),
                "sq_distance": distances,
            }

        return map_chunks(
            vectors.table,
            assign_chunk,
            f"{schema_ddl(vectors.table, *drop_cols)}, cluster_id int, sq_distance double",
        )


def assign_clusters_per_fit(vectors: Vectors, fits: Sequence[KMeansFit]) -> Vectors:
    """Add ``cluster_ids``, with one cluster id per fit. The vector columns are retained to avoid a later join."""
    width = vectors.width
    all_centres = [fit.centres for fit in fits]

    def assign_chunk(chunk: pa.Table):
        block = arrow_to_block(chunk, width)
        labels = np.column_stack(
            [_nearest_centre(block, centres) for centres in all_centres]
        ).astype(np.int32)
        offsets = np.arange(len(block) + 1, dtype=np.int32) * len(all_centres)
        yield columns_except(chunk) | {
            "cluster_ids": pa.ListArray.from_arrays(offsets, labels.reshape(-1))
        }

    return replace(
        vectors,
        table=map_chunks(
            vectors.table,
            assign_chunk,
            f"{schema_ddl(vectors.table)}, cluster_ids array<int>",
        ),
    )


def fit(
    vectors: Vectors,
    k: int = N_CLUSTERS,
    starts: int = STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> KMeansFit:
    """Return the lowest-cost fit across restarts. It has fewer than ``k`` centres if too few vectors are distinct."""
    return next(fit_kmeans_sweep(vectors, [k], starts, max_iterations, seed, tolerance))


def fit_kmeans_sweep(
    vectors: Vectors,
    k_values: Sequence[int],
    starts: int = STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> Iterator[KMeansFit]:
    """Yield the lowest-cost fit for each of ``k_values``. As many fits share a pass as ``MODEL_BYTES`` allows."""
    if vectors.count == 0 or not k_values:
        empty = np.zeros((0, vectors.width))
        yield from (KMeansFit(empty, empty, np.zeros(0), 0.0) for _ in k_values)
        return
    check_model_size(
        vectors.table,
        max(k_values) * vectors.width,
        f"{max(k_values)} centres of width {vectors.width}",
    )
    sample = _weighted_sample(vectors, max(k_values), seed)
    attempts = []
    for batch in _batch_attempts(
        [(k, start) for k in k_values for start in range(starts)], vectors
    ):
        # Iterating on the sample is far cheaper than a full pass, so use a much tighter tolerance.
        initial_centres = _fit_on_sample(
            sample,
            vectors.width,
            batch,
            max(k_values),
            max_iterations,
            seed,
            tolerance / 20,
        )
        for attempt in _run_distributed_lloyd(
            vectors, initial_centres, max_iterations, tolerance
        ):
            attempts.append(attempt)
            if len(attempts) == starts:
                yield min(attempts, key=lambda candidate: candidate.cost)
                attempts = []


def _batch_attempts(
    attempts: list[tuple[int, int]], vectors: Vectors
) -> Iterator[list[tuple[int, int]]]:
    max_centres = MODEL_BYTES.of(vectors.table) // (8 * vectors.width)
    batch = []
    for attempt in attempts:
        if sum(k for k, _ in (*batch, attempt)) > max_centres:
            yield batch
            batch = []
        batch.append(attempt)
    yield batch


def _run_distributed_lloyd(
    vectors: Vectors,
    initial_centres: list[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm on the full dataset for all fits at once, until convergence or ``max_iterations``."""
    active = dict(enumerate(initial_centres))
    fits = {}
    for iteration in range(1, max_iterations + 1):
        broadcast_centres = vectors.table.sparkSession.sparkContext.broadcast(
            list(active.values())
        )

        def compute_partial_sums(block: Block, broadcast_centres=broadcast_centres):
            sizes = []
            for centres in broadcast_centres.value:
                labels = _nearest_centre(block, centres)
                sizes.append(np.bincount(labels, minlength=len(centres)))
                yield group_sums(block, labels, len(centres))
            yield np.concatenate([*sizes, [squared_norms(block).sum()]])

        ends = np.cumsum([len(centres) for centres in active.values()])
        shapes = [*(centres.shape for centres in active.values()), (ends[-1] + 1,)]
        # Per fit, a vector updates only its own entries in one sum, plus at most one size and the sum of squares.
        *sums, stats = vectors.sum(
            compute_partial_sums,
            shapes,
            filled=len(active) * (vectors.cells + 2 * vectors.count),
        )
        broadcast_centres.destroy()
        *all_sizes, (sum_squares,) = np.split(stats, ends)
        for (attempt, centres), cluster_sums, sizes in zip(
            list(active.items()), sums, all_sizes, strict=True
        ):
            means, cost, gain = _update_centres(
                centres, cluster_sums, sizes, sum_squares
            )
            fits[attempt] = KMeansFit(centres, means, sizes, cost)
            if gain <= tolerance * cost + 1e-12 * sum_squares:
                del active[attempt]
            else:
                active[attempt] = means.astype(centres.dtype)
        log.info(
            "k-means pass %d: %d of %d fits still moving",
            iteration,
            len(active),
            len(initial_centres),
        )
        if not active:
            break
    return [fits[attempt] for attempt in range(len(initial_centres))]


def _weighted_sample(vectors: Vectors, k: int, seed: int) -> DataFrame:
    """Sample one to three times ``SEED_ROWS`` vectors per centre, each with an inverse-probability ``weight``.

    A vector's sampling probability is the maximum of three terms: a uniform term, one proportional to its
    squared distance from the nearest candidate, and one that samples every candidate's cluster equally.
    """
    sample_size = SEED_ROWS.of(vectors.table) * k
    if vectors.count <= sample_size:
        return vectors.table.withColumn("weight", lit(1.0))
    keys = vectors.table.drop(*VECTOR_COLUMNS).columns
    assigned = unassigned = vectors.table.withColumns(
        {"cell": lit(-1), "gap": lit(1.0)}
    )
    candidates = []
    for iteration in range(SEEDING_PASSES):
        sampling_order = [
            exponential(*keys, seed=seed + 1 + iteration)
            / greatest("gap", lit(1e-100)),
            *keys,
        ]
        candidates.append(
            assigned.orderBy(*sampling_order)
            .limit(2 * k)
            .select(*vectors.table.columns)
            .toArrow()
        )
        # Recompute distances to the few earlier candidates, since persisting them would copy all vectors.
        assigned = _update_nearest_candidates(
            unassigned,
            pa.concat_tables(candidates, promote_options="permissive"),
            0,
            vectors.width,
        )
    cell_stats = (
        assigned.groupBy("cell")
        .agg(count("*").alias("rows"), F.sum("gap").alias("cost"))
        .toArrow()
    )
    cell_probs = np.bincount(
        cell_stats["cell"], 1 / (len(cell_stats) * cell_stats["rows"].to_numpy())
    )
    cost_prob = col("gap") / (cell_stats["cost"].to_numpy().sum() or 1.0)
    probability = least(
        lit(1.0),
        sample_size
        * greatest(lit(1 / vectors.count), cost_prob, get(lit(cell_probs), "cell")),
    )
    sample = assigned.withColumn("weight", 1 / probability).filter(
        uniform(*keys, seed=seed) * col("weight") <= 1
    )
    return checkpoint(sample.drop("cell", "gap"))


def _update_nearest_candidates(
    df: DataFrame, candidates: pa.Table, start_index: int, width: int
) -> DataFrame:
    """Update each row's nearest candidate (``cell``) and its squared distance to that candidate (``gap``).

    Distances are computed only for the new ``candidates``, numbered from ``start_index``. Ties go to the earliest.
    """
    centres = arrow_to_block(candidates, width)
    block_rows = BLOCK_ROWS.of(df)

    def update_chunk(chunk: pa.Table):
        for rows in iter_slices(chunk, block_rows):
            distances = squared_distances(arrow_to_block(rows, width), centres).round(
                12
            )
            cells = rows["cell"].to_numpy()
            old_distances = rows["gap"].to_numpy()
            new_distances = distances.min(axis=1)
            needs_update = (cells < 0) | (new_distances < old_distances)
            cells = np.where(
                needs_update, start_index + distances.argmin(axis=1), cells
            ).astype(np.int32)
            yield columns_except(rows) | {
                "cell": cells,
                "gap": np.where(needs_update, new_distances, old_distances),
            }

    return map_chunks(df, update_chunk, schema_ddl(df))


def _fit_on_sample(
    sample: DataFrame,
    width: int,
    attempts: list[tuple[int, int]],
    max_k: int,
    max_iterations: int,
    seed: int,
    tolerance: float,
) -> list[np.ndarray]:
    """Compute initial centres for each ``(k, start)``, spreading attempts over tasks that each get the full sample."""
    n_tasks = min(len(attempts), sample.sparkSession.sparkContext.defaultParallelism)
    # Low-dimensional data can have distances at very different scales, which float32 cannot resolve.
    dtype = np.float32 if width > 64 else np.float64
    sort_keys = [
        (column, "ascending") for column in sample.drop(*VECTOR_COLUMNS).columns
    ]
    # Group attempts by start so they can reuse its initialization, and interleave small and large k to balance load.
    by_start = sorted(
        enumerate(attempts), key=lambda entry: (entry[1][1], entry[1][0] % n_tasks)
    )

    def fit_partition(batches):
        batch_list = list(batches)
        if not batch_list:
            return
        rows = pa.Table.from_batches(batch_list).sort_by(sort_keys)
        block = arrow_to_block(rows, width)
        weights = rows["weight"].to_numpy().astype(dtype)
        task = rows["task"][0].as_py()
        centres_by_start = {}
        for attempt, (k, start) in by_start[
            task * len(attempts) // n_tasks : (task + 1) * len(attempts) // n_tasks
        ]:
            if start not in centres_by_start:
                centres_by_start[start] = init_kmeans_plus_plus(
                    block, weights, max_k, np.random.default_rng([seed, start])
                )
            centres = run_local_lloyd(
                block, weights, centres_by_start[start][:k], max_iterations, tolerance
            )
            yield pa.record_batch(
                {"attempt": [attempt], "centres": [centres.astype(dtype).tobytes()]}
            )

    cast_sample = (
        sample.withColumn("values", col("values").cast("array<float>"))
        if dtype is np.float32
        else sample
    )
    replicated = cast_sample.withColumn(
        "task", expr(f"explode(sequence(0, {n_tasks - 1}))")
    ).repartitionById(n_tasks, "task")
    results = (
        replicated.mapInArrow(fit_partition, "attempt bigint, centres binary")
        .toArrow()
        .to_pylist()
    )
    results.sort(key=lambda row: row["attempt"])
    return [np.frombuffer(row["centres"], dtype).reshape(-1, width) for row in results]


def init_kmeans_plus_plus(
    block: Block, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick centres with greedy k-means++: sample a few distant rows per step and keep the one that minimizes cost."""
    sq_norms = squared_norms(block)
    chosen = [rng.integers(len(block))]
    min_distances = (
        _partial_squared_distances(block, to_dense(block[chosen]))[:, 0] + sq_norms
    )
    noise_floor = 16 * np.finfo(block.dtype).eps * sq_norms
    while (
        len(chosen) < k
        and (
            costs := np.where(
                min_distances > noise_floor, weights * min_distances, 0
            ).astype(float)
        ).any()
    ):
        candidates = rng.choice(len(block), 2 + int(math.log(k)), p=costs / costs.sum())
        new_distances = np.minimum(
            _partial_squared_distances(block, to_dense(block[candidates])).T + sq_norms,
            min_distances,
        )
        best = (new_distances @ weights).argmin()
        chosen.append(candidates[best])
        min_distances = new_distances[best]
    return to_dense(block[chosen])


def run_local_lloyd(
    block: Block,
    weights: np.ndarray,
    centres: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Run Lloyd's algorithm on one weighted block, recomputing distances only for centres that moved."""
    sum_squares = float(weights @ squared_norms(block))
    partial_distances = _partial_squared_distances(block, centres)
    for _ in range(max_iterations):
        labels = partial_distances.argmin(axis=1)
        sizes = np.bincount(labels, weights, len(centres))
        means, cost, gain = _update_centres(
            centres,
            group_sums(block, labels, len(centres), weights),
            sizes,
            sum_squares,
        )
        means = means.astype(centres.dtype)
        moved = (means != centres).any(axis=1)
        centres = means
        if gain <= tolerance * cost or not moved.any():
            break
        partial_distances[:, moved] = _partial_squared_distances(block, centres[moved])
    return centres


def _update_centres(
    centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray, sum_squares: float
) -> tuple[np.ndarray, float, float]:
    """Return the cluster means, the within-cluster sum of squares, and the cost reduction from the update."""
    means = sums / np.where(sizes > 0, sizes, 1)[:, None]
    means[sizes == 0] = centres[sizes == 0]
    return (
        means,
        max(0.0, float(sum_squares - sizes @ squared_norms(means))),
        float(sizes @ squared_norms(means - centres)),
    )


def _partial_squared_distances(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to each centre, minus the row's squared norm."""
    partial_distances = block @ np.multiply(centres.T, -2, dtype=block.dtype, order="C")
    partial_distances += np.einsum("ij,ij->i", centres, centres, dtype=block.dtype)
    return partial_distances


def _nearest_centre(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre.

    Near-ties go to the lowest index, so identical vectors get the same label regardless of their position.
    """
    partial_distances = _partial_squared_distances(block, centres)
    bound = partial_distances.min(axis=1) + 1e-12 * squared_norms(block)
    return (partial_distances <= bound[:, None]).argmax(axis=1)


def mark_elbow(curve: DataFrame) -> DataFrame:
    """Add ``delta`` and ``is_chosen`` to the small ``k, wcss`` table produced by a sweep.

    Choose the largest k whose cost drop exceeds the mean drop by over one standard deviation, else the smallest k.
    """
    elbow_expr = "coalesce(max(IF(is_steep, k, NULL)) OVER (), min(k) OVER ())"
    return (
        curve.selectExpr("k", "wcss", "wcss - lag(wcss) OVER (ORDER BY k) AS delta")
        .selectExpr(
            "*", "delta < avg(delta) OVER () - stddev_pop(delta) OVER () AS is_steep"
        )
        .selectExpr("k", "wcss", "delta", f"k = {elbow_expr} AS is_chosen")
    )
