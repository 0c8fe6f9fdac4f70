"""How well labels fit vectors.

Every measure takes a table ``run, id, label`` with vectors. A run is one labelling, so a sweep scores all
its labellings in the same jobs.
"""

import logging
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, stddev

from earshot.functions.draws import SEED, uniform
from earshot.limits import BLOCK_ROWS
from earshot.operators.joins import fits_broadcast, lookup, union_by_name
from earshot.operators.linalg.blocks import (
    Block,
    inner_products,
    paired_dot_products,
    scale_rows,
    squared_distances,
    squared_norms,
)
from earshot.operators.linalg.vectors import (
    Columns,
    Vectors,
    arrow_to_block,
    compare,
    map_chunks,
    average_vectors_by_key,
    split_by_run,
    vector_columns,
)
from earshot.runtime import checkpoint, materialize, task_count

log = logging.getLogger(__name__)

NEGLIGIBLE_DISTANCE = 1e-6
SILHOUETTE_ERROR = 0.005
# The Euclidean estimate stops when the allowed error is this many standard errors.
STANDARD_ERRORS = 4


def labelled(vectors: Vectors, labels: DataFrame | None = None) -> DataFrame:
    """The vectors that have a label, either their own ``label`` or one from ``id, label`` (and perhaps ``run``)."""
    rows = (
        vectors.table
        if labels is None
        else lookup(vectors.table.drop("label"), labels, ["id"])
    )
    rows = rows if "run" in rows.columns else rows.withColumn("run", lit(0))
    return rows.filter("label IS NOT NULL").selectExpr(
        "int(run) AS run", "id", "bigint(label) AS label", *vector_columns(rows)
    )


def l2_normalize(vectors: Vectors) -> Vectors:
    """Scale vectors to length 1, as the cosine measures expect; zero vectors stay as they are."""
    return vectors.map(
        lambda block: scale_rows(
            block, 1 / np.sqrt(np.maximum(squared_norms(block), 1e-24))
        )
    )


def label_counts(rows: DataFrame) -> DataFrame:
    """One row: ``n_contexts`` and ``n_labels`` of a single run."""
    return rows.selectExpr(
        "count(*) AS n_contexts", "count(DISTINCT label) AS n_labels"
    )


def _compute_centres(rows: DataFrame, width: int) -> DataFrame:
    return checkpoint(average_vectors_by_key(rows, ["run", "label"], width))


def _same_label(left: pa.Table, right: pa.Table) -> np.ndarray:
    return left["label"].to_numpy()[:, None] == right["label"].to_numpy()


def _match_own_centres(
    points: pa.Table, centres: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the points whose label has one of these centres of their run, and of that centre."""
    centre = pc.index_in(points["label"], centres["label"]).fill_null(-1).to_numpy()
    return np.flatnonzero(centre >= 0), centre[centre >= 0]


def _with_own_centre(
    rows: DataFrame,
    centres: DataFrame,
    summarise: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``compare``, but a point is only sure to meet its own centre, so each is handled once."""

    def meet(points: pa.Table, by_run: dict[int, pa.Table]) -> Iterator[Columns]:
        return (
            summarise(some_points, by_run[run])
            for run, some_points in split_by_run(points).items()
        )

    def in_lot(points: pa.Table, some_centres: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [*map(pa.table, meet(points, split_by_run(some_centres)))] or [pa.table({})]
        )

    if fits_broadcast(centres):
        shared = rows.sparkSession.sparkContext.broadcast(
            split_by_run(centres.toArrow())
        )
        return map_chunks(rows, lambda chunk: meet(chunk, shared.value), schema)

    # A label with more points than a lot should have is cut into parts, each with a copy of the centre.
    lot_rows = 4 * BLOCK_ROWS.of(rows)
    lots = math.ceil(centres.agg(F.sum("size")).first()[0] / lot_rows)
    parts = f"ceil(size / {lot_rows})"
    sized = lookup(rows, centres.select("run", "label", "size"), ["run", "label"])
    points = sized.withColumn("part", expr(f"pmod(xxhash64(id), {parts})"))
    copies = centres.toDF(*centres.columns).withColumn(
        "part", expr(f"explode(sequence(0L, {parts} - 1))")
    )
    lot = expr(f"pmod(xxhash64(run, label, part), {lots})")
    points, copies = (
        side.withColumn("lot", lot).groupBy("lot") for side in (points, copies)
    )
    return points.cogroup(copies).applyInArrow(in_lot, schema)


def cosine_silhouettes(rows: DataFrame, width: int) -> DataFrame:
    """``run, id, label, silhouette`` for unit vectors, exactly; a run with a single label has no rows.

    The mean cosine to a label's vectors is the dot product with their mean, so vectors are compared with
    labels and never with each other.
    """

    def summarise(points: pa.Table, centres: pa.Table) -> Columns:
        block, (member, centre) = arrow_to_block(points, width), _match_own_centres(
            points, centres
        )
        similarity, (size, to_own) = inner_products(
            block, arrow_to_block(centres, width)
        ), np.zeros((2, len(points)))
        size[member], to_own[member] = (
            centres["size"].to_numpy()[centre],
            similarity[member, centre],
        )
        similarity[member, centre] = -np.inf
        to_others = (size * to_own - squared_norms(block)) / np.maximum(size - 1, 1)
        return {
            **{name: points[name] for name in ("run", "id", "label")},
            "a": pa.array(np.maximum(1 - to_others, 0), mask=size < 2),
            "b": np.maximum(1 - similarity.max(axis=1), 0),
        }

    return (
        compare(
            rows,
            _compute_centres(rows, width),
            summarise,
            "run int, id bigint, label bigint, a double, b double",
        )
        .groupBy("run", "id", "label")
        .agg(F.min("a").alias("a"), F.min("b").alias("b"))
        .filter("b < double('inf')")
        .selectExpr(
            "run",
            "id",
            "label",
            "IF(abs(b - a) >= 1e-9, (b - a) / greatest(a, b), 0D) AS silhouette",
        )
    )


def _cluster_dispersion(rows: DataFrame, centres: DataFrame, width: int) -> DataFrame:
    """``run, label, n_contexts`` with the mean distance (``scatter``) and cosine (``compactness``) to the centre."""

    def summarise(points: pa.Table, some_centres: pa.Table) -> Columns:
        member, centre = _match_own_centres(points, some_centres)
        block = arrow_to_block(points, width)[member]
        means = arrow_to_block(some_centres, width)
        product = paired_dot_products(block, means, centre)
        lengths = squared_norms(block)
        centre_lengths = squared_norms(means)[centre]
        distance = np.sqrt(np.maximum(lengths + centre_lengths - 2 * product, 0))
        return {
            "run": points["run"].take(member),
            "label": points["label"].take(member),
            "distance": np.where(distance < NEGLIGIBLE_DISTANCE, 0, distance),
            "cosine": product / np.sqrt(np.maximum(lengths * centre_lengths, 1e-48)),
        }

    return (
        _with_own_centre(
            rows,
            centres,
            summarise,
            "run int, label bigint, distance double, cosine double",
        )
        .groupBy("run", "label")
        .agg(
            count("*").alias("n_contexts"),
            avg("distance").alias("scatter"),
            avg("cosine").alias("compactness"),
        )
    )


def compactness(rows: DataFrame, width: int) -> DataFrame:
    """``run, label, n_contexts, compactness``: the mean cosine of a label's vectors to their centre."""
    return _cluster_dispersion(rows, _compute_centres(rows, width), width).drop(
        "scatter"
    )


def davies_bouldin(rows: DataFrame, width: int) -> DataFrame:
    """``run, label, n_contexts, scatter, worst_ratio``. The index is the mean ``worst_ratio`` of a run."""
    centres = _compute_centres(rows, width)
    spread = materialize(_cluster_dispersion(rows, centres, width).drop("compactness"))
    measured = checkpoint(centres.join(spread, ["run", "label"], "left"))

    def summarise(left: pa.Table, right: pa.Table) -> Columns:
        distance = np.sqrt(
            squared_distances(arrow_to_block(left, width), arrow_to_block(right, width))
        )
        scatter = left["scatter"].to_numpy()[:, None] + right["scatter"].to_numpy()
        ratio = scatter / np.where(distance < NEGLIGIBLE_DISTANCE, np.inf, distance)
        worst = np.where(_same_label(left, right), -1, ratio).max(axis=1)
        return {
            "run": left["run"],
            "label": left["label"],
            "ratio": pa.array(worst, mask=worst < 0),
        }

    ratios = compare(
        measured, measured, summarise, "run int, label bigint, ratio double"
    )
    return spread.join(
        ratios.groupBy("run", "label").agg(F.max("ratio").alias("worst_ratio")),
        ["run", "label"],
    )


def euclidean_silhouette(
    rows: DataFrame, width: int, error: float = SILHOUETTE_ERROR, seed: int = SEED
) -> DataFrame:
    """``run, silhouette``: the mean silhouette under plain Euclidean distance, to within ``error``.

    This distance has no shortcut through means, so the exact figure is quadratic. Instead, batches of
    random probes get their exact scores against all vectors, until the standard error of their mean is
    small enough or every vector has been a probe. The number of probes depends on the spread of the
    scores and not on the size of the data. Runs with a single label have no row.
    """
    sizes = materialize(rows.groupBy("run", "label").agg(count("*").alias("size")))
    runs = (
        sizes.groupBy("run")
        .agg(F.sum("size").alias("vectors"), count("*").alias("labels"))
        .collect()
    )
    populations = {row.run: row.vectors for row in runs}
    tasks = task_count(rows, sum(populations.values()), least=1000, most=100_000)
    sized = lookup(
        rows, sizes, ["run", "label"], dimension_rows=sum(row.labels for row in runs)
    )
    points = checkpoint(
        sized.repartitionByRange(tasks, "run", "label", "id").sortWithinPartitions(
            "run", "label"
        )
    )

    share = min(1.0, BLOCK_ROWS.of(rows) / max(populations.values(), default=1))
    scored, unsettled, drawn = [], list(populations), 0.0
    while True:
        draw = uniform("id", seed=seed)
        open_points = points.filter(col("run").isin(unsettled))
        probes = open_points.filter((draw > drawn) & (draw <= drawn + share))
        scored.append(_sample_silhouettes(open_points, probes, width))
        drawn += share
        estimate = (
            union_by_name(scored)
            .groupBy("run")
            .agg(avg("score").alias("silhouette"), stddev("score"), count("*"))
        )
        unsettled = [
            run
            for run, _, spread, n in (estimate.collect() if drawn < 1 else [])
            if spread is None
            or STANDARD_ERRORS * spread * ((1 - n / populations[run]) / n) ** 0.5
            > error
        ]
        log.info(
            "silhouette: probed %.1f%% of the vectors, %d runs unsettled",
            100 * min(drawn, 1),
            len(unsettled),
        )
        if not unsettled:
            return estimate.select("run", "silhouette")


def _sample_silhouettes(points: DataFrame, probes: DataFrame, width: int) -> DataFrame:
    """``run, score``: the exact silhouette of each probe. ``points`` are sorted by label and know its ``size``."""
    labels_by_run = expr("map_from_entries(collect_list(struct(run, label))) AS labels")
    vector = (F.first(name).alias(name) for name in vector_columns(probes))
    listed = probes.groupBy("id").agg(labels_by_run, *vector).toArrow()
    by_run = {}
    for position, labels in enumerate(listed["labels"].to_pylist()):
        for run, label in labels:
            by_run.setdefault(run, []).append((position, label))
    context = points.sparkSession.sparkContext
    shared = context.broadcast(
        (
            listed.drop_columns("labels"),
            {run: np.array(own).T for run, own in by_run.items()},
        )
    )
    step = max(1, BLOCK_ROWS.of(points) // 8)

    def work(chunk: pa.Table) -> Iterator[Columns]:
        vectors, own_labels = shared.value
        for run, rows in split_by_run(chunk).items():
            if run in own_labels:
                positions, probe_labels = own_labels[run]
                block = arrow_to_block(vectors, width)[positions]
                labels = rows["label"].to_numpy()
                borders = [
                    *np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))[::step],
                    len(rows),
                ]
                for start, stop in pairwise(borders):
                    yield _distance_sums(
                        rows[start:stop], block, probe_labels, width, step
                    )

    schema = (
        "run int, probe bigint, label bigint, size bigint, is_own boolean, total double"
    )
    scores = materialize(
        map_chunks(points, work, schema)
        .groupBy("run", "probe", "label", "size", "is_own")
        .agg(F.sum("total").alias("total"))
        .groupBy("run", "probe")
        .agg(
            expr("min(try_divide(total, size - 1)) FILTER (WHERE is_own) AS a"),
            expr("min(total / size) FILTER (WHERE NOT is_own) AS b"),
        )
        .filter("b IS NOT NULL")
        .selectExpr("run", "coalesce(try_divide(b - a, greatest(a, b)), 0D) AS score")
    )
    shared.destroy()
    return scores


def _distance_sums(
    rows: pa.Table, probes: Block, probe_labels: np.ndarray, width: int, step: int
) -> Columns:
    """Each probe's summed distance to the labels among ``rows``, which are measured ``step`` at a time.

    Of the labels that lie wholly in these rows, only the probe's own and the nearest other can matter.
    """
    labels, first, groups, present = np.unique(
        rows["label"].to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    sizes = rows["size"].to_numpy()[first]
    totals = np.zeros((len(labels), len(probes)))
    for start in range(0, len(rows), step):
        distances = squared_distances(
            arrow_to_block(rows.slice(start, step), width), probes
        )
        distances[distances < NEGLIGIBLE_DISTANCE**2] = 0
        met = np.unique(groups[start : start + step])
        totals[met] += (met[:, None] == groups[start : start + step]) @ np.sqrt(
            distances, out=distances
        )
    is_own = labels[:, None] == probe_labels
    needed = is_own | (present < sizes)[:, None]
    needed[
        np.where(needed, np.inf, totals / sizes[:, None]).argmin(axis=0),
        np.arange(len(probes)),
    ] = True
    label, probe = np.nonzero(needed)
    return {
        "run": np.full(len(probe), rows["run"][0].as_py(), np.int32),
        "probe": probe,
        "label": labels[label],
        "size": sizes[label],
        "is_own": is_own[label, probe],
        "total": totals[label, probe],
    }
