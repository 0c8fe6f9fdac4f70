"""Mine hard negatives for contrastive training with columnar branch-and-bound search (BOND; de Vries et al., 2002).

A hard negative has a different label from the anchor and scores close to a positive, but no higher: rows that
outscore the positive are too often mislabeled. Components are quantized to integers, so scores and ties are exact.

Each block of vectors is stored column-major and scanned in descending order of the anchor's component magnitudes.
The minimum and maximum of each unscanned dimension bound its contribution to the score. After each batch of
dimensions, rows that can no longer reach the top k of any score window are pruned from the candidate bitmap.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from earshot.errors import InputError
from earshot.operators.linalg.vectors import Columns, compare
from earshot.operators.windows import top_n_per_group
from earshot.runtime import materialize

POSITIVES = 5
NEGATIVES = 5
# Minimum ratio of a negative's score to its positive's score.
MIN_SHARE = 0.8
QUANTIZATION_SCALE = 256

BLOCK_CELLS = 1 << 20
MIN_SCAN_DIMENSIONS = 4
# Maximum absolute score, chosen so that a score plus its bounds fits in 64 bits.
MAX_SCORE = 1 << 61

Window = tuple[int, int]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = POSITIVES,
    num_negatives: int = NEGATIVES,
    min_score_ratio: float = MIN_SHARE,
    steps_per_unit: int = QUANTIZATION_SCALE,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from a table of ``vec_id, embedding, label``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each component x is quantized to ``floor(steps_per_unit * x)``, and scores are inner products with the anchor. An
    anchor's positives are the top-scoring other rows with its label. Each positive is paired with the top-scoring rows
    of other labels that score between ``min_score_ratio`` times its score and its full score, so a positive scoring
    below zero gets no negatives. Ties are broken by the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate rows are treated as separate rows, and other columns are used only by ``is_anchor``.
    """
    valid_df = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        col("label").cast("bigint").alias("label"),
        col("embedding").cast("array<double>").alias("values"),
        is_anchor.alias("is_anchor"),
    ).filter(
        "id IS NOT NULL AND label IS NOT NULL AND forall(values, x -> abs(x) < double('inf'))"
    )
    quantized_df = valid_df.withColumn(
        "values", expr(f"transform(values, x -> floor({steps_per_unit} * x))")
    )
    # The surrogate key distinguishes duplicate rows. Materialize it immediately so that a retry cannot change it.
    keyed_df = materialize(
        quantized_df.withColumn("serial", monotonically_increasing_id())
    )
    rows = keyed_df.drop("is_anchor")
    anchors = keyed_df.filter("is_anchor").drop("is_anchor")
    block_rows = max(1, BLOCK_CELLS // _validate_dimension(rows))
    ratio = Fraction(min_score_ratio).limit_denominator(1_000_000)

    def get_positive_criteria(
        block: dict, anchor: dict
    ) -> tuple[np.ndarray, list[Window]]:
        return block["serial"] != anchor["serial"], [(-MAX_SCORE, MAX_SCORE)]

    def get_negative_criteria(
        block: dict, anchor: dict
    ) -> tuple[np.ndarray, list[Window]]:
        windows = [
            (-(-score * ratio.numerator // ratio.denominator), score)
            for score in anchor["scores"]
        ]
        return block["label"] != anchor["label"], windows

    inputs_by_label = (df.withColumn("run", col("label")) for df in (rows, anchors))
    positives = _search_top_k(
        *inputs_by_label, get_positive_criteria, num_positives, block_rows
    )
    positives = materialize(
        positives.selectExpr(
            "serial",
            "rank - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    scores = expr("sort_array(collect_list(positive_score), false) AS scores")
    scored_anchors = materialize(
        anchors.join(positives.groupBy("serial").agg(scores), "serial")
    )
    return (
        _search_top_k(
            rows, scored_anchors, get_negative_criteria, num_negatives, block_rows
        )
        .join(positives, ["serial", "window"])
        .withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def _validate_dimension(rows: DataFrame) -> int:
    max_abs_expr = (
        "max(greatest(double(array_max(values)), -double(array_min(values))))"
    )
    dimension, max_abs = rows.selectExpr("max(size(values))", max_abs_expr).first()
    if dimension and dimension * max_abs**2 > MAX_SCORE:
        raise InputError(
            f"Components of up to {max_abs:.3g} steps overflow the scores; use fewer steps per unit."
        )
    return dimension or 1


def _search_top_k(
    rows: DataFrame,
    anchors: DataFrame,
    wanted: Callable[[dict, dict], tuple[np.ndarray, list[Window]]],
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score window as ``serial, anchor_id, window, id, score, rank``.

    ``wanted`` takes a block and an anchor and returns a mask of eligible rows and the anchor's score windows.
    """

    def scan_block(block: pa.Table, anchor_batch: pa.Table) -> Columns:
        block = block.sort_by("id")
        column_block = ColumnBlock(_padded(block["values"]))
        keys = {name: block[name].to_numpy() for name in ("id", "serial", "label")}
        matches = [
            (anchor["serial"], anchor["id"], window, keys["id"][row], score)
            for anchor, query in zip(
                anchor_batch.drop_columns("values").to_pylist(),
                _padded(anchor_batch["values"]),
            )
            for window, row, score in column_block.best(query, *wanted(keys, anchor), k)
        ]
        return dict(
            zip(
                output_cols,
                np.array(matches, np.int64).reshape(-1, len(output_cols)).T.copy(),
                strict=True,
            )
        )

    output_cols = ("serial", "anchor_id", "window", "id", "score")
    candidates = compare(
        rows,
        anchors,
        scan_block,
        ", ".join(f"{name} bigint" for name in output_cols),
        block_rows,
    )
    return top_n_per_group(candidates, ["serial", "window"], [desc("score"), "id"], k)


def _padded(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


class ColumnBlock:
    """Column-major vectors with min/max statistics per dimension. ``cells_read`` counts the cells scanned."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.ranges = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
        self.cells_read = 0

    def best(
        self, query: np.ndarray, eligible: np.ndarray, windows: list[Window], k: int
    ) -> list[tuple]:
        """Return ``(window, row, score)`` for the top ``k`` ``eligible`` rows per window; ties go to earlier rows."""
        query = query[: len(self.columns)]
        scan_order = np.argsort(-np.abs(query), kind="stable")[
            : np.count_nonzero(query)
        ]
        bounds = np.sort(self.ranges[:, scan_order] * query[scan_order], axis=0)
        bitmap = eligible.copy()
        partial_scores = np.zeros(len(eligible), np.int64)
        num_scanned = 0
        rows = np.flatnonzero(bitmap)
        while num_scanned < len(scan_order) and len(rows):
            dimensions = scan_order[
                num_scanned : num_scanned
                + max(MIN_SCAN_DIMENSIONS, (len(scan_order) - num_scanned) // 2)
            ]
            self._add(partial_scores, query, dimensions, rows)
            num_scanned += len(dimensions)
            bitmap[rows] = _top_k_candidate_mask(
                partial_scores[rows], *bounds[:, num_scanned:].sum(axis=1), windows, k
            )
            rows = np.flatnonzero(bitmap)

        rows = rows[np.argsort(-partial_scores[rows], kind="stable")]
        scores = partial_scores[rows]
        return [
            (window, row, partial_scores[row])
            for window, (low, high) in enumerate(windows)
            for row in rows[(low <= scores) & (scores <= high)][:k]
        ]

    def _add(
        self,
        partial_scores: np.ndarray,
        query: np.ndarray,
        dimensions: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Accumulate partial scores. While many candidates remain, a full column scan is faster than indexing."""
        if 3 * len(rows) > len(partial_scores):
            rows = slice(None)
            cells = self.columns[dimensions]
        else:
            cells = self.columns[dimensions[:, None], rows]
        partial_scores[rows] += np.einsum("d,dr->r", query[dimensions], cells)
        self.cells_read += cells.size


def _top_k_candidate_mask(
    partial_scores: np.ndarray, least: int, most: int, windows: list[Window], k: int
) -> np.ndarray:
    """Flag the partial scores that can reach a window's top ``k`` if each gains between ``least`` and ``most``."""
    is_candidate = np.zeros(len(partial_scores), bool)
    for low, high in windows:
        if most - least <= high - low:
            guaranteed_in_window = partial_scores[
                (partial_scores >= low - least) & (partial_scores <= high - most)
            ]
            if len(guaranteed_in_window) >= k:
                low = np.partition(guaranteed_in_window, -k)[-k] + least
        is_candidate |= (partial_scores >= low - most) & (
            partial_scores <= high - least
        )
    return is_candidate
