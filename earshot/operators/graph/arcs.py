"""Select the top-k arcs from a similarity matrix block within a task."""

import numpy as np

from earshot.operators.linalg.vectors import Columns

ARC_SCHEMA = "src bigint, dst bigint, similarity double"
# Similarities are compared to nine decimal places, so bounds are relaxed by slightly more than 1e-9.
SIMILARITY_TOLERANCE = 2e-9

Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_arcs(
    similarities: np.ndarray,
    src_ids: np.ndarray,
    dst_ids: np.ndarray,
    k: int,
    threshold: float,
    lower_bounds: np.ndarray | None = None,
) -> Arcs:
    """Return each row's top ``k`` arcs above ``threshold`` and the row's lower bound, excluding self-loops."""
    lower_bounds = (
        np.full(len(src_ids), threshold) if lower_bounds is None else lower_bounds
    )
    eligible = similarities > np.maximum(lower_bounds, 0)[:, None]
    if len(dst_ids) > k + 1 and np.count_nonzero(eligible) > 4 * k * len(src_ids):
        eligible &= (
            similarities
            >= np.partition(similarities, -k - 1, axis=1)[:, -k - 1, None]
            - SIMILARITY_TOLERANCE
        )
    rows, columns = np.nonzero(eligible)
    src = src_ids[rows]
    dst = dst_ids[columns]
    similarity = similarities[rows, columns]
    sort_key = np.rint(similarity * 1e9)
    valid = np.flatnonzero((src != dst) & (sort_key > np.rint(threshold * 1e9)))
    order = valid[np.lexsort((dst[valid], -sort_key[valid], rows[valid]))]
    top_k = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return src[top_k], dst[top_k], similarity[top_k]


def arc_columns(arc_batches: list[Arcs]) -> Columns:
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    src, dst, similarity = map(np.concatenate, zip(empty, *arc_batches, strict=True))
    return {"src": src, "dst": dst, "similarity": similarity}
