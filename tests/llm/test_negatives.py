import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from earshot.errors import InputError
from earshot.llm import jobs, negatives
from earshot.llm.negatives import MAX_SCORE, ColumnBlock, mine_hard_negatives
from tests.llm.samples import make_dataframe, with_conflicting_columns
from tests.support import tables


def brute_force_triplets(rows: list[tuple], anchor_interval: int) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for i, (anchor, query, label) in enumerate(valid_rows):
        if anchor % anchor_interval:
            continue
        candidates = valid_rows[:i] + valid_rows[i + 1 :]
        scored = [
            (sum(a * b for a, b in zip(query, vector)), vec_id, other)
            for vec_id, vector, other in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, positive, _ in [row for row in scored if row[2] == label][:5]:
            neg_rows = [
                row
                for row in scored
                if row[2] != label and 80 * pos_score <= 100 * row[0] <= 100 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(neg_rows[:5], 1)
            ]
    return sorted(triplets)


def make_edge_case_embeddings() -> list[tuple]:
    """Return quantized vectors with many ties, a third of them identical, plus invalid and edge-case rows."""
    rng = np.random.default_rng(0)
    rows = [
        (n - 30, (rng.integers(-3, 4, 12) / 200).tolist(), int(rng.integers(3)))
        for n in range(200)
    ]
    duplicates = [(200 + n, rows[0][1], n % 3) for n in range(100)]
    invalid_rows = [
        (400, None, 1),
        (410, [1.0], None),
        (None, [1.0], 1),
        (None, None, None),
    ]
    invalid_rows += [
        (420, [1.0, value], 1) for value in (None, math.nan, math.inf, -math.inf)
    ]
    edge_cases = [
        (430, [], 1),
        (440, [0.0] * 12, 2),
        (450, [0.01], 0),
        (460, [0.01] * 30, 0),
        (470, rows[5][1], 99),
    ]
    return (
        rows
        + duplicates
        + invalid_rows
        + edge_cases
        + [rows[10], rows[11], (0, rows[3][1], 1)]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    vectors=arrays(np.int64, (30, 13), elements=st.integers(-4, 4)),
    query=arrays(np.int64, 13, elements=st.integers(-9, 9)),
    eligible=arrays(bool, 30),
    windows=st.lists(st.tuples(st.integers(-80, 20), st.integers(-20, 80)), max_size=3),
)
def test_pruning_preserves_top_k_per_score_window(vectors, query, eligible, windows):
    scores, windows = vectors @ query, [*windows, (-MAX_SCORE, MAX_SCORE)]
    ranked = [row for row in np.argsort(-scores, kind="stable") if eligible[row]]
    expected = [
        (window, row, scores[row])
        for window, (low, high) in enumerate(windows)
        for row in [row for row in ranked if low <= scores[row] <= high][:3]
    ]
    assert ColumnBlock(vectors).best(query, eligible, windows, 3) == expected


def test_pruning_skips_low_magnitude_dimensions_for_most_rows():
    vectors = (
        np.random.default_rng(1).normal(size=(5000, 64)) * 200 / np.arange(1, 65)
    ).astype(np.int64)
    block = ColumnBlock(vectors)
    actual = block.best(vectors[0], np.ones(5000, bool), [(-MAX_SCORE, MAX_SCORE)], 5)
    assert [row for _, row, _ in actual] == np.argsort(
        -vectors @ vectors[0], kind="stable"
    )[:5].tolist()
    assert block.cells_read < 0.52 * vectors.size


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_triplets(tables.read_rows(medium_dir, "embeddings"), 100)
    assert (
        expected
        and sorted(map(tuple, jobs.hard_negatives(spark, medium_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("limits", [{}, tables.TIGHT_LIMITS])
def test_blocked_and_tiled_plans_match_brute_force_on_edge_cases(
    spark, monkeypatch, limits
):
    monkeypatch.setattr(negatives, "BLOCK_CELLS", 200)
    embeddings = with_conflicting_columns(
        make_dataframe(spark, make_edge_case_embeddings(), "embeddings")
    ).repartition(3)
    with tables.settings(spark, limits):
        actual = mine_hard_negatives(embeddings, col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, actual)) == brute_force_triplets(
        make_edge_case_embeddings(), 10
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(InputError, match="overflow"):
        mine_hard_negatives(
            make_dataframe(spark, [(0, [1e9, 1.0], 1)], "embeddings"), lit(True)
        )
