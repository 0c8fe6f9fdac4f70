"""Check per-task aggregation of candidate scores for a large cluster."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from earshot.operators.recommend import lots


@pytest.mark.parametrize("spacing", [1, 2**33, 2**50])
def test_recommendations_are_exact_when_most_single_basket_tracks_are_pruned(
    monkeypatch, spacing
):
    rng = np.random.default_rng(0)
    users = np.arange(60)
    user_items = np.hstack(
        [rng.random((60, 12)) < 0.15, rng.choice(users, 6000) == users[:, None]]
    )
    user_items = rng.permutation(user_items, axis=1)
    depths = rng.integers(1, 25, 60)
    baskets, items = np.nonzero(user_items)
    columns = {
        "basket": baskets,
        "item": items * spacing,
        "depth": depths[baskets],
        "is_guest": baskets < 0,
    }
    monkeypatch.setattr(lots, "spans", Mock(wraps=lots.spans))
    recs = pa.Table.from_batches(
        lots._score_cluster(iter([pa.record_batch(columns)]))
    ).to_pandas()

    overlap = user_items @ user_items.T.astype(int)
    sizes = user_items.sum(axis=1)
    for user, scores in enumerate(
        overlap / (sizes + sizes[:, None] - overlap) @ user_items * ~user_items
    ):
        actual = recs[recs.basket == user]
        n_candidates = np.count_nonzero(scores)
        top_items = np.argsort(-scores.round(9), kind="stable")[
            : min(depths[user], n_candidates)
        ]
        assert list(actual.item) == list(top_items * spacing) and list(
            actual["rank"]
        ) == list(range(1, len(top_items) + 1))
        assert (
            np.allclose(actual.score, scores[top_items])
            and (actual.list_length == n_candidates).all()
        )
    assert (
        sum(call.args[1].sum() for call in lots.spans.call_args_list)
        < ((overlap > 0) @ sizes).sum() / 4
    )
