"""Check collaborative filtering plans for clusters with popular tracks against a dense-matrix reference."""

import numpy as np
import pytest
from earshot.limits import (
    BLOCK_ROWS,
    CLUSTER_ROWS,
    LARGE_PLAYLIST_TRACKS,
    GROUP_ROWS,
    POPULAR_TERM_THRESHOLD,
    PRODUCT_ADVANTAGE,
    SKEW_FACTOR,
)
from earshot.operators.recommend import (
    cohorts,
    collaborative,
    lots,
    products,
    similarity,
)
from earshot.operators.recommend.baskets import Baskets
from earshot.runtime import create_local_dataframe
from tests.support.laws import to_sorted_pandas
from tests.support.tables import settings

UserBaskets = list[np.ndarray]


def entries(spark, clusters: list[UserBaskets], first_user: int = 0):
    rows = [
        (cluster, f"{user}", f"{track:06d}")
        for cluster, users in enumerate(clusters)
        for user, tracks in enumerate(users, first_user)
        for track in tracks
    ]
    return create_local_dataframe(
        spark, rows, "cluster_id long, user_id string, trackname string"
    )


def make_unsplit_baskets(spark, *clusters: UserBaskets) -> Baskets:
    return Baskets.of(entries(spark, clusters), hold_out=False, min_users=1)


def exact_scores(
    users: UserBaskets, query_users: UserBaskets | None = None
) -> np.ndarray:
    """Return the reference score matrix, with one row per query user and one column per track."""
    query_users = users if query_users is None else query_users
    n_tracks = 1 + max(max(tracks) for tracks in [*users, *query_users])
    train, query = (
        np.array([np.bincount(row, minlength=n_tracks) for row in group], float)
        for group in (users, query_users)
    )
    overlap = query @ train.T
    return (
        overlap
        / (query.sum(axis=1)[:, None] + train.sum(axis=1) - overlap)
        @ train
        * (1 - query)
    )


def assert_exact(actual, scores: np.ndarray, top_k: int, first_user: int = 0) -> None:
    actual = actual.assign(user=actual.user_id.astype(int) - first_user).sort_values(
        ["user", "rank"]
    )
    top_tracks = np.argsort(-scores.round(9), kind="stable")[:, :top_k]
    users, positions = np.nonzero(np.take_along_axis(scores, top_tracks, axis=1))
    assert (
        actual.user.tolist() == users.tolist()
        and actual["rank"].tolist() == (positions + 1).tolist()
    )
    assert (
        actual.trackname.astype(int).tolist() == top_tracks[users, positions].tolist()
    )
    assert np.allclose(actual.score, scores[users, top_tracks[users, positions]])
    assert (
        actual.list_length.tolist() == np.count_nonzero(scores, axis=1)[users].tolist()
    )


def make_random_users(
    n_users: int, min_tracks: int, max_tracks: int, seed: int = 0
) -> UserBaskets:
    rng = np.random.default_rng(seed)
    popularity = 1 / np.arange(1, 3001)
    sizes = rng.integers(min_tracks, max_tracks + 1, n_users)
    return [
        rng.choice(3000, size, replace=False, p=popularity / popularity.sum())
        for size in sizes
    ]


def make_users_with_shared_tracks(n_users: int) -> UserBaskets:
    return [
        np.append(np.arange(50), 50 + 5 * user + np.arange(5))
        for user in range(n_users)
    ]


def make_mostly_disjoint_users(seed: int) -> UserBaskets:
    """Generate 100 users with heavily overlapping baskets, followed by 9,900 with disjoint baskets."""
    rng = np.random.default_rng(seed)
    overlapping_users = [
        np.append(np.arange(20), 20 + rng.choice(300, 3, replace=False))
        for _ in range(100)
    ]
    return overlapping_users + [320 + 3 * user + np.arange(3) for user in range(9900)]


def make_users_with_hot_track(n_users: int) -> UserBaskets:
    """Generate baskets that each contain track 0 plus a random set of rare tracks."""
    rng = np.random.default_rng(1)
    return [
        np.append(0, 1 + rng.choice(4000, rng.integers(4, 30), replace=False))
        for _ in range(n_users)
    ]


def assert_near_optimal_scores(actual, cluster: int, scores: np.ndarray) -> None:
    cluster_recs = actual[actual.cluster_id == cluster]
    reference_scores = scores[
        cluster_recs.user_id.astype(int), cluster_recs.trackname.astype(int)
    ]
    assert (0 < cluster_recs.score).all() and (
        cluster_recs.score <= reference_scores + 1e-9
    ).all()
    assert cluster_recs.user_id.nunique() == scores.any(axis=1).sum()
    assert reference_scores.sum() >= 0.9 * np.sort(scores)[:, -10:].sum()


def test_random_subsets_of_popular_tracks_are_scored_without_pair_explosion(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    original_overlaps = similarity.overlaps
    pair_counts = []
    users = [
        np.append(rng.choice(30, 15, replace=False), 30 + rng.integers(2000))
        for _ in range(5000)
    ]

    def overlaps_spy(*args):
        pair_counts.append(original_overlaps(*args).count())
        return original_overlaps(*args)

    for module in (similarity, cohorts, collaborative):
        monkeypatch.setattr(module, "overlaps", overlaps_spy)
    baskets = make_unsplit_baskets(spark, users)
    assert_exact(
        to_sorted_pandas(baskets.named(collaborative.recommend(baskets, 18)), "rank"),
        exact_scores(users),
        18,
    )
    assert 0 < sum(pair_counts) < 5 * len(users)


@pytest.mark.parametrize(
    "holders, advantage",
    [(1000, 0), (20, 0), (20, 10**6)],
    ids=["pairs", "cohorts", "products"],
)
def test_every_plan_scores_guests_without_using_them_as_neighbors(
    spark, monkeypatch, holders, advantage
):
    monkeypatch.setattr(products, "SHELF_BLOCKS", 4)
    users = make_random_users(300, 3, 80)
    guests = [*make_random_users(150, 1, 20, seed=1), np.array([2900, 2901, 5000])]
    baskets = make_unsplit_baskets(spark, users).with_guests(
        entries(spark, [guests, guests], first_user=1000)
    )
    limits = {
        POPULAR_TERM_THRESHOLD.setting: holders,
        PRODUCT_ADVANTAGE.setting: advantage,
        BLOCK_ROWS.setting: 100,
    }
    with settings(spark, limits | {SKEW_FACTOR.setting: 0}):
        actual = to_sorted_pandas(
            baskets.named(collaborative.recommend(baskets, 7, baskets.guests)), "rank"
        )
    assert_exact(actual, exact_scores(users, guests), 7, first_user=1000)


def test_cohort_or_matmul_plan_is_selected_per_cluster(spark):
    clusters = [make_users_with_shared_tracks(400), make_random_users(400, 3, 30)]
    baskets = make_unsplit_baskets(spark, *clusters)
    with settings(spark, {POPULAR_TERM_THRESHOLD.setting: 50, SKEW_FACTOR.setting: 0}):
        assert products.select_matmul_clusters(
            baskets, cohorts.hit_tracks(baskets)
        ).collect() == [(1,)]
        actual = to_sorted_pandas(
            baskets.named(collaborative.recommend(baskets, 5)), "rank"
        )
    for cluster, users in enumerate(clusters):
        assert_exact(actual[actual.cluster_id == cluster], exact_scores(users), 5)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {CLUSTER_ROWS.setting: 1000},
        {GROUP_ROWS.setting: 25_000, CLUSTER_ROWS.setting: 0},
    ],
    ids=["small", "small_and_large", "hot_seekers"],
)
def test_single_popular_track_does_not_trigger_cohort_plan(spark, monkeypatch, limits):
    monkeypatch.setattr(
        collaborative,
        "hit_tracks",
        lambda _: pytest.fail("A cluster was taken for skewed."),
    )
    monkeypatch.setattr(lots, "LOT_OFFERS", 300_000)
    clusters = [make_random_users(300, 3, 40), make_random_users(40, 3, 10, seed=1)]
    guests = [*make_random_users(60, 1, 40, seed=2), np.array([5000])]
    baskets = make_unsplit_baskets(spark, *clusters)
    with_guests = baskets.with_guests(entries(spark, [guests, guests], first_user=1000))
    with settings(spark, limits | {POPULAR_TERM_THRESHOLD.setting: 240}):
        user_recs = to_sorted_pandas(
            baskets.named(collaborative.recommend(baskets, 7)), "rank"
        )
        guest_recs = to_sorted_pandas(
            with_guests.named(
                collaborative.recommend(with_guests, 7, with_guests.guests)
            ),
            "rank",
        )

    assert sum(0 in tracks for tracks in clusters[0]) > 240
    for cluster, users in enumerate(clusters):
        assert_exact(user_recs[user_recs.cluster_id == cluster], exact_scores(users), 7)
        assert_exact(
            guest_recs[guest_recs.cluster_id == cluster],
            exact_scores(users, guests),
            7,
            first_user=1000,
        )
