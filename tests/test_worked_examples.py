"""Small test cases with hand-calculated expected results."""

import hashlib
import math

import pytest

from earshot.operators.graph import edges
from earshot.operators.recommend import itemsets, metrics, rules
from earshot.operators.recommend.baskets import Baskets
from earshot.operators.recommend.experiment import Experiment
from earshot.plans import evaluation, features, profiling
from earshot.runtime import create_local_dataframe
from earshot.sources.store import Store

ENTRIES_SCHEMA = "cluster_id bigint, user_id string, trackname string"
RECOMMENDATIONS_SCHEMA = "cluster_id bigint, basket bigint, item string, rank int, confidence double, lift double"


def sort_by_split_hash(user: str, tracks: str) -> list[str]:
    return sorted(
        tracks, key=lambda track: hashlib.md5(f"42|{user}|{track}".encode()).hexdigest()
    )


def make_entries_with_holdout(holdout: str, tracks: str, n_users: int) -> list[tuple]:
    """Build entries for users with three ``tracks``, choosing user IDs so that the split holds out ``holdout``."""
    users = [
        user
        for n in range(20 * n_users + 20)
        if sort_by_split_hash(user := f"{tracks}{n}", tracks)[-1] == holdout
    ]
    return [
        (user, "artist", track, "list") for user in users[:n_users] for track in tracks
    ]


def test_recommend_prefers_first_matching_rule_over_higher_confidence(spark):
    rows = [
        (0, f"u{user}", track)
        for user, tracks in enumerate(["abx", "abz", "aby", "acd"])
        for track in tracks
    ]
    baskets = Baskets.of(
        create_local_dataframe(spark, rows, ENTRIES_SCHEMA), hold_out=False, min_users=1
    )
    rules_df = rules.assign_rule_ids(itemsets.offering_rules(baskets.train, 0.25, 0.25))
    recs_df = baskets.named(rules.recommend(baskets.train, rules_df))
    # For the first user, a -> z has confidence 1/4 and comes before b -> z, which has 1/3.
    user_recs = (
        recs_df.filter("user_id = 'u0'")
        .sort("rank")
        .select("trackname", "confidence", "lift")
        .collect()
    )
    assert user_recs == [(track, 0.25, 1.0) for track in "cdyz"]


def test_refine_requires_lift_above_two_and_caps_at_20_percent_of_catalogue(spark):
    stats = [
        ("a", 0.9, 2.0),
        ("b", 0.4, 2.1),
        ("c", None, 9.0),
        ("d", 0.5, 3.0),
        ("e", 0.4, 5.0),
        ("f", 1.0, None),
    ]
    recs_df = create_local_dataframe(
        spark,
        [(0, 1, item, rank, *rest) for rank, (item, *rest) in enumerate(stats, 1)],
        RECOMMENDATIONS_SCHEMA,
    )
    catalogue_df = create_local_dataframe(
        spark, [(0, "u", f"t{i}") for i in range(19)], ENTRIES_SCHEMA
    )
    assert [
        row.item for row in rules.refine(recs_df, catalogue_df).sort("rank").collect()
    ] == ["d", "b", "e"]


def test_merge_lists_ranks_rule_tracks_first_and_deduplicates(spark):
    def make_ranked_df(items: str):
        rows = [(1, item, rank) for rank, item in enumerate(items, 1)]
        return create_local_dataframe(
            spark, rows, "basket bigint, item string, rank int"
        )

    merged = (
        rules.merge_lists(make_ranked_df("cz"), make_ranked_df("abcd"))
        .sort("rank")
        .select("item", "source")
        .collect()
    )
    assert merged == [
        ("c", "rule"),
        ("z", "rule"),
        ("a", "cf"),
        ("b", "cf"),
        ("d", "cf"),
    ]


def test_rule_statistics_use_untruncated_recommendations(spark):
    # Three users train on ab and one on ac. Only a -> b has high enough confidence to produce a recommendation.
    entries = make_entries_with_holdout("x", "abx", 3) + make_entries_with_holdout(
        "b", "abc", 1
    )
    experiment = Experiment(
        create_local_dataframe(
            spark, [(0, user, track) for user, _, track, _ in entries], ENTRIES_SCHEMA
        ),
        None,
        1,
    )
    assert experiment.activation().collect() == [(0, 4, 0.25, 1.0, 0.75, 0.75)]
    assert experiment.trace("hybrid").collect() == [
        ("hybrid", 0, 4, 1, 1, 3, 25.0, 75.0)
    ]


def test_stored_rules_are_evaluated_unmodified(spark, tables, tmp_path):
    # Every user trains on ab and holds out c, so collaborative filtering produces no recommendations.
    stored_rules = [
        (1, 0, ["a"], ["gone"], 0.1, 0.9, math.nan),
        (2, 0, ["b", "a"], ["lost"], 0.1, math.nan, 4.0),
        (3, 0, ["b"], ["c"], 0.1, 0.2, 3.0),
    ]
    entries = make_entries_with_holdout("c", "abc", 50)
    data_dir = tables(
        playlist_entries=entries, name_labels=[("list", 0)], stored_rules=stored_rules
    )
    scores_df = evaluation.stored_rule_evaluation(spark, data_dir, tmp_path)
    expected = {
        ("hybrid", 0, "stored", 50, 150, 0.0),
        ("refined", 0, "stored", 50, 50, 1.0),
    }
    assert set(scores_df.drop("p").collect()) == expected
    stats = Store(spark, tmp_path / "stored_rule_evaluation/hybrid").figures(
        "rule_activation_stats"
    )
    assert (stats["total_recs"], stats["rule_vs_cf_ratio"], stats["avg_lift"]) == (
        150,
        1.0,
        3.5,
    )
    assert (
        set(
            evaluation.stored_rule_evaluation(spark, tables(), tmp_path)
            .drop("p")
            .collect()
        )
        == expected
    )


def test_tier_averages_rank_clusters_overall_or_per_depth(spark):
    rows = [(1, 0.1, 0.9), (1, 1.0, 0.1), (2, 0.1, 0.6), (2, 1.0, 0.6)]
    scores_df = create_local_dataframe(
        spark, rows, "cluster_id bigint, p double, f_score double"
    )
    for average_fn, top_score in (
        (metrics.tier_averages, 0.6),
        (metrics.tier_averages_per_depth, 0.9),
    ):
        actual = {
            (row.tier, row.n_clusters): row.f_score
            for row in average_fn(scores_df).filter("p < 1").collect()
        }
        assert actual == {
            ("top_1", 1): top_score,
            ("top_5", 2): 0.75,
            ("top_10", 2): 0.75,
            ("top_all", 2): 0.75,
        }


def test_mean_term_weights_count_only_contexts_with_a_vector(spark, tables):
    texts = [
        (n, f"{word} own{n}", None)
        for n, word in enumerate(["rain"] * 7 + ["gym"] * 5 + ["x"] * 3)
    ]
    assert features.top_terms(spark, tables(context_texts=texts)).collect() == [
        (1, "rain", 7 / 12),
        (2, "gym", 5 / 12),
    ]


def test_normalized_laplacian_of_weighted_path_graph(spark):
    edges_df = create_local_dataframe(
        spark, [(1, 2, 1.0), (2, 3, 0.5)], "src bigint, dst bigint, weight double"
    )
    laplacian = {
        (row, column): value
        for row, column, value in edges.normalized_laplacian(edges_df).collect()
    }
    entry_12 = -math.sqrt(2 / 3)
    entry_23 = -math.sqrt(1 / 3)
    diagonal = {(node, node): 1 for node in (1, 2, 3)}
    assert laplacian == pytest.approx(
        diagonal
        | {(1, 2): entry_12, (2, 1): entry_12, (2, 3): entry_23, (3, 2): entry_23}
    )


def test_dataset_statistics_and_column_coverage(spark, tables):
    entries = [("u", "Abba", "t", "rain")] * 2 + [
        ("v", None, "", "ABBA"),
        (None, None, None, None),
    ]
    data_dir = tables(playlist_entries=entries, name_labels=[("rain", 3)] * 2)
    assert profiling.dataset_statistics(spark, data_dir).collect() == [
        (4, 2, 2, 2, 2, 2, 1, 0.5, 0.5)
    ]
    coverage = {
        row[0]: row[1:] for row in profiling.column_coverage(spark, data_dir).collect()
    }
    assert [
        coverage[name]
        for name in ("trackname", "is_contextual", "expanded_features", "cluster_id")
    ] == [
        (1, 3, None),
        (0, 4, None),
        (2, 2, None),
        (2, 2, 1),
    ]
