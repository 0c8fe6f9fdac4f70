"""Check the shuffle, sort and storage costs of each evaluation step."""

from itertools import permutations
from unittest.mock import Mock

import pytest

from earshot.limits import BROADCAST_BYTES, GROUP_ROWS
from earshot.operators.labels import labelled_entries
from earshot.operators.recommend import (
    baskets,
    collaborative,
    itemsets,
    rules,
    similarity,
)
from earshot.operators.recommend.experiment import Experiment
from earshot.plans import evaluation
from earshot.runtime import create_local_dataframe
from tests.support.compare import assert_same_table
from tests.support.laws import to_sorted_pandas
from tests.support.tables import settings
from tests.test_recommendation import make_user_ring_entries


@pytest.fixture
def watch(monkeypatch):
    def spy_on(module, name: str) -> Mock:
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
        return getattr(module, name)

    return spy_on


@pytest.fixture
def plan(spark, capsys):
    """Return a function that lists a DataFrame's physical plan operators with auto-broadcast joins disabled."""

    def get_operators(df) -> list[str]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            df.select("*").explain("formatted")
        return [
            line.lstrip(" :+-*").split()[0]
            for line in capsys.readouterr().out.split("\n\n")[0].splitlines()[1:]
        ]

    return get_operators


@pytest.fixture(scope="module")
def experiment(spark) -> Experiment:
    return Experiment(make_user_ring_entries(spark))


def test_pooled_scores_assign_item_ids_once(experiment, watch):
    expected = experiment.scores().toArrow()
    with_items_spy = watch(baskets, "_with_items")
    assert_same_table(experiment.pooled_scores().toArrow(), expected)
    assert with_items_spy.call_count == 1


def test_association_rules_shuffle_once_for_normal_sized_clusters(
    spark, experiment, plan
):
    itemsets_df = itemsets.frequent_itemsets(experiment.baskets.train)
    itemsets_df = itemsets_df.union(
        itemsets_df.selectExpr("1", "n_baskets", "items", "holders + 1")
    )
    rules_df = itemsets.association_rules(itemsets_df)
    assert plan(rules_df).count("Exchange") == 1
    with settings(spark, {GROUP_ROWS.setting: 10}):
        assert_same_table(
            rules_df.toArrow(), itemsets.association_rules(itemsets_df).toArrow()
        )


def test_stored_rules_join_only_referenced_tracks_and_are_traced_once(spark, watch):
    schema = "rule_id long, cluster_id long, antecedents array<string>, consequents array<string>"
    rules_df = create_local_dataframe(
        spark, [(1, 0, ["t30"], ["t31", "unheard"])], schema
    )
    rules_df = rules_df.selectExpr(
        "*", "0.1D AS support", "0.5D AS confidence", "3D AS lift"
    )
    experiment = Experiment(make_user_ring_entries(spark), stored_rules=rules_df)
    recommend_spy = watch(rules, "recommend")
    trace_spy = watch(rules, "beyond_neighbors")
    hybrid, refined = (
        experiment.rule_usage(variant).first() for variant in ("hybrid", "refined")
    )

    assert {row.item for row in recommend_spy.call_args.args[0].collect()} == {
        "t30",
        "t31",
    }
    assert trace_spy.call_count == 1
    n_cf_recs = sum(
        row.list_length for row in experiment.cf_lists.where("rank = 1").collect()
    )
    assert (
        hybrid == refined
        and hybrid.total_recs >= n_cf_recs + hybrid.users_with_rules > n_cf_recs
    )


def test_label_join_avoids_sort_when_labels_exceed_broadcast_limit(spark, plan):
    entries = create_local_dataframe(
        spark, [("gym",), ("gym",), ("rain",), (None,)], "playlistname string"
    )
    labels = create_local_dataframe(
        spark,
        [("gym", 1), ("gym", 1), ("rain", None)],
        "playlistname string, cluster_id long",
    )
    with settings(spark, {BROADCAST_BYTES.setting: 0}):
        labelled_df = labelled_entries(entries, labels)
    assert "Sort" not in plan(labelled_df) and labelled_df.collect() == [("gym", 1)] * 2


def test_candidates_are_filtered_deduplicated_and_ranked_in_one_shuffle(
    experiment, plan
):
    operators = plan(
        rules.recommend(
            experiment.baskets.train,
            rules.assign_rule_ids(experiment.offering_rules),
            1000,
        )
    )
    assert (
        operators[operators.index("Window") : operators.index("Generate")].count(
            "Exchange"
        )
        == 1
    )


def test_triples_are_counted_within_partitions_unless_a_prefix_is_skewed(
    spark, experiment, plan, monkeypatch
):
    monkeypatch.setattr(itemsets, "task_count", lambda *_: 3)
    itemsets_df = itemsets.frequent_itemsets(experiment.baskets.train)
    with settings(spark, {GROUP_ROWS.setting: 1}):
        repartitioned_df = itemsets.frequent_itemsets(experiment.baskets.train)
    assert (
        plan(itemsets_df).count("Exchange")
        == plan(repartitioned_df).count("Exchange") - 1
    )
    assert_same_table(itemsets_df.toArrow(), repartitioned_df.toArrow())


@pytest.mark.parametrize("recommender", ["cf", "hybrid"])
def test_user_metrics_shuffle_each_input_once(
    experiment, plan, monkeypatch, recommender
):
    metrics_df = experiment.user_metrics(recommender)
    assert plan(metrics_df).count("Exchange") == 3
    monkeypatch.setattr("earshot.operators.recommend.metrics.SEARCHED_TRACKS", 0)
    assert_same_table(
        metrics_df.toArrow(), experiment.user_metrics(recommender).toArrow()
    )


def test_deduplication_and_holdout_split_share_one_sort(spark, watch, plan):
    entries = make_user_ring_entries(spark)
    materialize_spy = watch(baskets, "materialize")
    split = baskets.Baskets.of(entries.union(entries))
    operators = plan(materialize_spy.call_args_list[0].args[0])
    assert (
        operators.count("Exchange"),
        operators.count("Sort"),
        operators.count("HashAggregate"),
    ) == (1, 1, 0)

    expected = baskets.holdout_split(entries)
    assert_same_table(
        split.with_owner(split.rows).select(*expected.columns).toArrow(),
        expected.toArrow(),
    )


def test_mined_rules_join_only_frequent_tracks(experiment, watch):
    recommend_spy = watch(rules, "recommend")
    recs = experiment.with_thresholds(0.03, 0.3).rule_lists.toArrow()
    tracks_df, rules_df, _ = recommend_spy.call_args.args
    assert (
        tracks_df.count()
        == experiment.baskets.train.where("holders > 1").count()
        < experiment.baskets.train.count()
    )
    assert len(recs) > 0
    assert_same_table(
        recs, rules.recommend(experiment.baskets.train, rules_df).toArrow()
    )


def test_rule_statistics_do_not_materialize_cf_lists(experiment):
    fresh_experiment = Experiment(experiment.labelled)
    statistics = fresh_experiment.activation().toArrow()
    assert "cf_lists" not in vars(fresh_experiment)
    experiment.prepare("hybrid")
    assert_same_table(statistics, experiment.activation().toArrow())


def test_both_traces_share_a_single_top_1_cf_pass(spark, tables, watch):
    entries = [
        (row.user_id, "artist", row.trackname, "mix")
        for row in make_user_ring_entries(spark).collect()
    ]
    recommend_spy = watch(collaborative, "recommend")
    traces = evaluation.recommendation_trace(
        spark, tables(playlist_entries=entries, name_labels=[("mix", 0)])
    )
    assert [call.args[1] for call in recommend_spy.call_args_list] == [1]
    untruncated_count = collaborative.recommend(recommend_spy.call_args.args[0]).count()
    assert [row.rule_items + row.cf_items for row in traces.collect()] == [
        untruncated_count
    ] * 2


def test_baskets_are_compressed_and_user_sampling_avoids_shuffle(spark, watch, plan):
    sampled = Experiment(make_user_ring_entries(spark), sampled_users=5)
    recommend_spy = watch(rules, "recommend")
    assert {row.basket for row in sampled.rule_lists.collect()} <= {
        row.basket for row in sampled.targets.collect()
    }
    assert "Exchange" not in plan(recommend_spy.call_args.args[0])
    assert all(".zstd." in path for path in sampled.baskets.rows.inputFiles())


@pytest.mark.parametrize("group_rows", [1000, 15])
def test_neighbor_pairs_are_counted_within_partitions(
    spark, experiment, plan, group_rows
):
    with settings(spark, {BROADCAST_BYTES.setting: 0, GROUP_ROWS.setting: group_rows}):
        pairs = similarity.jaccard_neighbors(experiment.baskets)
    operators = plan(pairs)
    assert operators[: operators.index("Exchange")].count("Generate") == 2

    train = to_sorted_pandas(
        baskets.holdout_split(experiment.labelled).where("is_train"), "user_id"
    )
    user_tracks = train.groupby("user_id").trackname.agg(set).items()
    counts = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in permutations(user_tracks, 2)
    ]
    assert sorted(pairs.collect()) == sorted(
        (0, a, b, n, union, n / union) for a, b, n, union in counts if n
    )


def test_tracks_are_counted_only_in_clusters_whose_lists_may_be_truncated(spark, watch):
    short = [(0, f"passer{user}", f"rare{user}") for user in range(5)]
    dense = [
        (0, f"u{user}", f"t{(user + step) % 10}")
        for user in range(60)
        for step in range(5)
    ]
    sparse = [
        (1, f"u{user}", f"t{user // 2}-{track}")
        for user in range(60)
        for track in range(5)
    ]
    entries = create_local_dataframe(
        spark,
        [*short, *dense, *sparse],
        "cluster_id long, user_id string, trackname string",
    )
    experiment = Experiment(entries, min_lift=0)
    refine_spy = watch(rules, "refine")
    refined = experiment.refined_lists.toArrow()

    assert {row.cluster_id for row in refine_spy.call_args.args[1].collect()} == {0}
    assert (
        set(refined["cluster_id"].to_pylist()) == {0, 1}
        and len(refined) < experiment.rule_lists.count()
    )
    assert_same_table(
        refined, rules.refine(experiment.rule_lists, entries, min_lift=0).toArrow()
    )
