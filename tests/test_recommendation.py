import json

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import col, collect_list

from earshot.errors import InputError
from earshot.limits import (
    LARGE_PLAYLIST_TRACKS,
    GROUP_ROWS,
    POPULAR_TERM_THRESHOLD,
    PRODUCT_ADVANTAGE,
    SKEW_FACTOR,
)
from earshot.operators.recommend import cohorts, collaborative, itemsets, metrics
from earshot.operators.recommend.baskets import Baskets
from earshot.operators.recommend.experiment import Experiment
from earshot.plans import evaluation, evaluation_sql
from earshot.plans.inputs import load_clustered_entries
from earshot.runtime import create_local_dataframe
from earshot.sources.rules import load_rules
from earshot.sources.scores import read_tiers
from earshot.sources.store import Store
from tests.support.compare import assert_same_table, run_sql
from tests.support.disk import DiskUsageTracker
from tests.support.laws import to_sorted_pandas
from tests.support.tables import simulate_incomplete_write, settings


def make_unsplit_baskets(spark, *baskets: str) -> Baskets:
    rows = [
        (0, f"u{user}", track)
        for user, tracks in enumerate(baskets)
        for track in tracks
    ]
    entries = create_local_dataframe(
        spark, rows, "cluster_id bigint, user_id string, trackname string"
    )
    return Baskets.of(entries, hold_out=False, min_users=1)


@pytest.fixture(scope="module")
def awkward_baskets(spark, awkward_dir) -> Baskets:
    return Baskets.of(load_clustered_entries(spark, awkward_dir))


def test_scores_match_hand_computed_similarity_sums(spark):
    baskets = make_unsplit_baskets(spark, "abx", "abcx", "bcd", "efg")
    recs = to_sorted_pandas(
        baskets.named(collaborative.recommend(baskets)), "user_id", "rank"
    )
    u0_recs = recs[recs.user_id == "u0"]
    assert (list(u0_recs.trackname), list(u0_recs.score)) == (
        ["c", "d"],
        pytest.approx([3 / 4 + 1 / 5, 1 / 5]),
    )
    assert "u3" not in set(recs.user_id)


@pytest.mark.parametrize(("holders", "tracks"), [(3, 1000), (1000, 4), (20, 30)])
def test_cohort_plan_matches_pairwise_plan(spark, awkward_baskets, holders, tracks):
    columns = ["basket", "item", "rank", "score", "list_length"]
    pairwise_recs = (
        collaborative.recommend(awkward_baskets, 6).select(*columns).toArrow()
    )
    limits = {
        POPULAR_TERM_THRESHOLD.setting: holders,
        LARGE_PLAYLIST_TRACKS.setting: tracks,
        PRODUCT_ADVANTAGE.setting: 0,
    }
    with settings(spark, limits | {SKEW_FACTOR.setting: 0}):
        assert_same_table(
            collaborative.recommend(awkward_baskets, 6).select(*columns).toArrow(),
            pairwise_recs,
        )


def test_cutoffs_use_double_precision_and_short_lists_are_not_penalized(spark):
    users = [(1, 0, "a", 90), (2, 0, "b", 3)]
    users_df = create_local_dataframe(
        spark, users, "basket long, cluster_id long, user_id string, n_test int"
    )
    test_df = create_local_dataframe(
        spark, [(1, 63, 90), (2, 1, 3)], "basket long, item long, n_test int"
    )
    rec_rows = [(1, rank, rank) for rank in range(1, 91)] + [(2, 1, 1), (2, 2, 2)]
    recs_df = create_local_dataframe(
        spark, rec_rows, "basket long, item long, rank int"
    )
    user_metrics = to_sorted_pandas(
        metrics.user_metrics(recs_df, test_df, users_df), "p"
    )

    long_list, short_list = (
        user_metrics[user_metrics.user_id == user] for user in "ab"
    )
    assert (list(long_list.n_returned), list(long_list.hits)) == (
        [9, 27, 45, 62, 90],
        [0, 0, 0, 0, 1],
    )
    assert list(short_list.f_score) == pytest.approx(
        [0.980583] * 3 + [0.497537] * 2, abs=1e-6
    )


def test_popular_tracks_are_selected_unless_they_fragment_cohorts(spark):
    rng = np.random.default_rng(0)
    popular_tracks = [f"hit{i}" for i in range(7)]
    users = [
        [
            *popular_tracks,
            f"own{user}",
            *(f"minor{n}" for n in rng.choice(60, 3, replace=False)),
        ]
        for user in range(1500)
    ]
    baskets = make_unsplit_baskets(spark, *users)
    with settings(spark, {POPULAR_TERM_THRESHOLD.setting: 50}):
        selected_tracks = {
            row.trackname
            for row in baskets.rows.join(cohorts.hit_tracks(baskets), "item").collect()
        }
    assert set(popular_tracks) <= selected_tracks and len(selected_tracks) == 8


def test_single_large_basket_does_not_cause_cubic_rule_growth(spark):
    large_basket = [f"t{i}" for i in range(180)]
    baskets = make_unsplit_baskets(
        spark,
        large_basket,
        *([f"t{user}", f"a{user}", f"b{user}"] for user in range(59)),
    )
    assert itemsets.offering_rules(baskets.train).count() == 59 * (179 + 2)


def test_three_item_itemset_generates_rules_in_both_directions(spark):
    baskets = make_unsplit_baskets(spark, "abc", "abc", "ab1", "ad2", "de3")
    itemsets_df = itemsets.frequent_itemsets(
        baskets.train.withColumn("item", col("trackname")), min_support=0.4
    )
    counts = {"".join(row["items"]): row.holders for row in itemsets_df.collect()}
    assert counts == {
        "a": 4,
        "b": 3,
        "c": 2,
        "d": 2,
        "ab": 3,
        "ac": 2,
        "bc": 2,
        "abc": 2,
    }

    rules = itemsets.association_rules(itemsets_df, min_confidence=0.5).collect()
    two_consequents = {
        (*rule.antecedents, rule.confidence, rule.lift)
        for rule in rules
        if len(rule.consequents) == 2
    }
    assert (len(rules), two_consequents) == (
        12,
        {("a", 0.5, 1.25), ("b", 2 / 3, 5 / 3), ("c", 1.0, 5 / 3)},
    )


def test_itemsets_match_fp_growth(spark, awkward_baskets):
    train = awkward_baskets.train.where("cluster_id = 0")
    model = FPGrowth(minSupport=0.015).fit(
        train.groupBy("basket").agg(collect_list("item").alias("items"))
    )
    expected = {
        frozenset(items): count
        for items, count in model.freqItemsets.collect()
        if len(items) <= 3
    }
    assert {
        frozenset(row["items"]): row.holders
        for row in itemsets.frequent_itemsets(train).collect()
    } == expected


def test_load_rules_normalizes_column_names(spark, tmp_path):
    (tmp_path / "rules.csv").write_text(
        " Confidence ,LIFT,antecedent support\n0.5,2,0.25\n"
    )
    rule = load_rules(spark, tmp_path / "rules.csv").first()
    assert tuple(map(float, (rule.support, rule.confidence, rule.lift))) == (
        0.25,
        0.5,
        2,
    )


def test_evaluation_writes_reports_once(spark, awkward_dir, empty_dir, tmp_path):
    store = Store(spark, tmp_path / "evaluation_cluster_id/hybrid")
    scores = evaluation.hybrid_evaluation(spark, awkward_dir, tmp_path).toArrow()
    assert {
        row.n_clusters for row in read_tiers(store).where("tier = 'top_all'").collect()
    } == {3}
    statistics = store.read("rule_activation_stats", format="json").collect()
    assert statistics and all(
        row.avg_lift == round(row.avg_lift, 4) for row in statistics
    )
    assert_same_table(
        evaluation.hybrid_evaluation(spark, empty_dir, tmp_path).toArrow(), scores
    )


def test_interrupted_comparison_reruns_only_incomplete_evaluations(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, tmp_path / "evaluation_cluster_id")
    comparison = evaluation.hybrid_vs_cf_study(spark, awkward_dir, tmp_path).toArrow()
    simulate_incomplete_write(store.path("hybrid/scores"))

    assert_same_table(
        evaluation.hybrid_vs_cf_study(spark, awkward_dir, tmp_path).toArrow(),
        comparison,
    )
    assert [
        len(store.children(f"{name}/scores")) for name in ("cf", "hybrid", "refined")
    ] == [1, 2, 1]
    delta_df = store.read("refined_delta", format="csv", header=True)
    assert ([row.tier for row in delta_df.collect()], len(delta_df.columns)) == (
        list(metrics.TIERS),
        6,
    )


def test_custom_labelled_table_is_evaluated_on_contextual_rows(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "labelled.parquet")
    labelled_df = load_clustered_entries(spark, awkward_dir).withColumn(
        "is_contextual", col("cluster_id") != 0
    )
    labelled_df.withColumnRenamed("cluster_id", "my_run").write.parquet(path)

    evaluation.cf_evaluation(spark, awkward_dir, tmp_path)
    scores = evaluation.cf_evaluation(
        spark, awkward_dir, tmp_path, path, label_column="my_run"
    )
    assert {row.cluster_id for row in scores.collect()} == {1, 3}
    other_path = str(tmp_path / "other.parquet")
    spark.read.parquet(path).where("my_run = 1").write.parquet(other_path)
    scores = evaluation.cf_evaluation(
        spark, awkward_dir, tmp_path, other_path, label_column="my_run"
    )
    assert {row.cluster_id for row in scores.collect()} == {1}
    with pytest.raises(InputError, match="other_run"):
        evaluation.cf_evaluation(
            spark, awkward_dir, path=path, label_column="other_run"
        )
    with pytest.raises(InputError, match="user_id, trackname"):
        evaluation.cf_evaluation(
            spark, awkward_dir, path=f"{awkward_dir}/name_labels.parquet"
        )


def test_rule_order_study_stores_results_by_name_and_rejects_unknown_orders(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(InputError, match="luck"):
        evaluation.rule_order_study(spark, awkward_dir, orders="lift,luck")
    scores = evaluation.rule_order_study(
        spark, awkward_dir, tmp_path, orders="length"
    ).where("variant = 'refined'")
    expected = run_sql(evaluation_sql.REFINED_SCORES_SQL, awkward_dir)
    assert_same_table(scores.select(*expected.column_names).toArrow(), expected)
    assert Store(spark, tmp_path).children("evaluation_cluster_id") == [
        "hybrid_by_length",
        "refined_by_length",
    ]


def make_user_ring_entries(spark):
    rows = [
        (0, f"u{user}", f"t{(user + step * step) % 70}")
        for user in range(60)
        for step in range(6)
    ]
    return create_local_dataframe(
        spark, rows, "cluster_id bigint, user_id string, trackname string"
    )


def test_short_lists_in_large_cluster_are_merged_without_materializing(spark):
    experiment = Experiment(make_user_ring_entries(spark))
    expected = experiment.scores("hybrid").toArrow()
    disk_tracker = DiskUsageTracker(spark)
    with settings(spark, {GROUP_ROWS.setting: 100}):
        assert_same_table(experiment.scores("hybrid").toArrow(), expected)
    assert disk_tracker.scratch() == 0


@pytest.mark.parametrize("group_rows", [1000, 4])
def test_unsplit_baskets_skip_holdout_sampling_and_store_each_user_id_once(
    spark, monkeypatch, group_rows
):
    monkeypatch.setattr(
        "earshot.operators.recommend.baskets.draw_order",
        lambda *_, **__: pytest.fail("Drawn."),
    )
    entries = make_user_ring_entries(spark)
    with settings(spark, {GROUP_ROWS.setting: group_rows}):
        baskets = Baskets.of(entries.union(entries), hold_out=False)

    train = to_sorted_pandas(baskets.with_owner(baskets.train), "item")
    assert sorted(zip(train.cluster_id, train.user_id, train.trackname)) == sorted(
        entries.collect()
    )
    assert (
        train.trackname.is_monotonic_increasing
        and train["item"].nunique() == train.trackname.nunique()
    )
    assert (train.holders == train.groupby("item").basket.transform("size")).all()
    assert baskets.rows.where("user_id IS NOT NULL").count() == 60
