"""Tests for components shared by all jobs: the store, skew-aware joins and windows, and block matrix operations."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id, xxhash64

from earshot.errors import InputError
from earshot.functions.draws import seed_to_bytes
from earshot.operators import windows
from earshot.operators.joins import lookup
from earshot.operators.linalg import blocks, vectors
from earshot.runtime import (
    materialize_bucketed,
    materialize,
    scratch_scope,
    get_shared_dir,
    run_concurrently,
)
from earshot.sources.store import Store
from tests.support.tables import simulate_incomplete_write, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 600, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS key", "id * 7 % 600 AS value"
    )


def test_incomplete_version_is_neither_read_nor_overwritten(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(1))
    store.write("numbers", spark.range(2))
    simulate_incomplete_write(store.path("numbers"))
    assert store.read("numbers").count() == 1
    assert (
        store.save("numbers", store.read("numbers").union(spark.range(2))).count() == 3
    )
    assert store.children("numbers") == ["v00001", "v00002", "v00003"]
    with pytest.raises(InputError, match="no finished table 'other'"):
        store.read("other")


def test_read_ignores_incomplete_appends_and_appends_to_older_versions(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(1))
    for count in (10, 100):
        store.append("numbers", spark.range(count))
    simulate_incomplete_write(f"{store.path('numbers')}-added/v00001")
    assert store.read("numbers").count() == 101
    store.write("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_scratch_tables_and_default_store_use_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in [*materialize(spark.range(3)).inputFiles(), Store(spark).root]
    )


def test_seed_bytes_hash_matches_integer_literal_hash(spark):
    matches = (
        xxhash64(seed_to_bytes(seed), "id") == xxhash64(lit(seed), "id")
        for seed in (0, 42, -958, 2**31 - 1)
    )
    assert all(map(all, spark.range(20).select(*matches).collect()))


@pytest.mark.parametrize("filled, n_pieces", [(np.inf, 3), (2, 6)])
def test_known_sparse_sums_are_collected_without_shuffle(spark, filled, n_pieces):
    size = 3 * vectors.SEGMENT_CELLS
    segments = vectors.sum_cells(
        spark.range(0, 10, 1, 2),
        lambda rows: [len(rows) * np.eye(1, size)],
        size,
        2,
        filled,
    )
    total = vectors.assemble_array(segments, 0, (size,))
    assert total[0] == total.sum() == 10 and len(segments) == n_pieces


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, tight_limits, how):
    fact_df = skewed.withColumn("key", expr("nullif(key, 7)"))
    dimension_df = spark.range(30).selectExpr("id AS key", "string(id) AS name")
    actual_df = lookup(fact_df, dimension_df, ["key"], how)
    expected_df = fact_df.join(dimension_df, "key", how)
    assert (
        actual_df.orderBy("value").collect() == expected_df.orderBy("value").collect()
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, tight_limits):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = lookup(skewed, spark.range(50).toDF("key"), ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert len({row.task for row in joined_df.collect() if row.key == 0}) >= 4


def test_skewed_group_ranks_and_totals_match_window_functions(skewed, tight_limits):
    actual_df = windows.with_group_aggregates(
        windows.rank_within_group(skewed, ["key"], [desc("value")]),
        ["key"],
        total=F.sum("value"),
    )
    expected_df = skewed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY value DESC)",
        "sum(value) OVER (PARTITION BY key)",
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_row_numbers_and_running_totals_span_partitions(spark, skewed, tight_limits):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = windows.running_total(
            windows.number_rows(skewed, ["value"], "place"), "place", "value", "total"
        )
        assert sorted(row[1:] for row in totals_df.collect()) == [
            (n, n + 1, n * (n + 1) // 2) for n in range(600)
        ]


@hypothesis_settings(deadline=None, database=None)
@given(st.integers(1, 60), st.integers(1, 40), st.floats(0, 1), st.integers(0, 1000))
def test_sparse_block_operations_match_dense(n_rows, n_cols, density, seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(n_rows, n_cols)) * (
        rng.random((n_rows, n_cols)) < density * rng.random(n_cols)
    )
    matrix[0, 0] = 1
    sparse = blocks.SparseRows.from_cells(
        *matrix.nonzero(), matrix[matrix != 0], matrix.shape
    )
    other = rng.normal(size=(n_cols, 3))
    groups = rng.integers(0, n_rows, n_rows)

    assert np.allclose(sparse @ other, matrix @ other)
    assert np.allclose(blocks.to_dense(sparse.transpose()), matrix.T)
    assert np.allclose(
        blocks.inner_products(sparse, sparse[::2]), matrix @ matrix[::2].T
    )
    assert np.allclose(
        blocks.paired_dot_products(sparse, sparse, groups),
        (matrix * matrix[groups]).sum(axis=1),
    )
    for block in (sparse, matrix):
        expected_sums = (groups == np.arange(n_rows)[:, None]) @ matrix
        assert np.allclose(blocks.group_sums(block, groups, n_rows), expected_sums)
        assert np.allclose(
            blocks.to_dense(blocks.group_sums_like(block, groups, n_rows)),
            expected_sums,
        )


def test_scratch_scope_cleans_up_all_but_retained_tables(spark):
    scratch_store = Store(spark, get_shared_dir(spark))
    initial_entries = set(scratch_store.children())
    with scratch_scope():
        with scratch_scope() as retain:
            run_concurrently(spark, lambda: materialize(spark.range(3)))
            retained_df = retain(materialize_bucketed(spark.range(5), "id", 2))
        assert (
            retained_df.count() == 5
            and len(set(scratch_store.children()) - initial_entries) == 1
        )
    assert set(scratch_store.children()) <= initial_entries
    assert not spark.catalog.listTables(pattern="earshot_*")
