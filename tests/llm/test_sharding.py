import random
import zlib
from collections import Counter
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from earshot.llm import jobs
from earshot.llm.sharding import RunLayout, Run, assign_shards, write_shards
from earshot.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_dataframe,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support.tables import read_rows


def check_shards(assignments: list[tuple]) -> tuple[Counter, list[int]]:
    """Validate (shard, slot, group, size) rows and return the shard sizes and ordered group sizes."""
    assignments, shard_sizes = sorted(assignments), Counter()
    for shard, rows in groupby(assignments, key=lambda row: row[0]):
        for expected_slot, (_, slot, _, size) in enumerate(rows):
            assert slot == expected_slot
            shard_sizes[shard] += size
    group_sizes = [
        sum(row[3] for row in rows)
        for _, rows in groupby(assignments, key=lambda row: (row[0], row[2]))
    ]
    assert len(group_sizes) == len({row[2] for row in assignments})
    return shard_sizes, group_sizes


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 12) | st.integers(0, 300), max_size=20), st.integers(1, 8)
)
def test_boundaries_minimize_max_shard_size(sizes, n_shards):
    layout = RunLayout(
        [Run(str(index), size, 1, 1) for index, size in enumerate(sizes)]
    )
    boundaries = [0, *layout.minimax_cuts(n_shards), sum(sizes)]
    assert (
        len(boundaries) == n_shards + 1
        and boundaries == sorted(boundaries)
        and set(boundaries) <= set(layout.borders)
    )
    assert max(
        end - start for start, end in pairwise(boundaries)
    ) == brute_force.min_max_partition_size(sizes, n_shards)


def test_colocates_identical_texts_in_optimally_balanced_shards(spark, corpus_dir):
    rows_by_id = collect_by_id(jobs.balanced_shards(spark, corpus_dir))
    assignments = []
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        row = rows_by_id.pop(doc_id)
        text_bytes = (text or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "bytes",
            None,
        )
        assignments.append((row.shard, row.slot, text_bytes, row.size))
    shard_sizes, group_sizes = check_shards(assignments)
    assert not rows_by_id and sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) == brute_force.min_max_partition_size(
        group_sizes, 24
    )


@pytest.mark.parametrize("copies", [0, 15_000])
def test_shards_many_groups_optimally_with_and_without_hot_key(spark, copies):
    rng = random.Random(5)
    rows = [(n, f"group{n}", 1 + int(rng.expovariate(0.01))) for n in range(30_000)] + [
        (0, "hot", 100)
    ] * copies
    df = create_local_dataframe(
        spark, rows, "doc_id bigint, name string, weight bigint"
    )
    assigned = assign_shards(df, 7, col("weight"), col("name")).select(
        "shard", "slot", "name", "weight"
    )
    shard_sizes, group_sizes = check_shards(
        list(zip(*assigned.toArrow().to_pydict().values()))
    )
    if copies:
        assert shard_sizes.pop(0) == group_sizes.pop(0) == 100 * copies
    required_shards, remaining = 0, 0
    for size in group_sizes:
        required_shards, remaining = (
            (required_shards, remaining - size)
            if size <= remaining
            else (required_shards + 1, max(shard_sizes.values()) - 1 - size)
        )
    assert required_shards > len(shard_sizes) == 7 - bool(copies)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_dataframe(spark, make_dirty_documents()))
    rows = assign_shards(docs, 24, col("n_chars"), col("text")).collect()
    check_shards([(row.shard, row.slot, row.text, row.n_chars or 0) for row in rows])
    assert len(rows) == 8 and {row["size"] for row in rows} == {"extra"}


def test_write_shards_preserves_all_rows(spark, tmp_path):
    assigned = assign_shards(
        make_dataframe(spark, make_dirty_documents()), 3, lit(1), col("text")
    )
    write_shards(assigned, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards")).select(*assigned.columns)
    assert Counter(stored.collect()) == Counter(assigned.collect())
