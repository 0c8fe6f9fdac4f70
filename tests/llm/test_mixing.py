import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from earshot.errors import InputError
from earshot.llm import jobs
from earshot.llm.corpus import word_count
from earshot.llm.mixing import plan_mix
from earshot.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    make_dataframe,
    make_dirty_documents,
    with_conflicting_columns,
)
from tests.support.tables import read_rows, settings

WEIGHTS = {"a": 5.0, "b": 1.0, "c": 1.0, "d": 2.3, "e": 0.01}


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choices("abcdef", [1, 3, 3, 9, 2, 1])[0], rng.randrange(60))
        for n in range(400)
    ]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, source string, tokens bigint"
    )


def plan_weighted_mix(sized, **options):
    weights_df = create_local_dataframe(
        sized.sparkSession, WEIGHTS.items(), "source string, weight double"
    )
    return plan_mix(
        sized,
        col("tokens"),
        weights_df,
        budget_share=1.1,
        shards=5,
        block_tokens=16,
        **options
    )


@pytest.fixture(scope="module")
def mix(sized):
    return plan_weighted_mix(sized)


def test_sampled_tokens_per_source_approximate_capped_targets(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    rows = collect_by_id(jobs.source_mix(spark, corpus_dir))
    sizes, sampled_tokens = Counter(), Counter()
    for doc_id, text, _, source, _ in docs:
        assert (
            0
            <= rows[doc_id].taken
            <= 2 * rows[doc_id].size
            == 2 * len(brute_force.words(text))
        )
        sizes[source] += rows[doc_id].size
        sampled_tokens[source] += rows[doc_id].taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = brute_force.compute_capped_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert len(rows) == len(docs) and dict(sampled_tokens) == pytest.approx(
        targets, rel=0.005, abs=1
    )
    for row in rows.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )


def test_quotas_match_sequential_apportionment(mix):
    sources = mix.sources.collect()
    targets = {row.origin.source: row.target for row in sources}
    quotas = Counter(
        {(row.source, row.shard): row.blocks for row in mix.quotas().collect()}
    )
    n_blocks = quotas.total()
    order = brute_force.apportion_by_highest_quotient(
        targets, {row.origin.source: row.source_size // 8 for row in sources}, n_blocks
    )
    shards = [
        order[shard * n_blocks // 5 : (shard + 1) * n_blocks // 5] for shard in range(5)
    ]
    assert quotas == Counter(
        (source, shard) for shard, assigned in enumerate(shards) for source in assigned
    )
    assert targets["f"] == 0 and all(
        abs(16 * order.count(source) - targets[source]) < 16 for source in targets
    )


def test_spans_fill_quotas_and_sample_tokens_evenly(mix):
    shard_tokens = Counter()
    doc_tokens = Counter()
    usage = Counter()
    for span in mix.spans().collect():
        assert 0 <= span.first_token < span.first_token + span.n_tokens <= span.tokens
        shard_tokens[span.source, span.shard] += span.n_tokens
        doc_tokens[span.doc_id, span.shard] += span.n_tokens
        usage.update(
            (span.doc_id, span.first_token + offset) for offset in range(span.n_tokens)
        )
    rows = mix.taken().collect()
    assert shard_tokens == Counter(
        {(row.source, row.shard): 16 * row.blocks for row in mix.quotas().collect()}
    )
    assert doc_tokens == Counter(
        {(row.doc_id, n): row.taken_by_shard[n] for row in rows for n in range(5)}
    )
    assert all(row.taken == sum(row.taken_by_shard) for row in rows)
    for source in WEIGHTS:
        counts = {
            usage[row.doc_id, token]
            for row in rows
            if row.source == source
            for token in range(row.tokens)
        }
        assert max(counts) <= min(2, min(counts) + 1)
    copies = Counter(row.doc_id for row in mix.whole_rows().collect())
    assert all(
        abs(copies[row.doc_id] * row.tokens - row.taken) <= row.tokens / 2
        for row in rows
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, sized, mix, tight_limits):
    baseline = collect_by_id(mix.taken())
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_by_id(plan_weighted_mix(sized.repartition(7)).taken()) == baseline
        )
        assert collect_by_id(plan_weighted_mix(sized, seed=1).taken()) != baseline


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_dataframe(spark, make_dirty_documents()))
    mix = plan_mix(docs, word_count("text"))
    rows = mix.taken().collect()
    assert len(rows) == 8 and sum(row.taken for row in rows) == pytest.approx(
        1.5 * 7 * 80, abs=2
    )
    assert [
        (row["size"], row.target, row.taken) for row in rows if row.source is None
    ] == [(0, 0, 0)]
    assert mix.whole_rows().columns == docs.columns
    with pytest.raises(InputError):
        plan_mix(docs, word_count("text"), shards=0)
