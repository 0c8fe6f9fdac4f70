"""Score each basket's candidate items by summing contributions from weighted sources.

A source is a neighbour's basket or an aggregate of many baskets. Its items are shuffled in chunks and exploded only
after the shuffle, in the task that sums and ranks them.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from earshot.functions.numbers import rank_key
from earshot.limits import GROUP_ROWS
from earshot.operators.joins import salted_join, union_by_name
from earshot.operators.windows import (
    rank_within_group,
    split_hot_groups,
    with_group_aggregates,
)
from earshot.runtime import task_count

ITEMS_PER_CHUNK = 512
_CHUNK_COUNT_SQL = f"ceil(source_size / {ITEMS_PER_CHUNK})"


def _chunk_source_items(source_items: DataFrame) -> DataFrame:
    """Pack ``source, source_size, item, strength`` into bounded-size chunks of ``source, part, items, strengths``.

    Each item counts ``strength`` times, or once if its source's strengths are null.
    """
    chunk_id = expr(f"pmod(xxhash64(item), {_CHUNK_COUNT_SQL}) AS part")
    chunks = source_items.groupBy("source", chunk_id).agg(
        expr("collect_list(struct(item, strength)) AS stock")
    )
    return chunks.selectExpr(
        "source",
        "part",
        "stock.item AS items",
        "array_compact(stock.strength) AS strengths",
    )


def outside_chunks_sql(n_items: int) -> str:
    """Return SQL testing whether an ``item`` in a basket of ``size`` is beyond the chunks needed for ``n_items``."""
    return f"pmod(xxhash64(item), ceil(size / {ITEMS_PER_CHUNK})) >= {math.ceil(n_items / ITEMS_PER_CHUNK)}"


def baskets_as_sources(train: DataFrame) -> DataFrame:
    """Convert each basket to a source of its own tracks."""
    return train.selectExpr(
        "basket AS source", "size AS source_size", "item", "double(NULL) AS strength"
    )


def self_exclusion_weights(targets: DataFrame) -> DataFrame:
    """Weight each basket's own tracks by negative infinity, which excludes them without an anti-join."""
    return targets.selectExpr(
        "basket",
        "depth",
        "basket AS source",
        "size AS source_size",
        "double('-inf') AS weight",
    )


def scoring_partition_count(df: DataFrame, n_candidates: float) -> int:
    """Return the number of ``basket`` partitions for summing and ranking ``n_candidates`` candidates."""
    # Spark does not treat a single partition as partitioned by a key, and would shuffle it for a join.
    return max(2, task_count(df, n_candidates, least=50_000, most=2_000_000))


def aggregate_scores(
    weights: DataFrame,
    source_items: DataFrame,
    n_candidates: float,
    max_per_basket: int | None,
) -> Iterator[tuple[DataFrame, int | None]]:
    """Sum ``basket, depth, source, source_size, weight`` over the sources' items into ``basket, depth, item, score``.

    Yields score DataFrames, each with an upper bound on its rows per basket, if any. A regular basket is aggregated in
    a single task that can then rank it; baskets with too many candidates for one task are spread across tasks by item.
    """
    chunks = _chunk_source_items(source_items)
    n_partitions = scoring_partition_count(weights, n_candidates)
    # The neighbour relation is symmetric, so bounding a basket's candidates also bounds the baskets joined to a chunk.
    is_bounded = max_per_basket is not None and max_per_basket <= GROUP_ROWS.of(weights)

    def compute_scores(weight_subset: DataFrame, *partition_cols: str) -> DataFrame:
        chunk_weights = weight_subset.withColumn(
            "part", expr(f"explode(sequence(0L, {_CHUNK_COUNT_SQL} - 1))")
        )
        join_keys = ["source", "part"]
        return (
            (
                chunk_weights.join(chunks, join_keys)
                if is_bounded
                else salted_join(chunk_weights, chunks, join_keys)
            )
            .repartition(n_partitions, *partition_cols)
            .selectExpr(
                "basket",
                "depth",
                "weight",
                "strengths",
                "posexplode(items) AS (place, item)",
            )
            .groupBy("basket", "depth", "item")
            .agg(expr("sum(weight * coalesce(get(strengths, place), 1D)) AS score"))
        )

    regular, hot = split_hot_groups(
        weights, ["basket"], max_per_basket, load="source_size"
    )
    yield compute_scores(regular, "basket"), GROUP_ROWS.of(weights)
    if hot is not None:
        yield compute_scores(hot, "basket", "source", "part"), None


def rank_by_score(scores: DataFrame, max_per_basket: int | None) -> DataFrame:
    """Rank each basket's items by descending score, breaking ties at nine decimal places by track name."""
    keyed = scores.withColumn("key", rank_key("score"))
    return rank_within_group(
        keyed, ["basket"], [desc("key"), "item"], at_most=max_per_basket
    ).drop("key")


def rank_candidates(
    weights: DataFrame,
    source_items: DataFrame,
    n_candidates: float,
    max_per_basket: int | None,
) -> DataFrame:
    """Rank the positive scores from ``aggregate_scores`` into ``basket, depth, item, score, list_length, rank``."""
    return union_by_name(
        rank_by_score(
            with_group_aggregates(
                scores.filter("score > 0"), ["basket"], max_rows, list_length=count("*")
            ),
            max_rows,
        )
        for scores, max_rows in aggregate_scores(
            weights, source_items, n_candidates, max_per_basket
        )
    )
