"""Skew-aware ranking and aggregation within groups.

A window function processes each group in a single task. These operators use windows for regular groups, and fall
back to aggregation or a range sort for hot groups larger than ``GROUP_ROWS``. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from earshot.limits import GROUP_ROWS
from earshot.operators.joins import lookup
from earshot.runtime import materialize

Order = Sequence[Column | str]


def top_n_rows(table: DataFrame, order: Order, n: int, name: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only those rows reach the single-partition window."""
    return (
        table.orderBy(*order)
        .limit(n)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    table: DataFrame, keys: Sequence[str], order: Order, n: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    With a literal limit, Spark keeps only ``n`` rows per group and partition before the shuffle, so no
    single task receives an entire hot group.
    """
    if n > int(
        table.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_within_group(table, keys, order, name).filter(col(name) <= n)
    return _window_rank(table, keys, order, name).filter(col(name) <= n)


def number_rows(table: DataFrame, order: Order, name: str) -> DataFrame:
    """Number all rows from 1 using a range sort and per-partition offsets. ``order`` must be a total ordering."""
    sorted_df = materialize(
        table.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # The offsets have one row per partition, regardless of table size.
    partition_stats = sorted_df.groupBy("_part").agg(
        count("*").alias("rows"), F.max("_row").alias("last")
    )
    offsets = partition_stats.selectExpr(
        "_part", "sum(rows) OVER (ORDER BY _part) - last AS _offset"
    )
    return sorted_df.join(broadcast(offsets), "_part").select(
        *table.columns, F.expr("_row + _offset").alias(name)
    )


def running_total(
    numbered: DataFrame, position_col: str, value_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, ordered by the ``position_col`` assigned by ``number_rows``."""
    # Only the block totals (one per GROUP_ROWS rows) pass through the single-partition window.
    with_blocks = numbered.withColumn(
        "_block", F.expr(f"{position_col} DIV {GROUP_ROWS.of(numbered)}")
    )
    preceding_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        with_blocks.groupBy("_block")
        .agg(F.sum(value_col).alias("total"))
        .select(
            "_block",
            coalesce(F.sum("total").over(preceding_window), lit(0)).alias("_offset"),
        )
    )
    block_cumsum = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy(position_col)
    )
    return with_blocks.join(offsets, "_block").select(
        *numbered.columns, (col("_offset") + block_cumsum).alias(name)
    )


def rank_within_group(
    table: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str = "rank",
    at_most: int | None = None,
) -> DataFrame:
    """Rank the rows of each group from 1. ``at_most`` is an upper bound on group size, if known."""
    regular_rows, hot_rows = split_hot_groups(table, keys, at_most)
    ranked = _window_rank(regular_rows, keys, order, name)
    if hot_rows is None:
        return ranked
    numbered = number_rows(hot_rows, [*keys, *order], "_position")
    group_starts = materialize(
        numbered.groupBy(*keys).agg(F.min("_position").alias("_start"))
    )
    rank = F.expr("CAST(_position - _start + 1 AS INT)").alias(name)
    return ranked.unionByName(
        lookup(numbered, group_starts, keys).select(*table.columns, rank)
    )


def with_group_aggregates(
    table: DataFrame,
    keys: Sequence[str],
    at_most: int | None = None,
    **agg_exprs: Column,
) -> DataFrame:
    """Add group-level aggregates to each row. ``at_most`` is an upper bound on group size, if known."""
    regular_rows, hot_rows = split_hot_groups(table, keys, at_most)
    window = Window.partitionBy(*keys)
    with_aggs = regular_rows.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    )
    if hot_rows is None:
        return with_aggs
    hot_aggs = materialize(
        hot_rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    )
    return with_aggs.unionByName(lookup(hot_rows, hot_aggs, keys))


def group_size_bound(
    table: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> int:
    """Return an upper bound on group size: ``at_most`` if within the per-task limit, otherwise the actual maximum."""
    if at_most is not None and at_most <= GROUP_ROWS.of(table):
        return at_most
    return table.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def split_hot_groups(
    table: DataFrame, keys: Sequence[str], at_most: int | None = None, load: str = "1"
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups, whose total ``load`` exceeds the per-task limit.

    The second result is None if there are no hot groups.
    """
    row_limit = GROUP_ROWS.of(table)
    if at_most is not None and at_most <= row_limit:
        return table, None
    table = materialize(table)
    group_loads = table.groupBy(*keys).agg(F.expr(f"sum({load})").alias("_load"))
    hot_keys = materialize(group_loads.filter(col("_load") > row_limit).select(*keys))
    if hot_keys.isEmpty():
        return table, None
    regular_rows, hot_rows = (
        lookup(table, hot_keys, keys, how).select(*table.columns)
        for how in ("left_anti", "left_semi")
    )
    return regular_rows, hot_rows


def _window_rank(
    table: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    return table.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
