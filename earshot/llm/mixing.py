"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size token blocks.

1. Allocate the token budget by weight. Cap sources that would exceed the epoch limit and redistribute the excess.
2. Split the budget into fixed-size blocks. Assign each block to the source with the highest quotient
   target / (2 * blocks so far + 1), filling shards in order. Every shard gets an integer quota for each
   source, and every prefix of the shards is mixed as evenly as whole blocks allow.
3. Arrange each source's documents in a ring, in seeded random order. Read blocks from a seeded starting
   offset, wrapping around, so no token is repeated before all have been used.

All tables stay distributed, including the per-source table, and rows may be arbitrarily skewed across sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.errors import InputError
from earshot.functions.draws import SEED, uniform
from earshot.llm.corpus import unwrap_rows, wrap_rows
from earshot.operators.windows import number_rows, rank_within_group
from earshot.runtime import materialize, release, get_shuffle_partitions

WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SHARDS = 16
# Each source's rounding error is less than one block, and the cost does not depend on the number of blocks.
BLOCK_TOKENS = 8


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``sources`` has each source's size and target, the ``begin`` and ``finish`` token offsets of its blocks on the
    unrolled ring, and its cumulative block count per shard (``through``). ``placed`` joins these to each input
    row and adds ``position``, the row's token offset on the ring.
    """

    sources: DataFrame
    placed: DataFrame
    block_tokens: int

    def quotas(self) -> DataFrame:
        """Return the block count for each source and shard as ``source, shard, blocks``."""
        blocks_sql = "transform(through, (total, shard) -> total - coalesce(get(through, shard - 1), 0))"
        return self.sources.selectExpr(
            "origin.source", f"posexplode({blocks_sql}) AS (shard, blocks)"
        )

    def taken(self) -> DataFrame:
        """Return each row with ``size``, its source's ``source_size`` and ``target``, and the token count ``taken``.

        ``taken_by_shard`` breaks that count down by shard.
        """
        size_columns = {name: col(name) for name in ("size", "source_size", "target")}
        block_bounds = "coalesce(get(through, shard - 1), 0)", "total"
        token_bounds = (
            f"(begin + {self.block_tokens} * {count})" for count in block_bounds
        )
        by_shard = expr(
            f"transform(through, (total, shard) -> {_token_overlap_sql(*token_bounds)})"
        )
        return unwrap_rows(
            self.placed,
            **size_columns,
            taken=expr(_token_overlap_sql()),
            taken_by_shard=by_shard,
        )

    def spans(self) -> DataFrame:
        """Return one row per sampled token span, with its ``shard``, ``first_token`` and ``n_tokens``."""
        overlaps_sql = f"""filter(
            transform(through, (total, shard) -> struct(
                shard,
                greatest(begin + {self.block_tokens} * coalesce(get(through, shard - 1), 0) - start, 0) AS first,
                least(begin + {self.block_tokens} * total - start, size) AS stop)),
            overlap -> overlap.first < overlap.stop)"""
        spans = (
            self.placed.filter("size > 0")
            .withColumn(
                "lap", expr("explode(sequence(0, finish DIV greatest(source_size, 1)))")
            )
            .withColumn("start", expr("position + lap * source_size"))
            .selectExpr("row", f"inline({overlaps_sql}) AS (shard, first, stop)")
        )
        return unwrap_rows(
            spans,
            shard=col("shard"),
            first_token=col("first"),
            n_tokens=expr("stop - first"),
        )

    def whole_rows(self) -> DataFrame:
        """Repeat each row once for every time it is sampled.

        At most two rows per source are partially sampled; their counts are rounded. Rows without tokens are dropped.
        """
        copies = F.round(try_divide(expr(_token_overlap_sql()), "size")).cast("int")
        return unwrap_rows(
            self.placed.select("row", explode(array_repeat(lit(0), copies)))
        )


def plan_mix(
    rows: DataFrame,
    size: Column,
    weights: DataFrame | Sequence[float] = WEIGHT_CYCLE,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
    shards: int = SHARDS,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the token count of a table with ``doc_id`` and ``source`` columns.

    ``weights`` is a ``source, weight`` table, or a sequence assigned round-robin to the sources sorted by name,
    nulls last. Null is treated as a regular source, and sources without a positive weight are not sampled. Each
    source comes within about a block of its target, and no token is used more than ``ceil(max_epochs)`` times.

    A null or negative ``size`` counts as 0. Quotient ties are broken by ascending source name. Duplicate rows each
    count, and those with the same id and size are ordered by a hash of ``text``, if that column exists.
    """
    if shards < 1 or budget_share < 0 or max_epochs < 0 or block_tokens < 1:
        raise InputError(
            "A mix needs a shard, blocks of a token or more, and no negative budget or epochs."
        )
    # Wrap the source in a struct to get a null-safe join key.
    keyed = wrap_rows(
        rows, origin=struct("source"), size=greatest(size.cast("bigint"), lit(0))
    )
    keyed = keyed.withColumn("draw", uniform("row.doc_id", "size", seed=seed))
    # Split each source's ring into range buckets (arcs) that fit in one task. The bucket count does not affect results.
    keyed = keyed.withColumn(
        "arc", ceil(col("draw") * (4 * get_shuffle_partitions(rows)))
    )
    buckets = materialize(
        keyed.groupBy("origin", "arc").agg(F.sum("size").alias("arc_size"))
    )

    weighted = materialize(
        _with_weights(
            buckets.groupBy("origin").agg(F.sum("arc_size").alias("source_size")),
            weights,
        )
    )
    targets = _with_targets(
        weighted.withColumn("cap", col("source_size") * float(max_epochs)), budget_share
    )
    first_block = expr(
        f"pmod(xxhash64({seed}, origin), greatest(source_size DIV {block_tokens}, 1))"
    )
    sources = materialize(
        targets.join(_apportion(targets, block_tokens, shards), "origin")
        .select(
            "origin",
            "source_size",
            "target",
            "through",
            (block_tokens * first_block).alias("begin"),
        )
        .withColumn("finish", col("begin") + block_tokens * element_at("through", -1))
    )
    release(weighted)

    offsets = buckets.select(
        "origin",
        "arc",
        _exclusive_running_sum("arc_size", ["origin"], "arc").alias("arc_start"),
    )
    tiebreakers = [xxhash64("row.text")] if "text" in rows.columns else []
    position = col("arc_start") + _exclusive_running_sum(
        "size", ["origin", "arc"], "draw", *tiebreakers
    )
    positioned = keyed.join(
        offsets.join(sources, "origin"), ["origin", "arc"]
    ).withColumn("position", position)
    return MixPlan(sources, positioned, block_tokens)


def _token_overlap_sql(begin: str = "begin", finish: str = "finish") -> str:
    """Build SQL that counts a row's tokens between two offsets on its source's unrolled ring."""

    def count_tokens_before(offset: str) -> str:
        return f"({offset} DIV source_size * size + least(greatest({offset} % source_size - position, 0), size))"

    return (
        f"IF(size = 0, 0, {count_tokens_before(finish)} - {count_tokens_before(begin)})"
    )


def _exclusive_running_sum(
    column: str, keys: list[str], *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window) - col(column)


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(struct("source").alias("origin")).agg(
            F.max("weight").alias("weight")
        )
        sources = sources.join(source_weights, "origin", "left")
    else:
        weight_cycle = lit([float(weight) for weight in weights])
        numbered = number_rows(sources, [asc_nulls_last("origin.source")], "number")
        sources = numbered.withColumn(
            "weight", weight_cycle[(col("number") - 1) % len(weights)]
        )
    return sources.selectExpr(
        "origin",
        "source_size",
        "greatest(nanvl(CAST(weight AS DOUBLE), 0), 0) AS weight",
    )


def _with_targets(sources: DataFrame, budget_share: float) -> DataFrame:
    """Add a ``target`` token count proportional to ``weight`` and limited to ``cap``."""
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (
            col("cap") <= col("weight") * tokens_per_weight
        )
        n_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least("cap", col("weight") * tokens_per_weight)
            )
        tokens_per_weight = (
            budget_share * total_tokens - capped_tokens
        ) / uncapped_weight
        prev_n_capped = n_capped


def _apportion(sources: DataFrame, block_tokens: int, shards: int) -> DataFrame:
    """Return each source's cumulative block allocation at the end of each shard as ``origin, through``.

    Blocks with a quotient of at least half a block are allocated, which rounds every target to the nearest
    block count its cap allows. Rounding error is under one block per source, so at each shard boundary lower and
    upper bounds decide all but a few blocks per source. Only those remaining candidates are enumerated and ranked.
    """
    quotas = sources.selectExpr(
        "origin",
        f"target / {block_tokens} AS claim",
        f"floor(least(target / {block_tokens} + 0.5, cap / {block_tokens})) AS most",
    )
    n_sources, total_quota, total_blocks = quotas.agg(
        F.count("*"), F.sum("claim"), F.sum("most")
    ).first()

    def estimate_allocation(n_blocks: Column) -> Column:
        scale = greatest(n_blocks / (total_quota or 1.0), lit(0.0))
        return least("most", floor(scale * col("claim") + 0.5))

    bounds = (
        quotas.withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
        .withColumn("house", expr(f"(shard + 1) * {total_blocks or 0}L DIV {shards}"))
        .withColumns(
            {
                "safe": estimate_allocation(col("house") - n_sources),
                "reach": estimate_allocation(col("house") + n_sources),
            }
        )
    )
    candidates = bounds.filter("reach > safe").selectExpr(
        "*", "explode(sequence(safe, reach - 1)) AS held"
    )
    order_by = [expr("claim / (2 * held + 1)").desc(), asc_nulls_last("origin.source")]
    unallocated = bounds.groupBy("shard").agg(
        (F.max("house") - F.sum("safe")).alias("vacant")
    )
    ranked = rank_within_group(
        candidates, ["shard"], order_by, at_most=3 * n_sources
    ).join(broadcast(unallocated), "shard")
    selected = ranked.filter("rank <= vacant").selectExpr(
        "origin", "shard", "held + 1 AS safe"
    )
    return (
        selected.unionByName(bounds.select(*selected.columns))
        .groupBy("origin", "shard")
        .agg(F.max("safe").alias("total"))
        .groupBy("origin")
        .agg(sort_array(collect_list("total")).alias("through"))
    )
