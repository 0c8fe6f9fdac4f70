"""Split a corpus into size-balanced shards, keeping all rows of a group in the same shard.

Groups are sorted deterministically and each shard takes a contiguous range of them. A binary search finds the
smallest capacity at which greedy packing fits into the requested number of shards, which determines the split points.

Packing needs exact group boundaries only at the split points. Spark therefore aggregates *runs* of groups that
share a key prefix, the search treats each run as splittable anywhere, and the runs it splits are refined by
another aggregation. Once all split points fall on real boundaries, they are optimal. The driver holds a few
hundred aggregates per shard and pass, regardless of the number of groups.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    left,
    lit,
    sha2,
    substring,
    when,
)

from earshot.errors import InputError
from earshot.llm.corpus import unwrap_rows, wrap_rows
from earshot.operators.windows import number_rows
from earshot.runtime import create_local_dataframe, materialize, release

# A sort key is a one-letter prefix that orders oversized groups first, followed by a hex digest.
OVERSIZED, ORDINARY = "a", "b"
REFINEMENT_DIGITS = 2


class Run(NamedTuple):
    """Aggregated totals for the groups whose keys start with ``prefix``."""

    prefix: str
    size: int
    rows: int
    groups: int


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group: Column
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive index within the shard, to a DataFrame with a ``doc_id``.

    Rows with the same ``group`` (string or binary; null equals empty) are contiguous and ordered by id. For the
    given group order, the splits minimize the largest shard, measured by ``size`` (null or negative counts as 0).
    Groups are ordered by hash so that shards are evenly mixed, except that groups larger than the mean shard size
    come first, leaving one contiguous range for the rest. With fewer groups than shards, the trailing
    shards are empty. Duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise InputError("There must be at least one shard.")
    digest = substring(sha2(coalesce(group.cast("binary"), lit(b"")), 256), 1, 32)
    sized = wrap_rows(df, digest=digest, size=greatest(size.cast("bigint"), lit(0)))
    groups = materialize(
        sized.groupBy("digest").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )
    total_size = groups.agg(F.sum("size")).first()[0] or 0
    # Safe to collect: fewer than num_shards groups can exceed the mean shard size.
    oversized = [
        row.digest
        for row in groups.filter(col("size") > total_size // num_shards).collect()
    ]
    sort_key = concat(
        when(col("digest").isin(oversized), OVERSIZED).otherwise(ORDINARY), "digest"
    )
    offsets = _shard_row_offsets(groups.withColumn("key", sort_key), num_shards)
    release(groups)

    # Row numbering uses a range-partitioned sort, which spreads even a very large group across many tasks.
    order = ["key", asc_nulls_last("row.doc_id")]
    numbered = number_rows(sized.select("row", sort_key.alias("key")), order, "number")
    sharded = numbered.withColumn("shard", find_floor_index(offsets, col("number") - 1))
    return unwrap_rows(
        sharded, shard=col("shard"), slot=col("number") - 1 - get(lit(offsets), "shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new Parquet partitions ``shard=<number>``, sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_floor_index(sorted_values: list[int], value: Column) -> Column:
    """Binary search an ascending list for the index of the last element <= ``value``, or 0 if there is none."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lit(sorted_values), index + step) <= value, index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _shard_row_offsets(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the starting row offset of each shard."""
    runs = _expand_prefixes(groups, {OVERSIZED, ORDINARY})
    while True:
        layout = RunLayout(runs)
        splits = layout.minimax_cuts(num_shards)
        run_indices = [bisect_right(layout.borders, split) - 1 for split in splits]
        split_run_indices = [
            i for i, split in zip(run_indices, splits) if layout.borders[i] != split
        ]
        if not split_run_indices:
            row_offsets = [0, *accumulate(run.rows for run in runs)]
            return [0, *(row_offsets[i] for i in run_indices)]
        # Split points shift slightly once boundaries are known, so refine the adjacent runs in the same pass.
        to_refine = {
            run.prefix
            for i in split_run_indices
            for run in runs[max(0, i - 1) : i + 2]
            if run.groups > 1
        }
        runs = sorted(
            [run for run in runs if run.prefix not in to_refine]
            + _expand_prefixes(groups, to_refine)
        )


def _expand_prefixes(groups: DataFrame, prefixes: set[str]) -> list[Run]:
    """Subdivide the runs with the given prefixes into finer runs, sorted by prefix."""
    prefix_df = create_local_dataframe(
        groups.sparkSession, ([prefix] for prefix in prefixes), "parent string"
    )
    parents = array(
        *(
            substring("key", 1, length)
            for length in {len(prefix) for prefix in prefixes}
        )
    )
    totals = (
        groups.withColumn("parent", explode(parents))
        .join(broadcast(prefix_df), "parent")
        .groupBy(left("key", F.length("parent") + REFINEMENT_DIGITS))
        .agg(F.sum("size"), F.sum("rows"), count("*"))
    )
    return sorted(Run(*row) for row in totals.collect())


class RunLayout:
    """Runs indexed by cumulative size. A split may fall on a run boundary or anywhere inside a multi-group run."""

    def __init__(self, runs: list[Run]):
        self.runs = runs
        self.borders = [0, *accumulate(run.size for run in runs)]
        self.total = self.borders[-1]

    def minimax_cuts(self, num_shards: int) -> list[int]:
        """Return the end offsets of all shards but the last, minimizing the largest shard."""
        capacity = bisect_left(
            range(self.total),
            True,
            key=lambda size: self.walk(size, num_shards)[-1] == self.total,
        )
        # Greedy packing would leave all the slack in the last shard. Any split that lets the remainder fit
        # is equally optimal, so choose the one closest to an even split.
        reverse_offsets = RunLayout(self.runs[::-1]).walk(capacity, num_shards)
        splits = [0]
        for remaining in range(num_shards - 1, 0, -1):
            target_size = (self.total - splits[-1]) // (remaining + 1)
            splits.append(
                max(
                    self.reach(splits[-1], min(target_size, capacity)),
                    self.total - reverse_offsets[remaining],
                )
            )
        return splits[1:]

    def walk(self, capacity: int, num_shards: int) -> list[int]:
        """Return the end offsets after greedily filling 0, 1, ..., ``num_shards`` shards."""
        return list(accumulate([capacity] * num_shards, self.reach, initial=0))

    def reach(self, start: int, capacity: int) -> int:
        """Return the last split point within ``capacity`` of ``start``. A group over capacity gets its own shard."""
        end = start + max(capacity, 1)
        if end >= self.total:
            return self.total
        index = bisect_right(self.borders, end) - 1
        if self.runs[index].groups > 1:
            return end
        return (
            self.borders[index]
            if self.borders[index] > start
            else self.borders[index + 1]
        )
