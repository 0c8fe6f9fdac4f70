"""Upserts on plain Parquet, with a cost that scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit, max_by, pmod, struct, xxhash64

from earshot.operators.joins import union_by_name
from earshot.runtime import create_local_dataframe
from earshot.sources.store import Store

NUM_SLOTS = 1 << 16
# Parquet stores the min and max slot of each page, so smaller pages allow more data skipping.
PAGE_ROWS = 512
# Maximum number of slot ranges pushed down to a scan. Small tables skip pruning, as a full scan is just as fast.
MAX_RANGES = 256
SMALL_TABLE_BYTES = 1 << 20
MIN_PARTS_TO_COMPACT = 4


class TablePart(NamedTuple):
    """A stored part of ``size`` bytes containing the changes from batches ``first`` through ``last``."""

    name: str
    first: int
    last: int
    size: int


class UpsertTable:
    """A keyed, merge-on-read table to which each micro-batch writes only its changed rows.

    Reads return the latest row for each key. Each batch is written at most once, to its own directory, and works
    from the snapshot preceding it, so replaying a batch after a restart is idempotent. When the latest parts are
    similar in size, a batch compacts them into its own part, and subsequent reads skip them. A large part is only
    rewritten once an equal amount of new data has arrived, so the number of parts grows logarithmically.

    Rows are sorted by *slot*, a hash bucket of the ``filed_by`` columns (the key by default). A lookup on these
    columns opens every file's page index, but reads only the pages that may contain the matching slots.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        schema: str,
        filed_by: Sequence[str] = (),
    ):
        self.batches = store.folder(name)
        self.keys = list(keys)
        self.filed_by = list(filed_by or keys)
        self.empty = create_local_dataframe(
            store.spark, [], f"{schema}, _batch bigint, _slot int"
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``.

        If given, ``matching`` filters rows with a semi join on all its columns, which must be immutable per key.
        """
        parts = self.parts(before)
        history_df = self._rows(parts)
        if matching is not None:
            if (
                set(self.filed_by) <= set(matching.columns)
                and sum(part.size for part in parts) > SMALL_TABLE_BYTES
            ):
                history_df = history_df.filter(self._in_slots_of(matching))
            history_df = history_df.join(matching, matching.columns, "left_semi")
        return self._newest(history_df).drop("_batch", "_slot")

    def upsert(self, batch_id: int, get_changes: Callable[[], DataFrame]) -> None:
        """Write a batch's inserted and updated rows, unless the batch is already committed."""
        parts = self.parts()
        if parts and parts[0].last >= batch_id:
            return
        name = f"batch-{batch_id:010d}"
        df = get_changes().withColumns(
            {"_batch": lit(batch_id).cast("bigint"), "_slot": self._slot()}
        )
        if to_compact := parts[: count_parts_to_compact([part.size for part in parts])]:
            name = f"{name}-from-{to_compact[-1].first}"
            df = self._newest(df.unionByName(self._rows(to_compact)))
        self.batches.write(
            name, df.orderBy("_slot"), **{"parquet.page.row.count.limit": PAGE_ROWS}
        )

    def parts(self, before: int | None = None) -> list[TablePart]:
        """List the committed parts that have not been superseded by compaction, newest first."""
        parts = []
        for name in reversed(self.batches.children()):
            last, _, first = name.removeprefix("batch-").partition("-from-")
            if (before is None or int(last) < before) and self.batches.has(name):
                parts.append(
                    TablePart(
                        name, int(first or last), int(last), self.batches.size(name)
                    )
                )
                before = parts[-1].first
        return parts

    def _rows(self, parts: Sequence[TablePart]) -> DataFrame:
        part_dfs = [
            self.batches.read(part.name, self.empty.schema).select(*self.empty.columns)
            for part in parts
        ]
        return union_by_name(part_dfs) if part_dfs else self.empty

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.empty.columns), "_batch").alias("newest")
        return df.groupBy(*self.keys).agg(latest_row).select("newest.*")

    def _slot(self) -> Column:
        return pmod(xxhash64(*self.filed_by), lit(NUM_SLOTS)).cast("int")

    def _in_slots_of(self, matching: DataFrame) -> Column:
        """Build a predicate of ORed slot ranges; Parquet's page index uses only the min and max of a long IN list."""
        ranges = compute_covering_ranges(
            matching.agg(collect_set(self._slot())).first()[0], MAX_RANGES
        )
        if 2 * sum(high - low + 1 for low, high in ranges) > NUM_SLOTS:
            return lit(True)
        # Parts written without slots are scanned in full.
        return expr(
            " OR ".join(
                [
                    "_slot IS NULL",
                    *(f"_slot >= {low} AND _slot <= {high}" for low, high in ranges),
                ]
            )
        )


def compute_covering_ranges(
    slots: Sequence[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Return the tightest cover of the slots by up to ``max_ranges`` inclusive ranges, split at the widest gaps."""
    if not len(slots):
        return []
    sorted_slots = np.unique(slots)
    widest_gaps = np.argsort(-np.diff(sorted_slots), kind="stable")[: max_ranges - 1]
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(sorted_slots, np.sort(widest_gaps) + 1)
    ]


def count_parts_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest parts to compact: the most where none exceeds half their total size, or 0."""
    stats = enumerate(
        zip(accumulate(sizes), accumulate(sizes, max), strict=True), start=1
    )
    return max(
        (
            n
            for n, (total, largest) in stats
            if n >= MIN_PARTS_TO_COMPACT and 2 * largest <= total
        ),
        default=0,
    )
