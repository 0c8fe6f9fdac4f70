"""Vector DataFrames and their three distributed operations: map, sum and pairwise comparison.

Sparse vectors are stored in the ``indices`` and ``values`` columns; dense vectors use only ``values``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.errors import InputError
from earshot.limits import BLOCK_ROWS, MODEL_BYTES
from earshot.operators.joins import TILE_COLUMNS, fits_broadcast, add_tile_columns
from earshot.operators.linalg.blocks import Block, SparseRows, group_sums_like
from earshot.runtime import checkpoint

VECTOR_COLUMNS = ("indices", "values")
SQUARED_NORM_SQL = "aggregate(values, 0D, (total, value) -> total + value * value)"
# A task processes its partition in chunks of about this many bytes or rows.
CHUNK_BYTES = 64 << 20
CHUNK_ROWS = 60_000
# Points compared with a block of centres at a time; keeps arrays small enough for the allocator to reuse.
SLICE_ROWS = 512
# Arrays are summed in segments of this many elements, one task per segment.
SEGMENT_CELLS = 1 << 20
# Approximate maximum number of partial sums that one task merges for a segment.
FAN_IN = 128

Columns = dict[str, np.ndarray | pa.Array | list]
PartialAggregator = Callable[[pa.Table], Iterable[np.ndarray]]


def vector_columns(table: DataFrame) -> list[str]:
    return [column for column in VECTOR_COLUMNS if column in table.columns]


def arrow_to_block(rows: pa.Table, width: int) -> Block:
    """Convert the vector columns of an Arrow table to a block."""
    list_array = rows["values"].combine_chunks()
    values = list_array.flatten().to_numpy()
    if "indices" not in rows.column_names:
        return values.reshape(len(rows), width)
    indices = rows["indices"].combine_chunks().flatten().to_numpy()
    return SparseRows(
        list_array.value_lengths().to_numpy().astype(np.int64), indices, values, width
    )


def block_to_columns(block: Block) -> Columns:
    """Convert a block to Arrow vector columns; the inverse of ``arrow_to_block``."""
    if isinstance(block, np.ndarray):
        offsets = np.arange(len(block) + 1, dtype=np.int32) * block.shape[1]
        return {
            "values": pa.ListArray.from_arrays(
                offsets, block.astype(np.float64).reshape(-1)
            )
        }
    offsets = np.append(block.starts, len(block.values)).astype(np.int32)
    return {
        "indices": pa.ListArray.from_arrays(offsets, block.indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, block.values.astype(np.float64)),
    }


def columns_except(rows: pa.Table, *exclude: str) -> Columns:
    return {name: rows[name] for name in rows.column_names if name not in exclude}


def schema_ddl(table: DataFrame, *exclude: str) -> str:
    """Return the table's schema as a DDL string, omitting the ``exclude`` columns."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in table.dtypes if name not in exclude
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a partition's Arrow batches into non-empty tables of about ``CHUNK_BYTES`` or ``CHUNK_ROWS``."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(buffered.nbytes for buffered in buffer) >= CHUNK_BYTES
            or sum(map(len, buffer)) >= CHUNK_ROWS
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_slices(rows: pa.Table, size: int) -> Iterator[pa.Table]:
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def map_chunks(
    table: DataFrame, work: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each chunk of each partition; it yields batches of output columns."""

    def process_partition(batches):
        for chunk in iter_chunks(batches):
            for columns in work(chunk):
                yield from pa.table(columns).to_batches()

    return table.mapInArrow(process_partition, schema)


class SparseSegment(NamedTuple):
    """The flat indices and values of the non-zero elements in one segment of the array at index ``slot``."""

    slot: int
    cells: np.ndarray
    values: np.ndarray


def sum_cells(
    table: DataFrame,
    partial_agg: PartialAggregator,
    n_cells: int,
    n_chunks: int,
    filled: float = math.inf,
) -> list[SparseSegment]:
    """Sum the arrays from ``partial_agg`` by slot, over about ``n_chunks`` chunks that each yield ``n_cells`` elements.

    Only non-zero elements are shuffled. Segments are tree-aggregated on the executors until the result
    is small enough to collect. The same element may still appear in several of the returned segments.
    ``filled`` is an optional upper bound on the total non-zero count across all partial results.
    """
    schema = "slot int, piece int, cells binary, sums binary"

    def encode_segment(slot: int, segment_id: int, values: np.ndarray) -> Columns:
        cells = np.flatnonzero(values != 0).astype(np.int32)
        sums = values[cells].astype(np.float64).tobytes()
        return {
            "slot": np.int32([slot]),
            "piece": np.int32([segment_id]),
            "cells": [cells.tobytes()],
            "sums": [sums],
        }

    def emit_segments(chunk: pa.Table) -> Iterator[Columns]:
        for slot, array in enumerate(partial_agg(chunk)):
            flat = np.ravel(array)
            for segment_id, start in enumerate(range(0, len(flat), SEGMENT_CELLS)):
                yield encode_segment(
                    slot, segment_id, flat[start : start + SEGMENT_CELLS]
                )

    def merge_segments(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SEGMENT_CELLS)
        for batch in batches:
            for row in batch.to_pylist():
                total[np.frombuffer(row["cells"], np.int32)] += np.frombuffer(
                    row["sums"]
                )
        yield pa.record_batch(encode_segment(key[0].as_py(), key[1].as_py(), total))

    segments_df = map_chunks(table, emit_segments, schema)
    while (
        n_chunks > 4 * FAN_IN
        or n_chunks > 1
        and min(n_chunks * n_cells, filled) > 4 * SEGMENT_CELLS
    ):
        n_chunks = math.ceil(n_chunks / FAN_IN)
        branches_df = segments_df.withColumn("branch", spark_partition_id() % n_chunks)
        segments_df = branches_df.groupBy("slot", "piece", "branch").applyInArrow(
            merge_segments, schema
        )
    return [
        SparseSegment(
            slot,
            np.frombuffer(cells, np.int32) + segment_id * SEGMENT_CELLS,
            np.frombuffer(sums),
        )
        for slot, segment_id, cells, sums in zip(
            *segments_df.toArrow().to_pydict().values(), strict=True
        )
    ]


def sum_arrays(
    table: DataFrame,
    partial_agg: PartialAggregator,
    shapes: Sequence[tuple],
    n_chunks: int,
    filled: float = math.inf,
) -> Iterator[np.ndarray]:
    """Sum arrays of the given ``shapes`` with ``sum_cells`` and densify the results one at a time."""
    segments = sum_cells(
        table, partial_agg, sum(map(math.prod, shapes)), n_chunks, filled
    )
    return (assemble_array(segments, slot, shape) for slot, shape in enumerate(shapes))


def assemble_array(
    segments: Iterable[SparseSegment], slot: int, shape: tuple
) -> np.ndarray:
    """Sum the segments for ``slot`` into a dense array."""
    total = np.zeros(math.prod(shape))
    for segment in segments:
        if segment.slot == slot:
            total[segment.cells] += segment.values
    return total.reshape(shape)


def check_model_size(table: DataFrame, cells: int, description: str) -> None:
    """Raise ``InputError`` if the model would be too large to send to the executors."""
    if 8 * cells > MODEL_BYTES.of(table):
        raise InputError(
            f"{description} would take {8 * cells} bytes; ask for less or raise {MODEL_BYTES.setting}."
        )


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of vectors with an ``id`` column, together with its size statistics."""

    table: DataFrame
    count: int
    width: int
    cells: int
    partitions: int

    @classmethod
    def of(cls, table: DataFrame, width: int) -> "Vectors":
        """Checkpoint a DataFrame and compute its size statistics."""
        table = checkpoint(table)
        sizes_df = table.selectExpr(
            "spark_partition_id() AS part", "size(values) AS cells"
        )
        count, cells, max_partition_id = sizes_df.selectExpr(
            "count(*)", "sum(cells)", "max(part)"
        ).first()
        return cls(table, count, width, cells or 0, (max_partition_id or 0) + 1)

    def map(
        self, transform: Callable[[Block], Block], dense_width: int | None = None
    ) -> "Vectors":
        """Lazily apply ``transform`` to each block of vectors. Pass ``dense_width`` if the result is dense."""
        width = self.width
        block_rows = BLOCK_ROWS.of(self.table)

        def transform_chunk(chunk: pa.Table) -> Iterator[Columns]:
            for rows in iter_slices(chunk, block_rows):
                yield columns_except(rows, *VECTOR_COLUMNS) | block_to_columns(
                    transform(arrow_to_block(rows, width))
                )

        is_sparse = dense_width is None and "indices" in self.table.columns
        schema = f"{schema_ddl(self.table, *VECTOR_COLUMNS)}, {'indices array<int>, ' if is_sparse else ''}values array<double>"
        table = map_chunks(self.table, transform_chunk, schema)
        if dense_width is None:
            return replace(self, table=table)
        return replace(
            self, table=table, width=dense_width, cells=self.count * dense_width
        )

    def checkpointed(self) -> "Vectors":
        return replace(self, table=checkpoint(self.table))

    @property
    def n_chunks(self) -> int:
        return max(
            self.partitions, 12 * self.cells // CHUNK_BYTES, self.count // CHUNK_ROWS
        )

    def sum(
        self,
        partial_agg: Callable[[Block], Iterable[np.ndarray]],
        shapes: Sequence[tuple],
        filled: float = math.inf,
    ) -> Iterator[np.ndarray]:
        """Sum the arrays that ``partial_agg`` yields for each block. ``filled`` bounds their total non-zero count."""
        width = self.width
        vectors_df = self.table.select(*vector_columns(self.table))
        return sum_arrays(
            vectors_df,
            lambda chunk: partial_agg(arrow_to_block(chunk, width)),
            shapes,
            self.n_chunks,
            filled,
        )


def sum_vectors_by_key(table: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Sum the vectors and the ``size`` column, grouped by the integer columns in ``keys``.

    Rows are pre-aggregated before the shuffle, so even a large group shuffles only one row per chunk.
    """
    table = table.select(*keys, "size", *vector_columns(table))

    def sum_by_key(rows: pa.Table) -> pa.Table:
        key_values = np.column_stack([rows[key].to_numpy() for key in keys])
        _, first_indices, groups = np.unique(
            key_values, axis=0, return_index=True, return_inverse=True
        )
        groups = groups.reshape(-1)
        sums = group_sums_like(arrow_to_block(rows, width), groups, len(first_indices))
        sizes = np.bincount(groups, rows["size"].to_numpy()).astype(np.int64)
        return pa.table(
            {key: rows[key].take(first_indices) for key in keys}
            | {"size": sizes}
            | block_to_columns(sums)
        )

    def merge_partial_sums(batches):
        acc = None
        for chunk in iter_chunks(batches):
            chunk_sums = sum_by_key(chunk)
            acc = (
                chunk_sums
                if acc is None
                else sum_by_key(pa.concat_tables([acc, chunk_sums]))
            )
        if acc is not None:
            yield from acc.to_batches()

    schema = schema_ddl(table)
    return (
        map_chunks(table, lambda chunk: [sum_by_key(chunk)], schema)
        .repartition(*keys)
        .mapInArrow(merge_partial_sums, schema)
    )


def average_vectors_by_key(
    table: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Compute the mean vector and ``size`` of each group."""
    return sums_to_means(
        sum_vectors_by_key(table.withColumn("size", expr("1L")), keys, width)
    )


def sums_to_means(sums: DataFrame) -> DataFrame:
    return sums.withColumn("values", expr("transform(values, value -> value / size)"))


def means_to_sums(means: DataFrame) -> DataFrame:
    return means.withColumn("values", expr("transform(values, value -> value * size)"))


def compare(
    points: DataFrame,
    centres: DataFrame,
    summarise: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    block_rows: int | None = None,
) -> DataFrame:
    """Call ``summarise`` on pairs of bounded blocks, covering every point-centre pair exactly once.

    ``summarise`` must return only a few rows per point, which the caller then aggregates. If both tables
    have a ``run`` column, only rows from the same run are compared. Centres are broadcast when small
    enough, to avoid shuffling the points; otherwise both sides are shuffled into tiles.
    """
    centre_rows = block_rows or BLOCK_ROWS.of(points)
    point_rows = block_rows or min(centre_rows, SLICE_ROWS)
    run_keys = ["run"] if "run" in points.columns and "run" in centres.columns else []

    def compare_blocks(
        point_chunk: pa.Table, centre_chunk: pa.Table
    ) -> Iterator[Columns]:
        return (
            summarise(left, right)
            for right in iter_slices(centre_chunk, centre_rows)
            for left in iter_slices(point_chunk, point_rows)
        )

    if fits_broadcast(centres):
        broadcast_centres = points.sparkSession.sparkContext.broadcast(
            split_by_run(centres.toArrow(), bool(run_keys))
        )

        def compare_with_broadcast(chunk: pa.Table) -> Iterator[Columns]:
            for run, rows in split_by_run(chunk, bool(run_keys)).items():
                if run in broadcast_centres.value:
                    yield from compare_blocks(rows, broadcast_centres.value[run])

        return map_chunks(points, compare_with_broadcast, schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(point_chunk: pa.Table, centre_chunk: pa.Table) -> pa.Table:
        results = [
            pa.table(columns)
            for columns in compare_blocks(
                point_chunk.drop_columns(TILE_COLUMNS), centre_chunk
            )
        ]
        return pa.concat_tables(results or [arrow_schema.empty_table()])

    tile_counts = [
        math.ceil(
            (side.groupBy(*run_keys).count().agg(F.max("count")).first()[0] or 1)
            / (4 * centre_rows)
        )
        for side in (points, centres)
    ]
    hashed_sides = [
        side.withColumn("_row", xxhash64(*side.drop(*VECTOR_COLUMNS).columns))
        for side in (points, centres)
    ]
    left, right = (
        side.drop("_row")
        for side in add_tile_columns(*hashed_sides, "_row", *map(str, tile_counts))
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    return (
        left.groupBy(*run_keys, *TILE_COLUMNS)
        .cogroup(right.groupBy(*run_keys, *TILE_COLUMNS))
        .applyInArrow(compare_tile, schema)
    )


def split_by_run(rows: pa.Table, by_run: bool = True) -> dict[int, pa.Table]:
    """Split an Arrow table by ``run``, or return all rows as run 0 if ``by_run`` is false."""
    if not by_run:
        return {0: rows}
    rows, runs = rows.combine_chunks(), rows["run"].to_numpy()
    order = np.argsort(runs, kind="stable")
    run_ids, starts = np.unique(runs[order], return_index=True)
    return {
        int(run): rows.take(row_indices)
        for run, row_indices in zip(run_ids, np.split(order, starts[1:]))
    }
