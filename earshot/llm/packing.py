"""Pack document pieces into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece, longest first, is
assigned to the sequence that minimizes the sum of N(g)^2. This keeps gaps of every size available, so that later
pieces can find an exact fit.

The original algorithm targets unbounded streams and would open sequences just to avoid gaps. Here all pieces are
known up front, so a sequence is closed once the shortest piece no longer fits, and opening a new one becomes a last
resort once the minimum number of sequences implied by the token count is reached.

Pieces are distributed round-robin into batches of bounded size, which are packed independently. The pieces of each
batch's least-filled sequence are then repacked together.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from earshot.errors import InputError
from earshot.llm.corpus import unwrap_rows, wrap_rows
from earshot.operators.joins import union_by_name
from earshot.operators.linalg.vectors import columns_except, schema_ddl
from earshot.operators.windows import number_rows, rank_within_group
from earshot.runtime import materialize

SEQUENCE_TOKENS = 4096
PIECES_PER_BATCH = 32_768

LAST_RESORT, NO_ROOM = 1 << 39, 1 << 40


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    lot_pieces: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``copy`` to a table of ``doc_id, piece, length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Duplicate rows are
    placed separately, and ``copy`` is a zero-based index among rows with the same id and piece. A null length is
    treated as 0. Ties are broken by the tightest fit, and pieces of equal length are placed in id order. Only the
    lengths are sent to Python workers.
    """
    length = coalesce("length", lit(0)).cast("bigint")
    # The surrogate key distinguishes duplicate rows. Materialize it immediately so that a retry cannot change it.
    keyed_df = materialize(
        wrap_rows(pieces, length=length, serial=monotonically_increasing_id()),
        compression="zstd",
    )
    num_pieces, min_length, max_length = keyed_df.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if num_pieces and not 0 <= min_length <= max_length <= capacity:
        raise InputError(
            f"Pieces of {min_length} to {max_length} tokens do not fit sequences of {capacity}."
        )

    lengths = keyed_df.selectExpr(
        "serial", "length", "struct(row.doc_id, row.piece) AS name"
    )
    placements = _assign_placements(
        rank_within_group(lengths, ["name"], ["length", "serial"], "copy", num_pieces),
        num_pieces,
        capacity,
        lot_pieces,
    )
    packed_df = keyed_df.join(
        placements.select("serial", "sequence_id", "offset", "copy").hint(
            "shuffle_hash"
        ),
        "serial",
    )
    return unwrap_rows(
        packed_df,
        sequence_id=col("sequence_id"),
        offset=col("offset"),
        copy=col("copy") - 1,
    )


def _assign_placements(
    lengths: DataFrame,
    num_pieces: int,
    capacity: int,
    lot_pieces: int,
    first_id: int = 0,
) -> DataFrame:
    """Assign a ``sequence_id``, starting at ``first_id``, and an ``offset`` to each of the ``num_pieces`` rows."""
    num_batches = max(1, math.ceil(num_pieces / lot_pieces))

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("turn")
        sizes = batch["length"].to_numpy()
        sequence_ids, offsets = pack_sum_of_squares(sizes, capacity)
        in_least_filled = sequence_ids == np.bincount(sequence_ids, sizes).argmin()
        placement_cols = {
            "sequence_id": first_id
            + sequence_ids * num_batches
            + batch["lot"].to_numpy(),
            "offset": offsets,
            "is_spare": in_least_filled & (2 * in_least_filled.sum() <= len(batch)),
        }
        return pa.table(columns_except(batch, "turn", "lot") | placement_cols)

    # Assign round-robin by descending length to balance piece counts and length distributions across batches.
    placements = (
        number_rows(lengths, [desc("length"), "name", "copy"], "turn")
        .withColumn("lot", col("turn") % num_batches)
        .repartition(2 * num_batches, "lot")
        .groupBy("lot")
        .applyInArrow(
            pack_batch,
            f"{schema_ddl(lengths)}, sequence_id bigint, offset bigint, is_spare boolean",
        )
    )
    if num_batches == 1:
        return placements
    placements = materialize(placements)
    leftover_df = placements.filter("is_spare").select(*lengths.columns)
    repacked_df = _assign_placements(
        leftover_df,
        leftover_df.count(),
        capacity,
        lot_pieces,
        first_id + 2 * num_pieces,
    )
    return union_by_name([placements.filter("NOT is_spare"), repacked_df])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into rows of ``sequence_id, length, ids, doc_ids, offsets``.

    The offsets mark where each document starts, which is needed to build attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order and return the sequence id and offset of each."""
    sequences_by_gap = defaultdict(list)
    min_length = int(lengths[lengths > 0].min(initial=capacity))
    min_sequences = math.ceil(lengths.sum() / capacity)
    # Change in the sum of squares from removing or adding a gap of each size. New and closed sequences are not counted.
    remove_cost = np.full(capacity + 1, NO_ROOM)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity] = add_cost[:min_length] = 0

    def update_costs(gap: int) -> None:
        if min_length <= gap < capacity:
            count = len(sequences_by_gap[gap])
            remove_cost[gap], add_cost[gap] = (
                1 - 2 * count if count else NO_ROOM
            ), 1 + 2 * count

    sequence_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_opened = 0
    for index in np.flatnonzero(lengths).tolist():
        length = int(lengths[index])
        remove_cost[capacity] = 0 if num_opened < min_sequences else LAST_RESORT
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        sequence_id = num_opened if gap == capacity else sequences_by_gap[gap].pop()
        num_opened += gap == capacity
        sequences_by_gap[new_gap].append(sequence_id)
        update_costs(gap)
        update_costs(new_gap)
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
    return sequence_ids, offsets
