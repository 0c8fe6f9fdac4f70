"""Pack document pieces into nearly full training sequences, using patterns chosen from their length histogram.

Only the histogram, one count per possible length, is collected to the driver. The patterns provide exactly one position
per piece, so ranking the pieces by length determines each one's pattern, sequence and offset.

Whole pieces cannot always fill the sequences, for example when every document is just over half the capacity. The
least-filled sequences are then removed, and their tokens are redistributed into the largest gaps of the others,
splitting pieces at gap boundaries.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, monotonically_increasing_id

from earshot.errors import InputError
from earshot.llm.corpus import unwrap_rows, wrap_rows
from earshot.llm.cutting_stock import Pattern, choose_patterns
from earshot.llm.tokens import ID_BYTES
from earshot.operators.windows import number_rows
from earshot.runtime import materialize

SEQUENCE_TOKENS = 2048
MAX_PADDING = 0.001

PLACEMENT_COLUMNS = ("serial", "skip", "taken", "sequence_id", "offset")


def pack_by_patterns(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of ``doc_id, start, length, ids``, as returned by ``token_pieces``.

    The pieces of a sequence are contiguous from offset 0, and sequences are numbered from 0. Either the sequence count
    is the minimum possible, or the padding fraction is at most ``max_padding``; a value of 1 disables splitting.
    A split piece produces one row per part, each with its own ``start``, ``length`` and ``ids``.

    Duplicate rows are placed separately, pieces of equal length are ranked by id and start, and rows with a null or
    zero length are dropped. Only the lengths are sent to Python, and the token ids are shuffled once.
    """
    if not 0 <= max_padding <= 1:
        raise InputError(
            f"The share of padding must be from 0 to 1, not {max_padding}."
        )
    # The surrogate key distinguishes duplicate rows. Materialize it immediately so that a retry cannot change it.
    helper_cols = {
        "length": col("length").cast("bigint"),
        "serial": monotonically_increasing_id(),
    }
    keyed_df = materialize(
        wrap_rows(pieces.filter(col("length") != 0), **helper_cols), compression="zstd"
    )
    layout = PackingLayout(
        choose_patterns(_length_histogram(keyed_df, capacity), capacity),
        capacity,
        max_padding,
    )
    broadcast_layout = pieces.sparkSession.sparkContext.broadcast(layout)

    def assign_placements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, *placement_arrays in broadcast_layout.value.place(
                batch["turn"].to_numpy() - 1
            ):
                yield pa.record_batch(
                    [batch["serial"].take(rows), *placement_arrays],
                    names=PLACEMENT_COLUMNS,
                )

    lengths = keyed_df.select("serial", "length", "row.doc_id", "row.start")
    ranked_df = number_rows(
        lengths, ["length", asc_nulls_last("doc_id"), "start", "serial"], "turn"
    )
    placements = ranked_df.select("serial", "turn").mapInArrow(
        assign_placements, ", ".join(f"{name} bigint" for name in PLACEMENT_COLUMNS)
    )
    return unwrap_rows(
        keyed_df.join(placements.hint("shuffle_hash"), "serial"),
        start=expr("row.start + skip"),
        length=col("taken"),
        ids=expr(f"substring(row.ids, {ID_BYTES} * skip + 1, {ID_BYTES} * taken)"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.groupBy(expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise InputError(
            f"{histogram[0]} pieces do not fit sequences of {capacity} tokens."
        )
    return histogram


class PackingLayout:
    """Mapping from piece rank to placement. Its size scales with the number of patterns, not of sequences.

    Sequences are numbered from least to most filled; a negative number marks a removed sequence whose tokens are
    redistributed. A *slot* is one position in a pattern and covers one consecutive rank per sequence of that pattern.
    """

    def __init__(
        self, pattern_counts: Counter[Pattern], capacity: int, max_padding: float
    ):
        patterns = sorted(pattern_counts, key=lambda pattern: (sum(pattern), pattern))
        counts = np.array([pattern_counts[pattern] for pattern in patterns], np.int64)
        self.capacity = capacity
        self.fills = np.array([sum(pattern) for pattern in patterns], np.int64)

        num_sequences = int(counts.sum())
        num_tokens = int(counts @ self.fills)
        max_sequences = (
            math.floor(num_tokens / (capacity * (1 - max_padding)))
            if max_padding < 1
            else num_sequences
        )
        self.n_sequences = min(
            num_sequences, max(max_sequences, -(-num_tokens // capacity))
        )
        self.first_sequences = _start_offsets(counts) - (
            num_sequences - self.n_sequences
        )
        removed_counts = np.clip(-self.first_sequences, 0, counts)
        self.poured_before = _start_offsets(removed_counts * self.fills)
        self.gaps_before = _start_offsets(
            (counts - removed_counts) * (capacity - self.fills)
        )

        slots = sorted(
            (length, pattern_index, offset)
            for pattern_index, pattern in enumerate(patterns)
            for length, offset in zip(
                pattern, _start_offsets(np.array(pattern)).tolist(), strict=True
            )
        )
        self.slot_lengths, self.slot_patterns, self.slot_offsets = (
            np.array(slots, np.int64).reshape(-1, 3).T
        )
        self.first_ranks = _start_offsets(counts[self.slot_patterns])

    def place(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays describing piece parts: index in ``ranks``, tokens skipped, length, sequence id and offset."""
        slots = np.searchsorted(self.first_ranks, ranks, "right") - 1
        patterns = self.slot_patterns[slots]
        repeat_indices = ranks - self.first_ranks[slots]
        lengths = self.slot_lengths[slots]
        offsets = self.slot_offsets[slots]
        sequence_ids = self.first_sequences[patterns] + repeat_indices
        tokens_placed = np.zeros(len(ranks), np.int64)
        rows = np.flatnonzero(sequence_ids >= 0)
        yield rows, tokens_placed[rows], lengths[rows], sequence_ids[rows], offsets[
            rows
        ]

        overflow_offsets = (
            self.poured_before[patterns]
            + repeat_indices * self.fills[patterns]
            + offsets
        )
        rows = np.flatnonzero(sequence_ids < 0)
        while len(rows):
            positions = overflow_offsets[rows] + tokens_placed[rows]
            target_patterns = np.searchsorted(self.gaps_before, positions, "right") - 1
            repeat_indices, gap_offsets = np.divmod(
                positions - self.gaps_before[target_patterns],
                self.capacity - self.fills[target_patterns],
            )
            offsets = self.fills[target_patterns] + gap_offsets
            part_lengths = np.minimum(
                lengths[rows] - tokens_placed[rows], self.capacity - offsets
            )
            yield rows, tokens_placed[rows], part_lengths, np.maximum(
                self.first_sequences[target_patterns], 0
            ) + repeat_indices, offsets
            tokens_placed[rows] += part_lengths
            rows = rows[tokens_placed[rows] < lengths[rows]]


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes
