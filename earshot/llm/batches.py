"""Executor-side helpers for processing Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Fibonacci hashing multiplier: distributes 64-bit values evenly across the high bits.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def iter_values(values: pa.Array) -> Iterator:
    """Lazily convert an Arrow array to Python values, to avoid holding a batch of texts in memory twice."""
    return (value.as_py() for value in values)


def slice_by_bytes(*texts: pa.Array, size: int) -> list[slice]:
    """Split rows into slices of about ``size`` bytes of text. A slice exceeds that by at most its last row."""
    lengths = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(lengths)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_bytes`` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], size=size)
    )


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer. ``offsets`` must fall on UTF-8 character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows, dtype=dtype))
