"""Fingerprint texts with polynomial prefix hashes.

Given a text's modular prefix array, any span can be hashed in constant time. Comparing two spans is therefore
O(1), and the longest common extension of two positions is found by binary search. Hashing modulo two 32-bit
primes protects against accidental collisions, but not adversarial ones.

Rows are processed independently, so there is no shuffle. Positions and lengths are in code points, and null
text is treated as empty. A task needs about 25 bytes of memory per character of its longest row.
"""

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from earshot.llm.batches import iter_values, slice_by_bytes
from earshot.llm.corpus import decodable
from earshot.operators.linalg.blocks import spans

PRIMES = np.array([[4_294_967_291], [4_294_967_279]], np.uint64)
BASES = np.array([[2_654_435_761], [2_246_822_519]], np.uint64)
INVERSES = np.array(
    [[pow(int(base), -1, int(prime))] for base, prime in zip(BASES.flat, PRIMES.flat)],
    np.uint64,
)

# Number of (21 + 32)-bit terms that can be summed in 64 bits before a modular reduction is needed.
STRIDE = 2048
BATCH_BYTES = 1 << 20

# Prefix lengths stored in a fingerprint: eight per doubling, so each is within an eighth of the next.
CHECKPOINTS = np.unique(
    [(step << doublings) >> 3 for doublings in range(31) for step in range(8, 16)]
)
DIGITS = 8
HEAD_DIGITS = 3 * DIGITS


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic text fingerprint made of eight-digit hexadecimal fields.

    The fields are the text length, the full-text hash modulo each prime, and the prefix hash modulo the first prime
    at each of the ``CHECKPOINTS`` within the text.
    """

    def encode_fingerprints(hashes: PrefixHashes) -> pa.Array:
        (starts,), (lengths,) = hashes.starts, hashes.lengths
        n_checkpoints = np.searchsorted(CHECKPOINTS, lengths, "right")
        prefixes = hashes.span(
            np.repeat(starts, n_checkpoints),
            CHECKPOINTS[spans(np.zeros_like(n_checkpoints), n_checkpoints)],
        )[0]
        headers = np.column_stack(
            [lengths.astype(np.uint64), *hashes.span(starts, lengths)]
        )
        parts = zip(
            headers.astype(">u4"),
            np.split(prefixes.astype(">u4"), np.cumsum(n_checkpoints)),
        )
        return pa.array(
            [(header.tobytes() + body.tobytes()).hex() for header, body in parts]
        )

    return _apply_prefix_hash_udf(encode_fingerprints, "string", [text])


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compare two fingerprints and return the fraction of the longer text up to their last matching checkpoint.

    The result is 1 if and only if the texts are equal (including empty texts), and null if either fingerprint is null.
    """

    def score_pair(left_fp: str, right_fp: str) -> float:
        if left_fp == right_fp:
            return 1.0
        offsets = range(HEAD_DIGITS, min(len(left_fp), len(right_fp)), DIGITS)
        n_matching = bisect_left(
            offsets,
            True,
            key=lambda i: left_fp[i : i + DIGITS] != right_fp[i : i + DIGITS],
        )
        return (
            CHECKPOINTS[n_matching - 1] / int(max(left_fp, right_fp)[:DIGITS], 16)
            if n_matching
            else 0.0
        )

    @arrow_udf("double")
    def compare_fingerprints(left_fps: pa.Array, right_fps: pa.Array) -> pa.Array:
        pairs = zip(iter_values(left_fps), iter_values(right_fps), strict=True)
        return pa.array(
            (None if None in pair else score_pair(*pair) for pair in pairs),
            pa.float64(),
        )

    return compare_fingerprints(left, right)


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Check whether two texts have equal spans of ``length`` at the given zero-based positions.

    The result is false if a span is out of bounds, or if a position or the length is null.
    """

    def compare_spans(
        hashes: PrefixHashes,
        left_pos: np.ndarray,
        right_pos: np.ndarray,
        sizes: np.ndarray,
    ) -> pa.Array:
        positions, remaining = hashes.locate(left_pos, right_pos)
        in_bounds = (sizes >= 0) & (sizes <= remaining)
        return pa.array(in_bounds & hashes.equal(*positions, sizes * in_bounds))

    return _apply_prefix_hash_udf(
        compare_spans, "boolean", [left, right], left_start, right_start, length
    )


def longest_common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Return the match length of two texts from the given positions, or 0 if a position is null or out of bounds."""

    def compute_extension(
        hashes: PrefixHashes, left_pos: np.ndarray, right_pos: np.ndarray
    ) -> pa.Array:
        positions, remaining = hashes.locate(left_pos, right_pos)
        return pa.array(hashes.extension(*positions, np.maximum(remaining, 0)))

    return _apply_prefix_hash_udf(
        compute_extension, "bigint", [left, right], left_start, right_start
    )


def prefix_suffix_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of the longer text covered by the common prefix and common suffix.

    This measures how much a single edit left unchanged. It is 1 if and only if the texts are equal (including
    empty texts).
    """

    def compute_similarity(hashes: PrefixHashes) -> pa.Array:
        min_len = hashes.lengths.min(axis=0)
        max_len = hashes.lengths.max(axis=0)
        prefix_len = hashes.extension(*hashes.starts, min_len)
        suffix_len = hashes.extension(
            *(hashes.starts + hashes.lengths), min_len - prefix_len, backwards=True
        )
        return pa.array(
            np.divide(
                prefix_len + suffix_len,
                max_len,
                out=np.ones(len(max_len)),
                where=max_len > 0,
            )
        )

    return _apply_prefix_hash_udf(compute_similarity, "double", [left, right])


def _apply_prefix_hash_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    texts: list[Column | str],
    *int_cols: Column,
) -> Column:
    """Apply ``func`` in an Arrow UDF to the prefix hashes of ``texts`` and to ``int_cols`` (nulls become -1)."""
    n_texts = len(texts)

    def prefix_hashes(*columns: pa.Array) -> pa.Array:
        strings = columns[:n_texts]
        integers = columns[n_texts:]
        results = [
            func(
                PrefixHashes(*(col[rows].to_pylist() for col in strings)),
                *(col[rows].to_numpy() for col in integers),
            )
            for rows in slice_by_bytes(*strings, size=BATCH_BYTES)
        ]
        return pa.concat_arrays(results)

    filled_cols = (coalesce(col.cast("bigint"), lit(-1)) for col in int_cols)
    return arrow_udf(prefix_hashes, return_type)(*map(decodable, texts), *filled_cols)


class PrefixHashes:
    """A single prefix hash array over concatenated text columns, so searches are vectorized across rows.

    ``starts`` and ``lengths`` have one row per column. The entry for position i is the sum of
    (code point + 1) * base**j over all j < i. It is stored in two levels: modular sums up to each stride,
    and unreduced sums within the stride.
    """

    def __init__(self, *columns: list[str]):
        self.lengths = np.array(
            [[len(text) for text in column] for column in columns], np.int64
        )
        self.starts = np.cumsum(self.lengths).reshape(self.lengths.shape) - self.lengths
        code_points = np.frombuffer(
            "".join(text for column in columns for text in column).encode("utf-32-le"),
            "<u4",
        )
        n_strides = len(code_points) // STRIDE + 1
        terms = np.zeros(n_strides * STRIDE, np.uint32)
        np.add(code_points, 1, out=terms[1 : len(code_points) + 1])

        within_powers, self._stride_powers = _power_tables(BASES, n_strides)
        self._inverse_within, self._inverse_strides = _power_tables(INVERSES, n_strides)
        sums = (
            terms.reshape(n_strides, STRIDE)
            * (within_powers * INVERSES % PRIMES)[:, None]
        )
        np.cumsum(sums, axis=2, out=sums)
        totals = sums[:, :, -1] % PRIMES * self._stride_powers % PRIMES
        self._before_stride = (np.cumsum(totals, axis=1) - totals) % PRIMES
        self._within_stride = sums.reshape(len(PRIMES), -1)

    def prefix(self, position: np.ndarray) -> np.ndarray:
        stride = position // STRIDE
        partial_sum = (
            self._within_stride[:, position] % PRIMES * self._stride_powers[:, stride]
        )
        return (self._before_stride[:, stride] + partial_sum) % PRIMES

    def span(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the given spans."""
        shift = (
            self._inverse_within[:, start % STRIDE]
            * self._inverse_strides[:, start // STRIDE]
            % PRIMES
        )
        return (
            (self.prefix(start + length) + PRIMES - self.prefix(start))
            % PRIMES
            * shift
            % PRIMES
        )

    def equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        return (self.span(left, length) == self.span(right, length)).all(axis=0)

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_len: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Binary search for the longest match length, up to ``max_len``, starting (or ending) at two positions."""
        min_len = np.zeros_like(max_len)
        while (min_len < max_len).any():
            mid = (min_len + max_len + 1) // 2
            matches = self.equal(left - mid * backwards, right - mid * backwards, mid)
            min_len = np.where(matches, mid, min_len)
            max_len = np.where(matches, max_len, mid - 1)
        return min_len

    def locate(self, *offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return absolute positions for per-column offsets, and the minimum remaining length (-1 if out of bounds)."""
        clipped = np.clip(offsets, 0, self.lengths)
        return self.starts + clipped, np.where(
            clipped == offsets, self.lengths - clipped, -1
        ).min(axis=0)


def _power_tables(bases: np.ndarray, n_strides: int) -> tuple[np.ndarray, np.ndarray]:
    """Return tables of base**i for each i within a stride, and base**(STRIDE * s) for each stride s."""
    within_powers = _powers(bases, STRIDE)
    return within_powers, _powers(within_powers[:, -1:] * bases % PRIMES, n_strides)


def _powers(bases: np.ndarray, count: int) -> np.ndarray:
    table = np.ones_like(bases)
    while table.shape[1] < count:
        table = np.hstack([table, table * bases % PRIMES])
        bases = bases * bases % PRIMES
    return table[:, :count]
