"""Linear algebra on a bounded block of rows within a task. A block is a NumPy array or ``SparseRows``."""

from collections.abc import Iterator

import numpy as np

# Maximum elements gathered per batch in a sparse product; sized to fit in a core's cache.
MAX_GATHER_CELLS = 1 << 17
# Approximate speedup of a dense multiply-add over a scattered one.
DENSE_SPEEDUP = 400

# Row indices, plus those rows' column indices and values padded to a common length.
PaddedRows = tuple[np.ndarray, np.ndarray, np.ndarray]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class SparseRows:
    """A CSR-style sparse matrix backed by Spark's flattened ``indices`` and ``values`` arrays."""

    def __init__(
        self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, width: int
    ):
        self.lengths = lengths
        self.indices = indices
        self.values = values
        self.shape = (len(lengths), width)
        self.dtype = values.dtype
        self.starts = np.cumsum(lengths) - lengths
        self.rows = np.repeat(np.arange(len(lengths)), lengths)
        self._padded = None

    @classmethod
    def from_cells(
        cls,
        rows: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        """Build a matrix from unsorted coordinate (COO) entries, summing duplicates."""
        flat_indices, inverse = np.unique(
            rows.astype(np.int64) * shape[1] + indices, return_inverse=True
        )
        sums = np.bincount(inverse, values, len(flat_indices)).astype(values.dtype)
        lengths = np.bincount(flat_indices // shape[1], minlength=shape[0])
        return cls(lengths, (flat_indices % shape[1]).astype(np.int32), sums, shape[1])

    def __len__(self) -> int:
        return self.shape[0]

    def __getitem__(self, rows) -> "SparseRows":
        positions = spans(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows],
            self.indices[positions],
            self.values[positions],
            self.shape[1],
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return SparseRows(self.lengths, self.indices, values, self.shape[1])

    def astype(self, dtype) -> "SparseRows":
        return self.with_values(self.values.astype(dtype))

    def transpose(self) -> "SparseRows":
        # NumPy uses radix sort for 16-bit keys, which is several times faster.
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        lengths = np.bincount(self.indices, minlength=self.shape[1])
        return SparseRows(lengths, self.rows[order], self.values[order], len(self))

    def row_sums(self) -> np.ndarray:
        return np.bincount(self.rows, self.values, len(self))

    def dense_columns(self, column_mask: np.ndarray) -> np.ndarray:
        """Return the columns selected by the boolean ``column_mask`` as a dense block."""
        columns = np.flatnonzero(column_mask)
        column_map = np.empty(len(column_mask), np.intp)
        column_map[columns] = np.arange(len(columns))
        dense = np.zeros((len(self), len(columns)), self.dtype)
        entry_mask = column_mask[self.indices]
        dense[self.rows[entry_mask], column_map[self.indices[entry_mask]]] = (
            self.values[entry_mask]
        )
        return dense

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, padding rows of similar length so gathers and products can be batched."""
        if self._padded is None:
            self._padded = list(self.padded())
        return padded_product(
            self._padded, np.ascontiguousarray(dense, self.dtype), len(self)
        )

    def padded(self) -> Iterator[PaddedRows]:
        length_buckets = np.ceil(3 * np.log2(np.maximum(self.lengths, 0.5)))
        for bucket in np.unique(length_buckets[self.lengths > 0]):
            rows = np.flatnonzero(length_buckets == bucket)
            # Padding depends only on the row, so identical rows give bitwise-identical products in any block.
            offsets = np.arange(int(2 ** (bucket / 3) + 1e-6))
            valid_mask = offsets < self.lengths[rows, None]
            positions = self.starts[rows, None] + offsets * valid_mask
            yield rows, self.indices[positions].astype(np.intp), (
                self.values[positions] * valid_mask
            )[:, None, :]


Block = np.ndarray | SparseRows


def padded_product(
    buckets: list[PaddedRows], dense: np.ndarray, n_rows: int
) -> np.ndarray:
    """Multiply a sparse matrix with ``n_rows`` rows, in ``SparseRows.padded`` format, by a dense block."""
    product = np.zeros((n_rows, dense.shape[1]), dense.dtype)
    for rows, indices, values in buckets:
        batch_size = max(
            1, MAX_GATHER_CELLS // max(1, indices.shape[1] * dense.shape[1])
        )
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            product[rows[batch]] = (values[batch] @ dense.take(indices[batch], axis=0))[
                :, 0
            ]
    return product


def to_dense(block: Block) -> np.ndarray:
    return (
        block
        if isinstance(block, np.ndarray)
        else block.dense_columns(np.ones(block.shape[1], bool))
    )


def squared_norms(block: Block) -> np.ndarray:
    if isinstance(block, np.ndarray):
        return np.einsum("ij,ij->i", block, block)
    return np.bincount(block.rows, block.values**2, len(block)).astype(block.dtype)


def scale_rows(block: Block, factors: np.ndarray) -> Block:
    if isinstance(block, np.ndarray):
        return block * factors[:, None]
    return block.with_values(block.values * factors[block.rows])


def group_sums(
    block: Block, groups: np.ndarray, n_groups: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Sum rows by group, with optional weights, and return a dense block."""
    if isinstance(block, np.ndarray):
        order = np.argsort(groups, kind="stable")
        weights = (
            np.ones(len(block), block.dtype) if weights is None else weights[order]
        )
        return (
            SparseRows(
                np.bincount(groups, minlength=n_groups), order, weights, len(block)
            )
            @ block
        )
    width = block.shape[1]
    values = (
        block.values
        if weights is None
        else block.values * np.repeat(weights, block.lengths)
    )
    flat_indices = np.repeat(groups * width, block.lengths) + block.indices
    return np.bincount(flat_indices, values, n_groups * width).reshape(-1, width)


def group_sums_like(block: Block, groups: np.ndarray, n_groups: int) -> Block:
    """Sum rows by group, preserving the block's sparse or dense format."""
    if isinstance(block, np.ndarray):
        return group_sums(block, groups, n_groups)
    return SparseRows.from_cells(
        groups[block.rows], block.indices, block.values, (n_groups, block.shape[1])
    )


def inner_products(left: Block, right: Block) -> np.ndarray:
    """Compute the dot product of every left row with every right row.

    For two sparse blocks, columns shared by many rows use dense multiplication and the rest use scatter-add.
    """
    if isinstance(right, np.ndarray):
        return left @ right.T
    left_counts, right_counts = (
        np.bincount(block.indices, minlength=block.shape[1]) for block in (left, right)
    )
    dense_mask = left_counts * right_counts > len(left) * len(right) // DENSE_SPEEDUP
    products = left.dense_columns(dense_mask) @ right.dense_columns(dense_mask).T
    match_counts = right_counts[left.indices] * ~dense_mask[left.indices]
    if match_counts.any():
        right_t = right.transpose()
        matches = spans(right_t.starts[left.indices], match_counts)
        flat_indices = (
            np.repeat(left.rows * len(right), match_counts) + right_t.indices[matches]
        )
        np.add.at(
            products.reshape(-1),
            flat_indices,
            np.repeat(left.values, match_counts) * right_t.values[matches],
        )
    return products


def paired_dot_products(
    left: Block, right: Block, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each left row i with right row ``right_rows[i]``. Sparse indices must be sorted."""
    if isinstance(left, np.ndarray):
        return np.einsum("ij,ij->i", left, right[right_rows])
    width = left.shape[1]
    right_keys = right.rows * width + right.indices
    lookup_keys = right_rows[left.rows] * width + left.indices
    positions = np.searchsorted(right_keys, lookup_keys).clip(max=len(right_keys) - 1)
    return np.bincount(
        left.rows,
        left.values * right.values[positions] * (right_keys[positions] == lookup_keys),
        len(left),
    )


def squared_distances(left: Block, right: Block) -> np.ndarray:
    """Compute the squared Euclidean distance from every left row to every right row."""
    distances = inner_products(left, right)
    distances *= -2
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)


def smallest_linked(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given undirected edges ``(src[i], dst[i])``."""
    root = np.arange(n_nodes)
    while (unmerged_edges := root[src] != root[dst]).any():
        src = root[src[unmerged_edges]]
        dst = root[dst[unmerged_edges]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
