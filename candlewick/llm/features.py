"""Sparse rows of hashed features for the text classifiers."""

from typing import NamedTuple

import numpy as np

from candlewick.llm.arrays import sizes_to_offsets, concat_ranges, run_starts


class SparseRows(NamedTuple):
    """Feature indices and values in compressed sparse row (CSR) format."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select the rows at `row_indices`, in the order given."""
        sizes = np.diff(self.offsets)[row_indices]
        positions = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.indices[positions], self.values[positions], sizes_to_offsets(sizes)
        )

    def extend(self, indices: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Return a copy with k features appended to each row. Both arguments have shape (n_rows, k)."""
        width = values.shape[1]
        positions = np.repeat(self.offsets[1:], width)
        return SparseRows(
            np.insert(self.indices, positions, indices.ravel()),
            np.insert(self.values, positions, values.ravel()),
            self.offsets + width * np.arange(len(self.offsets)),
        )


def count_hashed_features(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int, bits: int
) -> SparseRows:
    """Map the hashes to 2**bits buckets and count the occurrences of each bucket per row."""
    packed_keys = np.sort(
        row_indices << bits | (hashes >> (64 - bits)).astype(np.int64)
    )
    starts = run_starts(packed_keys)
    counts = np.diff(starts, append=len(packed_keys))
    offsets = np.searchsorted(packed_keys[starts], np.arange(n_rows + 1) << bits)
    return SparseRows(
        (packed_keys[starts] & ((1 << bits) - 1)).astype(np.int32),
        counts.astype(np.float32),
        offsets,
    )
