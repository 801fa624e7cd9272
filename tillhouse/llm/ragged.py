"""Ragged arrays: variable-length sequences stored in one flat NumPy array, for vectorised processing of row batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive batches. Each batch's total size, excluding its last item, is below `limit`."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(sizes)]))


def fmix64(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 33)) * 0xFF51AFD7ED558CCD
    values = (values ^ (values >> 33)) * 0xC4CEB9FE1A85EC53
    return values ^ (values >> 33)


class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.lengths = np.diff(offsets)

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the bytes of each string."""
        _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, strings: pa.Array) -> RaggedArray:
        utf32 = str(cls.of_bytes(strings).values.data, "utf-8").encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32, np.uint32), pc.utf8_length(strings).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.starts[row] : self.ends[row]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.starts[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        nonempty_sums = np.add.reduceat(self.values, self.starts[self.lengths > 0])
        totals = np.zeros(len(self), nonempty_sums.dtype)
        totals[self.lengths > 0] = nonempty_sums
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as one binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


class IntHashTable:
    """A hash table from unique integer keys to numeric values, with vectorised lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int = -1):
        self._keys = pd.Index(keys)
        self._values = np.append(values, np.array(default, values.dtype))

    @classmethod
    def of(cls, mapping: dict[int, int]) -> IntHashTable:
        return cls(
            np.fromiter(mapping, np.int64), np.fromiter(mapping.values(), np.int64)
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]
