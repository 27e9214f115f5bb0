"""NumPy views of Arrow batches for vectorized processing within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """Variable-length rows in one flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by `mask`, preserving the row structure."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        result = Ragged(self.values.copy(), self.offsets)
        for row in result.rows():
            row.sort()
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        starts = run_starts(self.values)
        starts[self.offsets[:-1][self.lengths > 0]] = True
        return starts

    def distinct(self) -> "Ragged":
        """Return the sorted distinct values of each row."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each row and their counts."""
        sorted_rows = self.sorted()
        starts = np.flatnonzero(sorted_rows.run_starts())
        distinct = Ragged(
            sorted_rows.values[starts], np.searchsorted(starts, self.offsets)
        )
        return distinct, np.diff(starts, append=len(self.values))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row, sharing the data buffer."""
        values = np.ascontiguousarray(self.values)
        offsets = pa.array(self.offsets * values.itemsize).cast(pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
) -> Ragged:
    """Convert a binary or string column to a ragged array of `dtype`. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about `max_bytes` of `column` each to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes))
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers stay alive while later tasks run."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a ragged array where row i is `arange(starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return stable sort indices for non-negative integer columns, most significant column first.

    Sorting values is several times faster than argsort, so this uses an LSD radix sort that packs
    each digit and its row index into a uint64. The digit takes all bits not needed by the index.
    """
    indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(indices).bit_length()
    order = None
    for digit in _iter_radix_digits(columns, 64 - index_bits):
        packed = (digit if order is None else digit[order]) << np.uint64(index_bits)
        packed |= indices
        packed.sort()
        packed &= np.uint64(2**index_bits - 1)
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return indices.view(np.int64) if order is None else order


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row in `lexicographic_argsort` order."""
    order = lexicographic_argsort(*columns)
    is_new_rank = run_starts(columns[0][order])
    for column in columns[1:]:
        is_new_rank |= run_starts(column[order])
    is_new_rank[:1] = False
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new_rank)
    return ranks


def _iter_radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Yield the varying key bits as digits in the low `digit_bits`, least significant first."""
    digit, filled_bits = None, 0
    for column in reversed(columns) if len(columns[0]) else ():
        normalized = (column - column.min()).astype(np.uint64, copy=False)
        column_bits = int(normalized.max()).bit_length()
        digit = (
            digit | normalized << np.uint64(filled_bits) if filled_bits else normalized
        )
        filled_bits += column_bits
        while filled_bits > digit_bits:
            yield digit
            filled_bits -= digit_bits
            digit = normalized >> np.uint64(column_bits - filled_bits)
    if filled_bits:
        yield digit


class SparseTable:
    """Lookup table for hashed keys that defaults to zero. A bitmap cheaply rejects most misses."""

    _SLOTS = 2**21

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]
        self._occupied = np.zeros(self._SLOTS, bool)
        self._occupied[self._slot(keys)] = True

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        result = np.zeros(len(keys), self._values.dtype)
        candidates = np.flatnonzero(self._occupied[self._slot(keys)])
        positions = np.searchsorted(self._keys, keys[candidates]).clip(
            max=len(self._keys) - 1
        )
        is_match = self._keys[positions] == keys[candidates]
        result[candidates[is_match]] = self._values[positions[is_match]]
        return result

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.int64) & (self._SLOTS - 1)
