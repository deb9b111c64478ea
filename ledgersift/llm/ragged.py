"""Ragged arrays stored as flat NumPy values and offsets, matching Arrow's string and list layout."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sizes(column: pa.Array) -> np.ndarray:
    """Return the length of each list or the byte length of each string. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


class Spans(NamedTuple):
    """Ranges `[start, end)` into a flat array, with offsets that group the ranges by row."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Ragged":
        """Convert an Arrow array to rows of list elements or string bytes. Nulls become empty rows."""
        offsets = sizes_to_offsets(row_sizes(column))
        if pa.types.is_nested(column.type):
            return cls(column.flatten().to_numpy(zero_copy_only=False), offsets)
        if not offsets[-1]:
            return cls(np.zeros(0, np.uint8), offsets)
        binary = column.cast(pa.large_binary()).fill_null(b"")
        _, starts, data = binary.buffers()
        return cls(
            np.frombuffer(
                data,
                np.uint8,
                offsets[-1],
                np.frombuffer(starts, np.int64)[binary.offset],
            ),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return ranges(0, self.sizes())

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same row offsets."""
        return Ragged(values, self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of an array aligned with `self.values`."""
        totals = np.zeros(
            len(self), np.int64 if values.dtype.kind in "bi" else values.dtype
        )
        non_empty = self.sizes() > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        return Ragged(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return one row for each slice `[start, end)` of the flat values."""
        return Ragged(
            self.values[ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.cut(self.offsets[rows], self.offsets[rows + 1])

    def joined(self, offsets: np.ndarray) -> "Ragged":
        """Concatenate rows `[offsets[i], offsets[i + 1])` into output row `i`."""
        return Ragged(self.values, self.offsets[offsets])

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of true values in `mask`, split at row boundaries."""
        previous = np.append(False, mask)
        current = np.append(mask, False)
        is_boundary = previous != current
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & current)
        return Spans(
            starts,
            np.flatnonzero(is_boundary & previous),
            np.searchsorted(starts, self.offsets),
        )

    def as_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def as_bytes(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )
