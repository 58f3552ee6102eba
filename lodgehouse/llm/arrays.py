"""Ragged NumPy arrays: a flat array of values, split into rows by an array of offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows."""
    lengths = np.diff(offsets).take(row_indices)
    return values.take(
        concat_ranges(offsets.take(row_indices), lengths)
    ), lengths_to_offsets(lengths)


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def unpack_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``unpack_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. Null lists become empty rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``unpack_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class RankBitmap:
    """A bitmap of small integers that supports membership and rank queries.

    If a tree's nodes are numbered in level order and each edge is stored as
    ``parent * fan_out + label``, the rank of an edge gives its child's index. Descending one level
    then takes a few vectorised operations for a whole batch of searches.
    """

    def __init__(self, bitmap: np.ndarray):
        self.bitmap = bitmap
        self._before = lengths_to_offsets(np.bitwise_count(bitmap))

    @classmethod
    def of(cls, members: np.ndarray, max_value: int) -> RankBitmap:
        """Build a bitmap of ``members`` that supports queries up to ``max_value``."""
        bitmap = np.zeros(max_value // 64 + 1, np.uint64)
        np.bitwise_or.at(bitmap, members >> 6, _bit_mask(members))
        return cls(bitmap)

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the values that are in the set."""
        return (self.bitmap.take(values >> 6) & _bit_mask(values)) != 0

    def rank(self, values: np.ndarray) -> np.ndarray:
        """Return the number of members smaller than each value."""
        word_idx = values >> 6
        lower_bits = self.bitmap.take(word_idx) & (_bit_mask(values) - np.uint64(1))
        return self._before.take(word_idx) + np.bitwise_count(lower_bits)


def _bit_mask(values: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (values & 63).astype(np.uint64)
