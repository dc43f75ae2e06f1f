"""NumPy helpers for ragged arrays and 64-bit hashing, used on text batches within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_PAGE_BYTES = 4096


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row; always true for the first row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of every run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts, len(is_run_start))[1:] - 1


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    first, last = find_run_bounds(is_run_start)
    return starts[first], max_ends[last]


def to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def sliding_uint64_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """View the eight bytes at every byte offset as one integer, zero-padding past the end."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=(1,))


def empty_aligned_float32(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate an uninitialized float32 matrix, page-aligned to minimize cache lines per row."""
    n_bytes = 4 * n_rows * n_cols
    buffer = np.empty(n_bytes + _PAGE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _PAGE_BYTES
    return buffer[start : start + n_bytes].view(np.float32).reshape(n_rows, n_cols)


def to_float32(values: np.ndarray) -> np.ndarray:
    """Convert a finite float16 matrix to aligned float32; exact and much faster than ``astype``."""
    result = empty_aligned_float32(*values.shape)
    bits = result.view(np.int32)
    np.left_shift(values.view(np.int16), 13, out=bits, dtype=np.int32)
    # Clear the sign-extension bits above the exponent, then correct the exponent bias.
    bits &= ~(0b111 << 28)
    result *= 2.0 ** (127 - 15)
    return result


def to_float16(values: np.ndarray) -> np.ndarray:
    """Convert in-range float32 values to float16; rounds like ``astype`` but is much faster."""
    magnitudes = np.abs(values)
    # Adding a power of two that is 13 bits higher rounds each magnitude to float16 precision.
    bits = np.maximum(magnitudes, np.float32(2**-14)).view(np.int32)
    bits &= 0xFF << 23
    bits += 13 << 23
    magnitudes += bits.view(np.float32)
    bits >>= 13
    bits += magnitudes.view(np.int32)
    bits -= (127 + 13 - 14) << 10
    result = bits.astype(np.uint16)
    result |= np.signbit(values) * np.uint16(1 << 15)
    return result.view(np.float16)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    shifted = values >> 30
    values = values ^ shifted
    for multiplier, shift in zip(_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= np.right_shift(values, shift, out=shifted)
    return values


def window_hashes(values: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` positions; each input value covers ``span``."""
    while span < width:
        step = min(span, width - span)
        hashed = values[:-step] * (_MULTIPLIERS[0] + 2 * span)
        hashed ^= hashed >> 29
        hashed += values[step:]
        values, span = hashed, span + step
    return values
