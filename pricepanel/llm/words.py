"""Vectorized word splitting and hashing for a batch of texts, without per-word Python objects."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pricepanel.llm.arrays import (
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Space, tab, line feed, vertical tab, form feed and carriage return, as in ``bytes.split``.
WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A flat word index over a batch of UTF-8 texts. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self.data = b" ".join([b"", *texts, b""])
        lookup_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(lookup_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def slices(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the text of each word range ``[first, stop)``."""
        data = self.data
        starts = self.starts[first].tolist()
        ends = self.ends[stop - 1].tolist()
        return [data[start:end] for start, end in zip(starts, ends)]

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_sizes = np.minimum(
            np.repeat(lengths[long_words], n_extra_blocks) - block_offsets, 8
        )
        block_hashes = mix64(
            uint64_view[
                np.repeat(self.starts[long_words], n_extra_blocks) + block_offsets
            ]
            & _LOW_BYTE_MASKS[block_sizes]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(block_hashes + block_offsets.view(np.uint64)),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))

    def last_bytes(
        self, n: int, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Pack the last ``n`` bytes (at most eight) of each selected word into an integer."""
        ends = self.ends[indices]
        suffix_lengths = np.minimum(ends - self.starts[indices], n)
        return (
            sliding_uint64_view(self.data)[ends - suffix_lengths]
            & _LOW_BYTE_MASKS[suffix_lengths]
        )
