"""Suffix array construction in NumPy, for a single shard of text within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pricepanel.llm.arrays import changes, sliding_uint64_view


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return suffix offsets in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its first position in
    the array. Each round sorts the suffixes in every group by the rank of the suffix ``depth``
    bytes later, which doubles the depth. Singleton groups are sorted and skipped in later rounds.
    """
    n = len(data)
    suffix_array = np.arange(n)
    positions = np.arange(n)
    # Ranks start at 1 so that the empty suffix sorts first.
    rank_by_suffix = np.zeros(n + 1, np.uint32)
    # The initial sort key packs the first seven bytes, then the suffix length capped at seven.
    keys = sliding_uint64_view(data, ">u8")[:n] >> 8 << 8 | np.minimum(
        n - positions, 7
    ).view(np.uint64)
    suffixes, depth = positions, 7
    while len(positions):
        order = np.argsort(keys)
        suffixes = suffix_array[positions] = suffixes[order]
        is_group_start = changes(keys[order])
        ranks = np.maximum.accumulate(positions * is_group_start) + 1
        rank_by_suffix[suffixes] = ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[tied] << 32 | rank_by_suffix[suffixes + depth]
        depth *= 2
    return suffix_array


def _match_lengths(data: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    uint64_view = sliding_uint64_view(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        diff_bits = (
            uint64_view[left[active] + offset] ^ uint64_view[right[active] + offset]
        )
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)


def build_lcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    In text order, the LCP decreases by at most one per suffix (Kasai et al., 2001). When a suffix
    and its predecessor both advance past the same byte, it decreases by exactly one and needs no
    comparison. Only the remaining, irreducible values are computed, in one vectorized batch.
    """
    n, text = len(data), np.frombuffer(data, np.uint8)
    predecessors = np.full(n, n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    ends = np.zeros(n, np.int64)
    ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(ends) - np.arange(n))[suffix_array]


def merge_sorted(keys: np.ndarray, runs: Sequence[np.ndarray]) -> np.ndarray:
    """Recursively merge index arrays, each sorted by ``keys``, using binary search."""
    if len(runs) == 1:
        return runs[0]
    mid = len(runs) // 2
    left = merge_sorted(keys, runs[:mid])
    right = merge_sorted(keys, runs[mid:])
    return np.insert(
        left, np.searchsorted(keys[left], keys[right], side="right"), right
    )
