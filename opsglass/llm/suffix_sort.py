"""Merge sort for one bucket of suffixes, using prefix hashes for comparisons."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from opsglass.llm.buffers import group_offsets, offsets_to_segment_ids

# Odd multipliers for the polynomial hash. The next one is tried whenever verification finds a collision.
HASH_BASES = (
    0xD1342543DE82EF93,
    0xAF251AF3B0F025B3,
    0xB564EF22EC7AECE3,
    0xF7C2EBC08F67F2B3,
)
# At 1,024 bytes or more, there are strings whose hashes modulo 2^64 collide under every base.
MAX_DEPTH = 1000
_SUFFIX_BATCH_SIZE = 2**17


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return the powers of `base` with exponents 1 to `count`, modulo 2^64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix of `data`, from length 0 to `len(data)`."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=hashes[1:])
    return hashes


class HashedText:
    """A hashed byte buffer that compares suffixes on their first `depth` bytes in O(log depth) steps."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        self.data, self.depth = data, depth
        self.powers = modular_powers(base, len(data))
        self.prefixes = prefix_hashes(data, self.powers)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, by binary search on their hashes."""
        left_power = self.powers[left]
        right_power = self.powers[right]

        def hash_difference(length: np.ndarray | int) -> np.ndarray:
            return (
                self.prefixes[left + length] * right_power
                - self.prefixes[right + length] * left_power
            )

        baseline = hash_difference(0)
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self.depth)
            lcp += (candidate - lcp) * (hash_difference(candidate) == baseline)
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is less than or equal to the corresponding right suffix."""
        mismatch_offset = np.minimum(self.common_extension(left, right), self.depth - 1)
        return self.data[left + mismatch_offset] <= self.data[right + mismatch_offset]

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check the LCP lengths and sort order of adjacent suffixes against the raw bytes."""
        windows = sliding_window_view(self.data, self.depth)
        mismatch_offset = (windows[left] != windows[right]).argmax(axis=1)
        left_byte = self.data[left + mismatch_offset]
        right_byte = self.data[right + mismatch_offset]
        is_valid_tie = (left_byte == right_byte) & (lcp == self.depth) & (left < right)
        return bool(
            np.all(is_valid_tie | (left_byte < right_byte) & (lcp == mismatch_offset))
        )


def suffix_array(
    data: np.ndarray,
    suffixes: np.ndarray,
    group_bounds: np.ndarray,
    depth: int,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of each group by their first `depth` bytes, breaking ties by position.

    `suffixes` are positions in `data` with at least `depth` bytes remaining, ascending within each group,
    and `group_bounds` holds the group offsets. Returns the sorted positions and the LCP length of each
    suffix with its predecessor in the group. The result is exact: adjacent suffixes are verified
    byte by byte, and on a hash collision the sort is retried with the next base.
    """
    sorted_suffixes = suffixes.copy()
    lcp = np.zeros(len(suffixes), np.int16)
    hashed_texts = (HashedText(data, depth, base) for base in bases)
    text = next(hashed_texts)
    for start, stop in pairwise(group_offsets(group_bounds[:-1] // _SUFFIX_BATCH_SIZE)):
        batch_slice = slice(group_bounds[start], group_bounds[stop])
        offsets = group_bounds[start : stop + 1] - group_bounds[start]
        while (
            result := _sort_and_verify(text, suffixes[batch_slice], offsets)
        ) is None:
            if (text := next(hashed_texts, None)) is None:
                raise ArithmeticError("suffix hashes collided under every base")
        sorted_suffixes[batch_slice], lcp[batch_slice] = result
    return sorted_suffixes, lcp


def _sort_and_verify(
    text: HashedText, suffixes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    indices = np.arange(len(suffixes))
    group_ids = offsets_to_segment_ids(offsets)
    rank = indices - offsets[group_ids]
    remaining = offsets[group_ids + 1] - indices
    for level in range(int(rank.max()).bit_length()):
        suffixes = _merge_runs(suffixes, rank, remaining, 1 << level, text.in_order)
    successors = np.flatnonzero(rank)
    lcp = np.zeros(len(suffixes), np.int64)
    lcp[successors] = text.common_extension(
        suffixes[successors - 1], suffixes[successors]
    )
    return (
        (suffixes, lcp)
        if text.confirms(
            suffixes[successors - 1], suffixes[successors], lcp[successors]
        )
        else None
    )


def _merge_runs(
    items: np.ndarray,
    rank: np.ndarray,
    remaining: np.ndarray,
    width: int,
    in_order: Callable[..., np.ndarray],
) -> np.ndarray:
    """Merge each pair of adjacent sorted runs of `width` items, across all groups at once.

    Binary search finds each right-run item's insertion point in the left run. The middle item is
    located first, and later searches are bounded by known insertion points, so a merge takes linear work.
    """
    is_right = rank & width != 0
    right = np.flatnonzero(is_right)
    offset_in_run = rank[right] & (width - 1)
    left_start = right - offset_in_run - width
    n_following = np.minimum(width - offset_in_run, remaining[right]) - 1
    lowest_set_bit = (offset_in_run + 1) & -(offset_in_run + 1)
    insertion_points = np.zeros(len(right), np.int64)
    for level in reversed(range(width.bit_length())):
        stride = 1 << level
        pivots = np.flatnonzero(lowest_set_bit == stride)
        low = np.where(
            offset_in_run[pivots] >= stride,
            insertion_points.take(pivots - stride, mode="clip"),
            0,
        )
        high = np.where(
            n_following[pivots] >= stride,
            insertion_points.take(pivots + stride, mode="clip"),
            width,
        )
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            active_pivots = pivots[active]
            is_ordered = in_order(
                items[left_start[active_pivots] + middle], items[right[active_pivots]]
            )
            low[active[is_ordered]] = middle[is_ordered] + 1
            high[active[~is_ordered]] = middle[~is_ordered]
        insertion_points[pivots] = low

    from_right = np.zeros(len(items), bool)
    from_right[left_start + insertion_points + offset_in_run] = True
    merged = np.empty_like(items)
    merged[from_right], merged[~from_right] = items[right], items[~is_right]
    return merged
