"""Views of an Arrow batch of texts as flat numpy arrays, for use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE, TAB, CARRIAGE_RETURN = b" \t\r"
# 2^64 divided by the golden ratio. It is odd, so multiplying by it can be undone.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one onto signed ones whose high bits are evenly spread."""
    return (values.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)).view(np.int64)


def unmix_bits(keys: np.ndarray) -> np.ndarray:
    """Undo `scramble`."""
    return (keys.view(np.uint64) * np.uint64(pow(_HASH_MULTIPLIER, -1, 2**64))).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every place, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_offsets(*ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows in sorted columns."""
    begins = np.ones(len(ordered[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in ordered]
    )
    return np.flatnonzero(begins)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of `width` unsigned hashes, the place of the first that has the smallest high half."""
    smallest = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while step := min(reach, width - reach):
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach = reach + step
    return (smallest & _POSITION_MASK).view(np.int64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the texts' offsets. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Words(NamedTuple):
    """The words of a batch of texts, which are separated by ASCII white space.

    `starts` and `ends` are places in the batch's flat bytes. Text `i` has the words from `bounds[i]`
    up to `bounds[i + 1]`. `letters` holds the bytes of all words without anything between them.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray

    @classmethod
    def find(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        """Split the output of `flat_bytes`."""
        inside = (data != SPACE) & ((data < TAB) | (data > CARRIAGE_RETURN))
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, offsets), data[inside])

    def as_strings(self) -> pa.Array:
        """All words as one Arrow array."""
        return to_binary_array(
            self.letters, lengths_to_offsets(self.ends - self.starts)
        ).view(pa.large_string())

    def phrases(self, first: np.ndarray, stop: np.ndarray) -> map:
        """The bytes of the words from each `first` up to its `stop`, joined by single spaces."""
        places = lengths_to_offsets(self.ends - self.starts + 1)
        is_letter = np.ones(places[-1], bool)
        is_letter[places[1:] - 1] = False
        spaced = np.full(places[-1], SPACE, np.uint8)
        spaced[is_letter] = self.letters
        return map(
            spaced.tobytes().__getitem__,
            map(slice, places[first].tolist(), (places[stop] - 1).tolist()),
        )
