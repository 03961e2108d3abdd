"""Encoding batches of texts inside a task with a tokenizer of the `tokenizers` library."""

from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from xxhash import xxh3_128_digest

from opsglass.llm.buffers import (
    Words,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)

_REMEMBERED_BYTES = 80 * 2**20
_WORDS_PER_CHUNK = 64
# Words, marks and digits with every kind of ASCII white space between them.
_PROBE_TEXT = (
    " It's 4  2 o'clock,\tin\n\nNew York . .\r\n's ́e ΟΔΟΣ \x0bof the\x0c世界 !\n"
)


class Encoder:
    """Turns texts into ids, without special tokens, truncation or padding.

    Some tokenizers drop white space and encode what lies between it independently. With those, only
    words that this process has not met go through the tokenizer, which gives the same ids several
    times faster. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.by_word = np.array_equal(
            self._encode([_PROBE_TEXT])[0], self._encode(_PROBE_TEXT.split())[0]
        )
        if self.by_word:
            # No word holds a line feed, so as a token of its own it keeps words apart that are encoded together.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        # The 128-bit hashes of the known words in ascending order, up to an end mark, and those words' numbers.
        self._keys = np.array([b"\xff" * 16])
        self._numbers = np.int32([-1])
        self._ids = np.int32([])
        self._offsets = np.int32([0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        if not self.by_word:
            return self._encode(texts.to_pylist())
        words = Words.find(*flatten_to_bytes(texts))
        distinct = words.as_strings().dictionary_encode()
        numbers = self._learn(distinct.dictionary)
        which = distinct.indices.to_numpy()
        starts = self._offsets[numbers][which]
        lengths = (self._offsets[numbers + 1] - self._offsets[numbers])[which]
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[words.bounds]
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode those of some distinct words that are new, and give each word's number among the known ones."""
        if (
            sum(
                part.nbytes
                for part in (self._keys, self._numbers, self._ids, self._offsets)
            )
            > _REMEMBERED_BYTES
        ):
            self._forget_half()
        digests = map(
            xxh3_128_digest,
            words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
        keys = np.frombuffer(b"".join(digests), self._keys.dtype)
        order = np.argsort(keys)
        keys = keys[order]
        places = np.searchsorted(self._keys, keys)
        numbers = self._numbers[places]
        is_new = self._keys[places] != keys
        numbers[is_new] = len(self._offsets) - 1 + np.arange(is_new.sum())

        ids, ends = self._encode_words(
            words.take(order[is_new]).to_numpy(zero_copy_only=False)
        )
        self._keys, self._numbers, self._ids, self._offsets = (
            np.insert(self._keys, places[is_new], keys[is_new]),
            np.insert(self._numbers, places[is_new], numbers[is_new]),
            np.concatenate([self._ids, ids]),
            np.concatenate([self._offsets, len(self._ids) + ends], dtype=np.int32),
        )
        return numbers[np.argsort(order)]

    def _forget_half(self) -> None:
        """Keep the words that were met first, which are the commonest."""
        count = len(self._offsets) // 2
        kept = self._numbers < count
        self._keys, self._numbers, self._offsets = (
            self._keys[kept],
            self._numbers[kept],
            self._offsets[: count + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids end to end, and where each word's end."""
        groups = (
            words[first : first + _WORDS_PER_CHUNK]
            for first in range(0, len(words), _WORDS_PER_CHUNK)
        )
        ids, _ = self._encode("\n".join([*group, ""]) for group in groups)
        is_end = ids == self._tokenizer.token_to_id("\n")
        return ids[~is_end], np.flatnonzero(is_end) - np.arange(len(words))

    def _encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """This process's encoder for a tokenizer's JSON definition, kept from task to task."""
    return Encoder(definition)
