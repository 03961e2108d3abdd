"""The file format for token ids: fixed-width bit packing in blocks, with an index for random access.

All numbers are little-endian. A file contains, in order:

- blocks of `BLOCK_TOKENS` ids at `bits` bits each, LSB first; the last is padded to a multiple of 64 ids;
- int64 byte offsets of the blocks, plus the end offset;
- int64 token offsets of the documents, plus the end offset;
- int64 `doc_id`s in ascending order; documents with a null `doc_id` come first and are not listed;
- the footer: int64 bit width, block count, document count and null `doc_id` count, then `MAGIC`.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from opsglass.llm.buffers import lengths_to_offsets

MAGIC = b"OGTOKEN1"
BLOCK_TOKENS = 4096
_FOOTER = struct.Struct("<4q8s")
# A group of this many ids ends on a 64-bit word boundary at any bit width.
_PACKING_GROUP_SIZE = 64


def required_bit_width(max_id: int) -> int:
    """Return the minimum bit width needed to represent ids up to `max_id`."""
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at a fixed width, zero-padded to a multiple of 64 ids."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % _PACKING_GROUP_SIZE))
        .reshape(-1, _PACKING_GROUP_SIZE)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, 64)
        words[word_idx] |= lane << shift
        if shift + bits > 64:
            words[word_idx + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode the output of `pack`, including any padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((_PACKING_GROUP_SIZE, words.shape[1]), "<u4")
    for lane_idx in range(_PACKING_GROUP_SIZE):
        word_idx, shift = divmod(lane_idx * bits, 64)
        lane = words[word_idx] >> shift
        if shift + bits > 64:
            lane |= words[word_idx + 1] << (64 - shift)
        lanes[lane_idx] = lane & ((1 << bits) - 1)
    return lanes.T.ravel()


class TokenWriter:
    """Streaming token file writer that buffers less than one block of ids."""

    def __init__(self, stream: BinaryIO, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._waiting = np.zeros(0, np.int32)
        self._doc_ids = [np.zeros(0, np.int64)]
        self._lengths = [np.zeros(0, np.int64)]
        self.n_documents = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_documents, self.n_tokens = self.n_documents + len(
            lengths
        ), self.n_tokens + len(ids)
        ids = np.concatenate([self._waiting, ids])
        n_to_flush = len(ids) - len(ids) % BLOCK_TOKENS
        self._stream.write(pack(ids[:n_to_flush], self._bits))
        self._waiting = ids[n_to_flush:]

    def finish(self) -> np.ndarray:
        """Write the last block, index and footer, and return the non-null `doc_id`s."""
        self._stream.write(pack(self._waiting, self._bits))
        data_end = self._stream.tell()
        doc_ids = np.concatenate(self._doc_ids)
        block_offsets = np.arange(0, data_end, BLOCK_TOKENS * self._bits // 8)
        for section in (
            np.append(block_offsets, data_end),
            lengths_to_offsets(np.concatenate(self._lengths)),
            doc_ids,
        ):
            self._stream.write(section.astype("<i8").tobytes())
        n_null_doc_ids = self.n_documents - len(doc_ids)
        self._stream.write(
            _FOOTER.pack(
                self._bits, len(block_offsets), self.n_documents, n_null_doc_ids, MAGIC
            )
        )
        return doc_ids


class TokenReader:
    """Random-access token file reader that loads only the index and the requested blocks."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(index_end, 0))
        if index_end < 0 or not footer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        self.bits, n_blocks, n_documents, self._unnamed, _ = _FOOTER.unpack(footer)
        index_size = 8 * (n_blocks + 2 * n_documents - self._unnamed + 2)
        index = np.frombuffer(file.read_at(index_size, index_end - index_size), "<i8")
        self._block_offsets, self.offsets, self._named = np.split(
            index, [n_blocks + 1, n_blocks + n_documents + 2]
        )
        self._file = file

    @property
    def doc_ids(self) -> pa.Array:
        """The `doc_id` of every document, in the order of `offsets`."""
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(self._named)]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in the token offset range `[start, stop)`."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"the file has {self.offsets[-1]} tokens, not {start} to {stop}"
            )
        first_block, offset_in_block = divmod(start, BLOCK_TOKENS)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-stop // BLOCK_TOKENS)]
        ]
        return unpack(self._file.read_at(byte_end - byte_start, byte_start), self.bits)[
            offset_in_block : offset_in_block + stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        position = np.searchsorted(self._named, doc_id)
        if doc_id not in self._named[position : position + 1]:
            raise KeyError(doc_id)
        return self.tokens(*self.offsets[self._unnamed + position :][:2])
