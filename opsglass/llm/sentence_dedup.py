"""Deduplicate passages across the corpus using sliding sentence spans, keeping the first occurrence."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from opsglass.llm.buffers import (
    Words,
    flatten_to_bytes,
    group_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_window_argmin,
)
from opsglass.llm.corpus import encode_text_utf8, deduplicate_by_doc_id
from opsglass.llm.spans import SPAN_SCHEMA, remove_spans
from opsglass.llm.tasks import map_slices

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum lengths for a repeated sentence span to count as a duplicate rather than a chance match.

    A span needs at least `sentences` sentences and `words` words in total. A span with fewer sentences
    qualifies if it has at least `long_words` words.

    Passages of more than `run_on_words` words with no sentence boundary, such as transcripts or keyword
    lists, are split into chunks that are treated as sentences. Chunking is content-defined, so two such
    passages have a span in common if they share a sequence of twice `long_words` words.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 25
    run_on_words: int = 50

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.long_words, self.run_on_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def remove_repeated_sentences(
    documents: DataFrame, size: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove every sentence covered by a span that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. A sentence ends at a line break, or at a
    word ending in `.`, `!` or `?`, optionally followed by a closing quote or bracket. Spans are
    compared by a 128-bit hash of their words, so whitespace differences are ignored. Sentences are
    removed along with their trailing whitespace. The output schema matches `remove_spans`.

    Null text is treated as empty. Rows are deduplicated by `doc_id`, keeping the text that sorts first.
    Rows with a null `doc_id` pass through unchanged and do not affect other rows. Extra columns are
    ignored, and empty input produces an empty result.
    """
    texts = encode_text_utf8(documents)
    hash_spans = partial(_hash_spans, size=size)
    spans = map_slices(
        deduplicate_by_doc_id(texts),
        hash_spans,
        f"high long, low long, {SPAN_SCHEMA}, settled boolean",
    )
    occurrence = F.row_number().over(
        Window.partitionBy("high", "low").orderBy("doc_id", "start")
    )
    duplicate_spans = spans.withColumn(
        "repeated", F.col("settled") | (occurrence > 1)
    ).filter("repeated")
    return remove_spans(texts, duplicate_spans)


def _hash_spans(batch: pa.RecordBatch, size: SpanThresholds) -> pa.RecordBatch:
    """Hash the sentence spans in a batch of documents.

    Duplicates within the batch are marked `settled`, merged, and keyed by position instead of hash. This
    limits skew: each hash gets at most one row per batch, however common the passage is.
    """
    data, offsets = flatten_to_bytes(batch["text"])
    words = Words.find(data, offsets)
    doc_ids = batch["doc_id"].to_numpy()
    sentence_offsets = _split_long_sentences(
        _sentence_offsets(data, words), words, size
    )
    doc_bounds = np.searchsorted(sentence_offsets, words.bounds)
    doc_indices = offsets_to_segment_ids(doc_bounds)
    sentence_byte_starts = np.append(words.starts, len(data))[sentence_offsets]

    def build_span_columns(
        first: np.ndarray, stop: np.ndarray, is_duplicate: bool
    ) -> dict[str, np.ndarray]:
        doc_start = offsets[doc_indices[first]]
        doc_end = offsets[doc_indices[first] + 1]
        start = sentence_byte_starts[first] - doc_start
        end = np.minimum(sentence_byte_starts[stop], doc_end) - doc_start
        return {
            "doc_id": doc_ids[doc_indices[first]],
            "start": start,
            "end": end,
            "settled": np.full(len(first), is_duplicate),
        }

    first, stop = _shortest_spans(sentence_offsets, doc_bounds, size)
    digests = b"".join(
        map(
            xxh3_128_digest,
            words.phrases(sentence_offsets[first], sentence_offsets[stop]),
        )
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    order = np.lexsort((first, doc_ids[doc_indices[first]], high))
    is_first_seen = np.zeros(len(order), bool)
    is_first_seen[order[group_offsets(high[order], low[order])[:-1]]] = True

    first_occurrences = build_span_columns(
        first[is_first_seen], stop[is_first_seen], is_duplicate=False
    )
    duplicates = build_span_columns(
        *_merge_spans(first[~is_first_seen], stop[~is_first_seen], doc_indices),
        is_duplicate=True,
    )
    keyed_by_hash = pa.record_batch(
        {"high": high[is_first_seen], "low": low[is_first_seen], **first_occurrences}
    )
    keyed_by_position = pa.record_batch(
        {"high": duplicates["doc_id"], "low": duplicates["start"], **duplicates}
    )
    return pa.concat_batches([keyed_by_hash, keyed_by_position])


def _merge_spans(
    first: np.ndarray, stop: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent sentence spans. `doc_indices` maps each sentence to its document."""
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=len(doc_indices) + 1)
        for endpoints in (first, stop)
    )
    covered = np.cumsum(start_counts - stop_counts)[:-1] > 0
    run_offsets = group_offsets(covered, doc_indices)
    is_covered_run = covered[run_offsets[:-1]]
    return run_offsets[:-1][is_covered_run], run_offsets[1:][is_covered_run]


def _sentence_offsets(data: np.ndarray, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte_pos = words.ends - 1
    last_byte_pos -= _IS_CLOSING_PUNCTUATION[data[last_byte_pos]] & (
        last_byte_pos > words.starts
    )
    is_sentence_start = np.append(True, _IS_SENTENCE_TERMINATOR[data[last_byte_pos]])
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    ] = True
    is_sentence_start[words.bounds] = True
    return np.flatnonzero(is_sentence_start)


def _split_long_sentences(
    sentence_offsets: np.ndarray, words: Words, size: SpanThresholds
) -> np.ndarray:
    """Split run-on sentences into chunks and add the chunk boundaries to the sentence offsets.

    Uses winnowing: a chunk starts at the word with the smallest hash in each window of half `long_words`
    words. Copies of a passage split identically from their first full window to their last, in any context.
    """
    lengths = np.diff(sentence_offsets)
    window_size = (size.long_words + 1) // 2
    run_ons = np.flatnonzero(lengths > size.run_on_words)
    if not len(run_ons):
        return sentence_offsets
    word_indices = concat_ranges(sentence_offsets[run_ons], lengths[run_ons])
    sentence_indices = np.repeat(run_ons, lengths[run_ons])
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.phrases(word_indices, word_indices + 1)),
        np.uint64,
        len(word_indices),
    )
    minimizers = sliding_window_argmin(hashes, window_size)
    in_same_sentence = (
        sentence_indices[: len(minimizers)] == sentence_indices[window_size - 1 :]
    )
    return np.union1d(sentence_offsets, word_indices[minimizers[in_same_sentence]])


def _shortest_spans(
    sentence_offsets: np.ndarray, doc_bounds: np.ndarray, size: SpanThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest qualifying span that starts at each sentence and the shortest that ends at it.

    Any longer span is a union of these, so hashing them is equivalent to hashing all spans.
    """
    sentence_count = len(sentence_offsets) - 1
    doc_indices = offsets_to_segment_ids(doc_bounds)
    sentence_indices = np.arange(sentence_count)

    def find_stops(offsets: np.ndarray) -> np.ndarray:
        regular_stops = np.maximum(
            sentence_indices + size.sentences,
            np.searchsorted(offsets, offsets[:-1] + size.words),
        )
        return np.minimum(
            regular_stops, np.searchsorted(offsets, offsets[:-1] + size.long_words)
        )

    forward_stops = find_stops(sentence_offsets)
    backward_starts = sentence_count - find_stops(-sentence_offsets[::-1])[::-1]
    forward = sentence_indices[forward_stops <= doc_bounds[doc_indices + 1]]
    backward = sentence_indices[backward_starts >= doc_bounds[doc_indices]]
    backward = backward[forward_stops[backward_starts[backward]] != backward + 1]
    return np.concatenate([forward, backward_starts[backward]]), np.concatenate(
        [forward_stops[forward], backward + 1]
    )
