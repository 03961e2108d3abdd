"""Exact substring deduplication across a corpus, using a distributed suffix sort.

Only the prefix of each suffix, its first `min_length` bytes, is compared. A prefix's anchor is its
minimizer: the window of a third that length with the smallest hash. Equal prefixes therefore have the
same anchor at the same offset. Consecutive suffixes usually share an anchor and are shuffled together
as a run. The job has two shuffles:

1. Shuffle only the anchors. A suffix whose anchor occurs once is unique and needs no sorting.
2. Shuffle the remaining runs by anchor, with their bytes. Each bucket builds its part of the suffix
   array, in which a suffix with the same prefix as its predecessor is a duplicate.

Duplicate runs are resolved map-side within each slice. To limit skew, the suffixes of a hot anchor,
such as one inside a line of boilerplate, are partitioned by their full prefix instead, and a task
emits the bytes of each such prefix only once.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from opsglass.llm.buffers import (
    to_binary_array,
    flatten_to_bytes,
    group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix_bits,
    sliding_window_argmin,
)
from opsglass.llm.corpus import encode_text_utf8, deduplicate_by_doc_id
from opsglass.llm.spans import (
    SPAN_SCHEMA,
    extract_byte_ranges,
    remove_spans,
    merge_spans_by_document,
)
from opsglass.llm.suffix_sort import (
    HASH_BASES,
    MAX_DEPTH,
    modular_powers,
    prefix_hashes,
    suffix_array,
)
from opsglass.llm.tasks import bucket_count, bucket_records, reduce_buckets
from opsglass.operators.reuse import materialize_as_parquet

MAX_HOT_ANCHORS = 1_000_000
_ANCHORS_PER_BUCKET = 1_000_000
_SUFFIXES_PER_BUCKET = 1_000_000
_HASH_CHUNK_SIZE = 2**16
_MAX_CACHED_PREFIXES = 200_000
# In the worst case every byte of a slice expands to a full prefix, so size slices by their expanded bytes.
_PREFIX_BYTES_PER_SLICE = 64 * 2**20


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 100, hot_anchor_runs: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings never cross document boundaries,
    may overlap, and are matched against the original input. The output schema is that of `remove_spans`.

    An anchor that occurs more than `hot_anchor_runs` times is split across buckets. This does not affect
    the result, and the threshold grows with the corpus so that at most `MAX_HOT_ANCHORS` anchors are hot.

    Null text is treated as empty. Rows are deduplicated by `doc_id`, keeping the text that sorts first.
    Rows with a null `doc_id` are returned unchanged and do not affect other rows. Extra columns are
    ignored, and empty input produces an empty result.
    """
    if not 1 <= min_length <= MAX_DEPTH:
        raise ValueError(f"min_length must be from 1 to {MAX_DEPTH}")
    spark = documents.sparkSession
    texts = encode_text_utf8(documents)
    candidate_runs = materialize_as_parquet(
        _runs_with_shared_anchors(
            texts.filter(F.col("doc_id").isNotNull()), min_length, hot_anchor_runs
        )
    )
    suffixes_per_run = F.col("end") - F.col("start") - min_length + 1
    [(n_suffixes, n_frequent_runs)] = (
        candidate_runs.agg(F.sum(suffixes_per_run), F.sum("occurrences"))
        .fillna(0)
        .collect()
    )
    hot_keys = (
        candidate_runs.filter(F.col("occurrences") > n_frequent_runs // MAX_HOT_ANCHORS)
        .select("key")
        .toArrow()
    )
    hot_anchors = spark.sparkContext.broadcast(hot_keys["key"].to_numpy())

    span_texts = extract_byte_ranges(
        F.col("text"), F.col("spans.start"), F.col("spans.end")
    )
    passage_structs = F.zip_with(
        "spans",
        span_texts,
        lambda span, text: F.struct(span["start"].alias("start"), text.alias("text")),
    )
    passages = (
        deduplicate_by_doc_id(texts)
        .join(merge_spans_by_document(candidate_runs), "doc_id")
        .select("doc_id", F.inline(passage_structs))
    )
    runs = bucket_records(
        passages,
        partial(_runs_with_bytes, length=min_length, hot_anchors=hot_anchors, sent={}),
        f"key long, {SPAN_SCHEMA}, anchor short, text binary",
        bucket_count(spark, n_suffixes, _SUFFIXES_PER_BUCKET),
        _PREFIX_BYTES_PER_SLICE // max(min_length, 64),
    )
    return remove_spans(
        texts,
        reduce_buckets(
            runs, partial(_find_duplicates_in_bucket, length=min_length), SPAN_SCHEMA
        ),
    )


def _runs_with_shared_anchors(texts: DataFrame, length: int, common: int) -> DataFrame:
    """Return the spans of runs whose anchor occurs more than once.

    For each anchor that occurs more than `common` times, one run also has `key` and `occurrences` set.
    """
    [(total_bytes,)] = texts.agg(F.sum(F.octet_length("text"))).fillna(0).collect()
    n_buckets = bucket_count(
        texts.sparkSession, total_bytes // _anchor_width(length), _ANCHORS_PER_BUCKET
    )
    anchor_schema = "key long, doc_id long, start int, size short, copies int"
    anchors = bucket_records(
        texts, partial(_count_anchors, length=length), anchor_schema, n_buckets
    )
    return reduce_buckets(
        anchors,
        partial(_filter_shared_anchors, common=common),
        f"{SPAN_SCHEMA}, key long, occurrences long",
    )


def _count_anchors(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Pre-aggregate a slice's anchor counts onto one run per anchor.

    The other runs are already known to share an anchor, so they are keyed by position to avoid skew.
    """
    data, offsets = flatten_to_bytes(batch["text"])
    text_idx, start, size, _, key = _find_runs(data, offsets, length)
    doc_id = batch["doc_id"].to_numpy()[text_idx]
    start = start - offsets[text_idx]
    order = np.argsort(key)
    group_bounds = group_offsets(key[order])
    first_rows = order[group_bounds[:-1]]
    shuffle_key = _position_key(doc_id, start)
    counts = np.full(len(key), 2)
    shuffle_key[first_rows], counts[first_rows] = key[first_rows], np.diff(group_bounds)
    return pa.record_batch(
        {
            "key": shuffle_key,
            "doc_id": doc_id,
            "start": start,
            "size": size,
            "copies": counts,
        }
    )


def _filter_shared_anchors(anchors: pa.RecordBatch, common: int) -> pa.RecordBatch:
    key, doc_id, start, size, counts = (column.to_numpy() for column in anchors.columns)
    order = np.argsort(key)
    group_bounds = group_offsets(key[order])
    totals = np.diff(lengths_to_offsets(counts[order])[group_bounds])
    occurrences = np.zeros(len(key), np.int64)
    occurrences[order[group_bounds[:-1]]] = totals
    rows = order[np.repeat(totals > 1, np.diff(group_bounds))]
    is_rare = occurrences[rows] <= common
    count_columns = {
        "key": pa.array(key[rows], mask=is_rare),
        "occurrences": pa.array(occurrences[rows], mask=is_rare),
    }
    return pa.record_batch(
        {
            "doc_id": doc_id[rows],
            "start": start[rows],
            "end": start[rows] + size[rows],
            **count_columns,
        }
    )


def _runs_with_bytes(
    passages: pa.RecordBatch, length: int, hot_anchors: Broadcast, sent: dict
) -> pa.RecordBatch:
    """Build the run records to shuffle for a slice of passages. Known duplicates have a null `text`."""
    data, offsets = flatten_to_bytes(passages["text"])
    passage_idx, positions, size, anchor_offset, key = _find_runs(data, offsets, length)
    start = passages["start"].to_numpy()[passage_idx] + positions - offsets[passage_idx]
    runs = _mark_duplicate_runs(
        _build_run_batch(
            key,
            passages["doc_id"].take(passage_idx),
            start,
            anchor_offset,
            _extract_byte_slices(data, positions, size),
        )
    )
    is_hot = np.isin(runs["key"].to_numpy(), hot_anchors.value) & np.asarray(
        runs["text"].is_valid()
    )
    if not is_hot.any():
        return runs
    prefixes = _mark_duplicate_runs(_split_into_suffixes(runs.filter(is_hot), length))
    return pa.concat_batches(
        [runs.filter(~is_hot), _mark_seen_prefixes(prefixes, sent)]
    )


def _split_into_suffixes(runs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Split runs into single-suffix runs, each keyed by the hash of its full prefix."""
    data, run_idx, offset_in_run, positions = _expand_suffixes(runs, length)
    prefixes = _extract_byte_slices(data, positions, np.full(len(positions), length))
    key = np.fromiter(
        (xxh3_64_intdigest(prefix.as_buffer()) for prefix in prefixes),
        np.uint64,
        len(prefixes),
    ).view(np.int64)
    return _build_run_batch(
        key,
        runs["doc_id"].take(run_idx),
        runs["start"].to_numpy()[run_idx] + offset_in_run,
        np.zeros_like(offset_in_run),
        prefixes,
    )


def _mark_duplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Sort runs in corpus order and set `text` to null for exact duplicates of an earlier run."""
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text_codes = (
        runs["text"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    is_duplicate = np.ones(len(runs), bool)
    is_duplicate[np.unique(text_codes, return_index=True)[1]] = False
    return _clear_duplicate_text(runs, is_duplicate)


def _mark_seen_prefixes(
    prefixes: pa.RecordBatch, sent: dict[bytes, tuple[int, int]]
) -> pa.RecordBatch:
    """Mark prefixes as duplicates if this task already emitted them at an earlier corpus position.

    `sent` is a bounded cache filled in arrival order, so frequent prefixes tend to be cached first.
    """
    is_duplicate = np.zeros(len(prefixes), bool)
    positions = zip(prefixes["doc_id"].to_pylist(), prefixes["start"].to_pylist())
    for row, (prefix, position) in enumerate(
        zip(prefixes["text"].to_pylist(), positions)
    ):
        is_duplicate[row] = prefix is None or sent.get(prefix, position) < position
        if not is_duplicate[row] and len(sent) < _MAX_CACHED_PREFIXES:
            sent[prefix] = position
    return _clear_duplicate_text(prefixes, is_duplicate)


def _clear_duplicate_text(
    runs: pa.RecordBatch, is_duplicate: np.ndarray
) -> pa.RecordBatch:
    key = np.where(
        is_duplicate,
        _position_key(runs["doc_id"].to_numpy(), 0),
        runs["key"].to_numpy(),
    )
    text = runs["text"].take(pa.array(np.arange(len(runs)), mask=is_duplicate))
    return pa.record_batch(
        {**dict(zip(runs.schema.names, runs.columns)), "key": key, "text": text}
    )


def _find_duplicates_in_bucket(runs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Sort a bucket's suffixes, grouped by anchor and anchor offset, and return the duplicate spans."""
    runs = _mark_duplicate_runs(runs)
    duplicate_runs = runs.filter(runs["text"].is_null())
    distinct_runs = runs.drop_null().sort_by("key")
    data, run_idx, offset_in_run, positions = _expand_suffixes(distinct_runs, length)
    anchor_ids = offsets_to_segment_ids(group_offsets(distinct_runs["key"].to_numpy()))
    group_ids = (anchor_ids * length + distinct_runs["anchor"].to_numpy())[
        run_idx
    ] - offset_in_run
    order = np.argsort(group_ids, kind="stable")
    sorted_suffixes, lcp = suffix_array(
        data, positions[order], group_offsets(group_ids[order]), length
    )

    duplicate_positions = np.sort(sorted_suffixes[lcp == length])
    span_bounds = group_offsets(
        duplicate_positions - np.arange(len(duplicate_positions)),
        run_idx[np.searchsorted(positions, duplicate_positions)],
    )
    first_suffix = np.searchsorted(positions, duplicate_positions[span_bounds[:-1]])
    start = (
        distinct_runs["start"].to_numpy()[run_idx[first_suffix]]
        + offset_in_run[first_suffix]
    )
    end = start + np.diff(span_bounds) + length - 1
    spans = {
        "doc_id": distinct_runs["doc_id"].take(run_idx[first_suffix]),
        "start": start,
        "end": end,
    }
    return pa.record_batch(
        {
            name: np.concatenate([duplicate_runs[name], column])
            for name, column in spans.items()
        }
    )


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, position in `data`, size, anchor offset within the run, and anchor key."""
    boundaries = np.concatenate([offsets, offsets - length + 1])
    run_chunks = [np.zeros((4, 0), np.int64)]
    for chunk_start, hashes, anchors in _iter_anchors(data, length):
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            boundaries[
                (boundaries >= chunk_start) & (boundaries < chunk_start + len(anchors))
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        size = np.diff(run_starts, append=len(anchors)) + length - 1
        run_chunks.append(
            np.stack(
                [
                    chunk_start + run_starts,
                    size,
                    anchors[run_starts] - run_starts,
                    mix_bits(hashes[anchors[run_starts]]),
                ]
            )
        )
    runs = np.concatenate(run_chunks, axis=1)
    text_idx = np.searchsorted(offsets, runs[0], side="right") - 1
    within_text = runs[0] + length <= offsets[text_idx + 1]
    return text_idx[within_text], *np.ascontiguousarray(runs[:, within_text])


def _iter_anchors(
    data: np.ndarray, length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start offset, its candidate anchor hashes, and the anchor position of each prefix."""
    width, (powers, inverse_powers) = _anchor_width(length), _anchor_powers()
    for chunk_start in range(0, len(data) - length + 1, _HASH_CHUNK_SIZE):
        cumulative_hashes = prefix_hashes(
            data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + length - 1], powers
        )
        hashes = (
            cumulative_hashes[width:] - cumulative_hashes[:-width]
        ) * inverse_powers[: len(cumulative_hashes) - width]
        yield chunk_start, hashes, sliding_window_argmin(hashes, length - width + 1)


@cache
def _anchor_powers() -> tuple[np.ndarray, np.ndarray]:
    base = HASH_BASES[0]
    count = _HASH_CHUNK_SIZE + MAX_DEPTH
    return modular_powers(base, count), modular_powers(
        pow(base, -1, 2**64), count
    ) * np.uint64(base)


def _anchor_width(length: int) -> int:
    return max(1, length // 3)


def _position_key(doc_id: np.ndarray, start: np.ndarray | int) -> np.ndarray:
    return mix_bits(mix_bits(doc_id) + start)


def _build_run_batch(
    key: np.ndarray,
    doc_id: pa.Array,
    start: np.ndarray,
    anchor_offset: np.ndarray,
    text: pa.Array,
) -> pa.RecordBatch:
    end = start + np.diff(flatten_to_bytes(text)[1])
    return pa.record_batch(
        {
            "key": key,
            "doc_id": doc_id,
            "start": start,
            "end": end,
            "anchor": anchor_offset,
            "text": text,
        }
    )


def _extract_byte_slices(
    data: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copy byte ranges into a binary array, in chunks because the gather index is eight times their size."""
    offsets = lengths_to_offsets(sizes)
    output = np.empty(offsets[-1], np.uint8)
    for start, stop in pairwise(group_offsets(offsets[:-1] // _HASH_CHUNK_SIZE)):
        output[offsets[start] : offsets[stop]] = data[
            concat_ranges(positions[start:stop], sizes[start:stop])
        ]
    return to_binary_array(output, offsets)


def _expand_suffixes(runs: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the runs' byte buffer and each suffix's run index, offset in its run and position in the buffer."""
    data, offsets = flatten_to_bytes(runs["text"])
    first_suffix = lengths_to_offsets(np.diff(offsets) - length + 1)
    run_idx = offsets_to_segment_ids(first_suffix)
    offset_in_run = np.arange(len(run_idx)) - first_suffix[run_idx]
    return data, run_idx, offset_in_run, offsets[run_idx] + offset_in_run
