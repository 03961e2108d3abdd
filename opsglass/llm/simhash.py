"""Group near-duplicate documents using SimHash and a meet-in-the-middle Hamming distance search."""

import math
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from opsglass.llm.buffers import (
    Words,
    flatten_to_bytes,
    group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix_bits,
    unmix_bits,
)
from opsglass.llm.corpus import encode_text_utf8, deduplicate_by_doc_id, wrap_rows
from opsglass.llm.tasks import (
    SLICE_ROWS,
    bucket_count,
    bucket_records,
    map_slices,
    reduce_buckets,
)
from opsglass.operators.components import connected_components
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize_as_parquet

BITS = 64
HASH_SEED = 42
# A larger distance would need tens of thousands of variants per fingerprint, even at half the radius.
MAX_DISTANCE = 4
_VARIANTS_PER_BUCKET = 1_000_000
_SHINGLE_BATCH_SIZE = 2**15


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `doc_id` and 64-bit SimHash `fingerprint` of each row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the text's shingles. Text shorter than a shingle is treated as a
    single shingle. Text that is null or has no words gets fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_batch = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_slices(
        encode_text_utf8(documents),
        fingerprint_batch,
        "doc_id long, fingerprint long",
        text_bytes=2**20,
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges `(a, b)` between fingerprints within `max_distance` bits, enough to connect all such pairs.

    Each fingerprint emits all its variants within half the distance, and the variants are shuffled.
    An odd distance needs one extra bit flip. One of the two fingerprints has most of the differing
    bits set, so the extra flip is only needed for variants that clear set bits.

    Fingerprints that share a variant are linked to the one nearest that variant, rather than pairwise.
    Each input `fingerprint` must be unique, which bounds the rows per variant by the Hamming ball size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    spark = distinct_fingerprints.sparkSession
    fingerprint_count = distinct_fingerprints.count()
    flip_counts = np.bitwise_count(_flip_masks(max_distance))
    variants_per_fingerprint = np.where(
        flip_counts > max_distance // 2, 0.5**flip_counts, 1
    ).sum()
    partition_count = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(fingerprint_count / (4 * SLICE_ROWS)),
    )
    variants = bucket_records(
        distinct_fingerprints.select("fingerprint").repartition(
            partition_count, "fingerprint"
        ),
        partial(_emit_variants, max_distance=max_distance),
        "key long, flips short",
        bucket_count(
            spark, fingerprint_count * variants_per_fingerprint, _VARIANTS_PER_BUCKET
        ),
    )
    return reduce_buckets(
        variants,
        partial(_link_matching_variants, max_distance=max_distance),
        "a long, b long",
    ).distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest `doc_id` in its connected component).

    Fingerprints are deduplicated before linking. Texts that are null or have no words get fingerprint
    zero and are linked as usual. Duplicate input rows are preserved. Rows with a null `doc_id` are
    linked but cannot supply a group ID, so a group containing only such rows has a null
    `component_id`. Extra columns are ignored, and empty input produces an empty result.
    """
    fingerprints = materialize_as_parquet(
        compute_fingerprints(documents, shingle_words)
    )
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    labels = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    # Most documents are singletons that use their own doc_id as the group ID, so exclude them from the lookup.
    has_duplicates = F.col("component").isNotNull() | (F.col("rows") > 1)
    grouped = lookup_join(
        distinct_fingerprints, labels, ["fingerprint"], "left"
    ).filter(has_duplicates)
    grouped = materialize_as_parquet(
        grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = grouped.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = materialize_as_parquet(
        lookup_join(grouped, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
    )
    members = lookup_join(fingerprints, component_lookup, ["fingerprint"], "left")
    return members.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group, with all its columns.

    If several rows share a retained `doc_id`, the one whose text sorts first is kept. Rows with a null
    `doc_id` cannot be distinguished, so they are all kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    rows = wrap_rows(documents, doc_id=F.col("doc_id").cast("long"), text=F.col("text"))
    rows = rows.withColumn(
        "row", F.col("row").withField("text", F.lit(None).cast("string"))
    )
    deduplicated = (
        deduplicate_by_doc_id(rows)
        .join(canonical_ids, "doc_id", "left_semi")
        .unionByName(rows.filter(F.col("doc_id").isNull()))
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(batch["text"])
    words = Words.find(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    shingles = words.phrases(
        shingle_starts,
        np.minimum(shingle_starts + shingle_words, words.bounds[doc_indices + 1]),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingle_starts),
    )

    bit_counts = np.zeros((len(batch), BITS), np.int64)
    for chunk_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _SHINGLE_BATCH_SIZE)
        bits = (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, BITS)
            .astype(np.uint16)
        )
        doc_starts = group_offsets(doc_indices[chunk])[:-1]
        # Sum four 16-bit counters per uint64; a chunk is too small to overflow a counter.
        bit_counts[doc_indices[chunk][doc_starts]] += np.add.reduceat(
            bits.view(np.uint64), doc_starts
        ).view(np.uint16)
    fingerprints = np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)
    return pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


@cache
def _flip_masks(max_distance: int) -> np.ndarray:
    """Return all XOR masks with up to `ceil(max_distance / 2)` bits set, ordered by bit count."""
    bit_combinations = [
        bits
        for count in range(math.ceil(max_distance / 2) + 1)
        for bits in combinations(range(BITS), count)
    ]
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _emit_variants(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Emit each variant as a `key`, with the index of the mask that recovers its original fingerprint."""
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    variants = [
        (
            fingerprints
            if mask.bit_count() <= max_distance // 2
            else fingerprints[fingerprints & mask == mask]
        )
        ^ mask
        for mask in _flip_masks(max_distance)
    ]
    mask_indices = np.repeat(
        np.arange(len(variants), dtype=np.int16),
        [len(mask_variants) for mask_variants in variants],
    )
    return pa.record_batch(
        {"key": mix_bits(np.concatenate(variants)), "flips": mask_indices}
    )


def _link_matching_variants(
    variants: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    keys = variants["key"].to_numpy()
    mask_indices = variants["flips"].to_numpy()
    order = np.argsort(keys)
    key_counts = np.diff(group_offsets(keys[order]))
    matched_indices = order[np.repeat(key_counts > 1, key_counts)]
    matched_indices = matched_indices[
        np.lexsort((mask_indices[matched_indices], keys[matched_indices]))
    ]
    fingerprints = (
        unmix_bits(keys[matched_indices])
        ^ _flip_masks(max_distance).view(np.int64)[mask_indices[matched_indices]]
    )
    key_offsets = group_offsets(keys[matched_indices])
    nearest = np.repeat(fingerprints[key_offsets[:-1]], np.diff(key_offsets))
    distance = np.bitwise_count((fingerprints ^ nearest).view(np.uint64))
    is_near_duplicate = (distance > 0) & (distance <= max_distance)
    pairs = np.unique(
        np.sort(np.stack([fingerprints, nearest], axis=1)[is_near_duplicate]), axis=0
    )
    return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})
