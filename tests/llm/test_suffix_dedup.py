"""Tests for byte-level substring deduplication and the underlying suffix sort. All texts are synthetic."""

import hashlib
import os
from functools import partial
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opsglass.llm import queries, suffix_dedup
from opsglass.llm.suffix_dedup import remove_repeated_bytes
from opsglass.llm.suffix_sort import HASH_BASES, suffix_array
from tests.comparing import assert_rows
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import EDGE_CASE_TEXTS, UNNAMED_TEXT, generate_text

COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]


def assert_suffixes_sorted(
    text: bytes, depth: int, bucket_boundary: int, bases=HASH_BASES
):
    num_suffixes = len(text) - depth + 1
    offsets = sorted({0, min(bucket_boundary, num_suffixes), num_suffixes})
    suffix_order, lcp = suffix_array(
        np.frombuffer(text, np.uint8),
        np.arange(num_suffixes),
        np.array(offsets),
        depth,
        bases,
    )
    prefixes = [text[i : i + depth] for i in range(num_suffixes)]
    for start, stop in zip(offsets, offsets[1:]):
        expected_order = sorted(range(start, stop), key=prefixes.__getitem__)
        assert suffix_order[start:stop].tolist() == expected_order
        expected_lcp = [
            len(os.path.commonprefix([prefixes[a], prefixes[b]]))
            for a, b in zip(expected_order, expected_order[1:])
        ]
        assert lcp[start:stop].tolist() == [0, *expected_lcp]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.text("ab\x00é", min_size=12, max_size=150),
    st.integers(1, 12),
    st.integers(0, 150),
)
def test_suffix_sort_is_stable_within_buckets(text, depth, bucket_boundary):
    assert_suffixes_sorted(text.encode(), depth, bucket_boundary)


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is a plain sum, so anagrams collide.
    text = bytes(Random(1).choices(b"ab", k=300))
    assert_suffixes_sorted(text, 8, 100, bases=(1, HASH_BASES[0]))
    with pytest.raises(ArithmeticError):
        assert_suffixes_sorted(text, 8, 100, bases=(1,))


def test_duplicate_must_reach_min_length_within_one_document(corpus):
    texts = {
        1: "abcdefgh",
        2: "-abcd-",
        3: "+abcde+",
        4: "gh-ab",
        5: "zzzzzzz",
        6: "klmné",
        7: "klmnè",
    }
    deduped_df = remove_repeated_bytes(corpus(texts), min_length=5)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {**texts, 3: "++", 5: "z", 7: "\ufffd"}.items(),
    )


@pytest.mark.parametrize("length, hot_anchor_runs", [(1, 50), (9, 50_000), (24, 2)])
def test_small_alphabet_texts_match_brute_force_across_hot_anchor_thresholds(
    corpus, length, hot_anchor_runs
):
    rng = Random(length)
    fragments = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(25)]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 9)))
        for doc_id in range(150)
    }
    deduped_df = remove_repeated_bytes(corpus(texts), length, hot_anchor_runs)
    assert_rows(deduped_df.select(*COLUMNS), without_repeated_bytes(texts, length))


def test_duplicates_and_hot_anchors_do_not_skew_shuffle_keys():
    shared_line = generate_text(0, 9)
    texts = [
        f"{generate_text(n, 20)} {shared_line} {generate_text(-n - 0.5, 20)}"
        for n in range(1, 200)
    ] + [generate_text(500, 50)] * 200
    passages = pa.record_batch(
        {"doc_id": range(len(texts)), "start": [0] * len(texts), "text": texts}
    )

    def count_runs_by_key(hot_anchors):
        extract_runs = partial(
            suffix_dedup._runs_with_bytes,
            length=100,
            hot_anchors=SimpleNamespace(value=hot_anchors),
            sent={},
        )
        runs = pa.concat_batches(
            [
                extract_runs(passages[start : start + 5])
                for start in range(0, len(texts), 5)
            ]
        ).drop_null()
        return np.unique(runs["key"], return_counts=True)

    anchors, run_counts = count_runs_by_key([])
    assert run_counts.max() > 100
    assert count_runs_by_key(anchors[run_counts > 20])[1].max() <= 20


def test_handles_edge_case_rows(odd_documents, no_documents, no_broadcast):
    null_id_row = (None, len(UNNAMED_TEXT), 0, 0, UNNAMED_TEXT.encode())
    expected = [*without_repeated_bytes(EDGE_CASE_TEXTS, 100), null_id_row]
    assert_rows(remove_repeated_bytes(odd_documents).select(*COLUMNS), expected)
    assert_rows(remove_repeated_bytes(no_documents), [])


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (*row, hashlib.sha256(retained_bytes).hexdigest())
        for *row, retained_bytes in without_repeated_bytes(sample_texts, 100)
    ]
    assert_rows(queries.suffix_array_dedup(spark, sample_dir), expected)
