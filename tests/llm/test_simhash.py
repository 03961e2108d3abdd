"""Tests for SimHash fingerprints and near-duplicate clustering by Hamming distance. All texts are synthetic."""

from random import Random

import pytest

from opsglass.llm import queries, simhash
from tests.comparing import assert_rows, collect_column, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    UNNAMED_TEXT,
    generate_text,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("max_distance", range(5))
def test_hamming_ball_components_match_all_pairs_clustering(frame, max_distance):
    rng, fingerprints = Random(max_distance), set()
    # The all-zero and all-one centres flip bits in only one direction; the last centre seeds a dense cluster.
    for centre in [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(200)]]:
        distance = max_distance + (centre % 3 == 1)
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        }
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(50, 64), 4))
        for _ in range(60)
    }

    fingerprints_df = frame(
        "fingerprint long",
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            simhash.link_fingerprints(fingerprints_df, max_distance)
        )
    ]
    assert all((a ^ b).bit_count() <= max_distance for a, b in edges)
    assert find_connected_components(
        fingerprints, edges
    ) == brute_force.cluster_by_hamming_distance(
        dict(zip(fingerprints, fingerprints)), max_distance
    )


def test_keeps_one_document_per_near_duplicate_group(corpus, no_broadcast):
    original_text = generate_text(1, 1500)
    texts = {
        n: original_text if n % 2 else f"{original_text} {n}" for n in range(10, 70)
    } | {5: generate_text(2, 90), 99: generate_text(3, 90)}
    assert sorted(
        collect_column(simhash.drop_near_duplicates(corpus(texts)), "doc_id")
    ) == [5, 10, 99]


def test_handles_edge_case_rows(odd_documents, no_documents):
    canonical_id_by_duplicate = {1: 0, 2: 0, 7: -5}
    expected = [
        (
            doc_id,
            to_signed_int64(brute_force.simhash(text)),
            canonical_id_by_duplicate.get(doc_id, doc_id),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(simhash.near_duplicate_groups(odd_documents), expected)
    assert_rows(simhash.near_duplicate_groups(no_documents), [])

    deduped_df = simhash.drop_near_duplicates(odd_documents)
    assert deduped_df.dtypes == odd_documents.dtypes
    canonical_rows = [
        row
        for row in EDGE_CASE_TEXTS.items()
        if row[0] not in canonical_id_by_duplicate
    ]
    assert_rows(
        deduped_df.select("doc_id", "text"), [*canonical_rows, (None, UNNAMED_TEXT)]
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = brute_force.cluster_by_hamming_distance(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows(queries.simhash_groups(spark, sample_dir), expected)
