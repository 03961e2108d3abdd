"""Tests for source mixing: targets, sampling thresholds and nested mixes. All texts are synthetic."""

from collections import Counter
from random import Random

import pytest

from opsglass.llm.mixing import (
    MixConfig,
    round_robin_weights,
    fixed_weights,
    mix_sources,
    plan_mixes,
)
from tests.comparing import assert_rows, collect_column, collect_rows
from tests.llm.brute_force import allocate_budget, split_words
from tests.llm.corpora import EDGE_CASE_ROWS

SCHEMA = "doc_id long, source string, text string"
MAX_DOC_LENGTH = 30


def test_nested_mixes_meet_targets_within_half_max_doc_length(frame):
    rng = Random(1)
    budgets = [0.0, 0.1, 0.7, 1.5, 3.0]
    doc_counts = {"B": 3000, "a": 400, "é": 30, "": 300, None: 500}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "w " * rng.randint(0, MAX_DOC_LENGTH))
        for doc_id, source in enumerate(sources)
    ]
    source_sizes = {
        source: sum(
            len(text) // 2 for _, row_source, text in rows if row_source == source
        )
        for source in doc_counts
    }
    plan_rows = plan_mixes(
        frame(SCHEMA, rows).repartition(5),
        MixConfig(round_robin_weights(3, 1, 2)),
        budgets,
    ).collect()

    previous_copies = Counter()
    for budget in budgets:
        targets = allocate_budget(
            source_sizes, {"": 3, "B": 1, "a": 2, "é": 3, None: 1}, budget, 2
        )
        mix_rows = [row for row in plan_rows if row.budget == budget]
        assert len(mix_rows) == len(rows)
        for source, target in targets.items():
            source_rows = [row for row in mix_rows if row.source == source]
            assert (source_rows[0].source_size, source_rows[0].target) == pytest.approx(
                (source_sizes[source], target)
            )
            assert (
                abs(sum(row.taken for row in source_rows) - target)
                <= MAX_DOC_LENGTH / 2
            )
        assert all(previous_copies[row.doc_id] <= row.copies <= 2 for row in mix_rows)
        previous_copies = {row.doc_id: row.copies for row in mix_rows}


def test_mix_matches_planned_copies_regardless_of_partitioning(frame, no_broadcast):
    rows = [
        (doc_id, ["books", "web", "web", "spam"][doc_id % 4], "w " * 10)
        for doc_id in range(40)
    ]
    config = MixConfig(fixed_weights({"books": 9, "web": 1}), max_epochs=3)
    copy_counts = Counter(
        collect_rows(
            mix_sources(frame(SCHEMA, rows).repartition(7), config, 1.0).drop("text")
        )
    )
    assert Counter(source for _, source in copy_counts.elements()) == {
        "books": 30,
        "web": 10,
    }
    plan_df = plan_mixes(frame(SCHEMA, rows[::-1]), config, [1.0]).filter("copies > 0")
    assert_rows(
        plan_df.select("doc_id", "source", "copies"),
        [(*key, copies) for key, copies in copy_counts.items()],
    )


def test_handles_edge_case_rows(odd_documents, no_documents, frame):
    config = MixConfig(round_robin_weights(1))
    plan_df = plan_mixes(odd_documents, config, [2.0])
    assert_rows(
        plan_df.select("doc_id", "taken"),
        [(doc_id, 2 * len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_rows(
        mix_sources(odd_documents, config, 2.0), collect_rows(odd_documents) * 2
    )
    assert_rows(plan_mixes(no_documents, config, [1.0]), [])
    assert collect_column(
        plan_mixes(frame(SCHEMA, [(1, "wordless", None)]), config, [1.0]), "target"
    ) == [0.0]


def test_empty_documents_respect_max_epochs(frame):
    rows = [(doc_id, "web", "word" if doc_id == 0 else "") for doc_id in range(30)]
    assert set(
        collect_column(
            plan_mixes(frame(SCHEMA, rows), MixConfig(round_robin_weights(1)), [5.0]),
            "copies",
        )
    ) == {2}
