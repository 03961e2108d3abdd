"""Tests for detecting benchmark contamination in documents. All questions and documents are synthetic."""

import pytest

from opsglass.llm import decontamination, queries
from opsglass.llm.corpus import load_corpus_table
from opsglass.llm.decontamination import decontaminate, find_contamination
from tests.comparing import assert_rows, collect_column, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SECOND_DELIVERY,
    UNNAMED_TEXT,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} carries {} {} of flour to the market and sells {} {} of it to {}. "
    "How much flour does {} have left after selling {} {}?"
)
ITEM_TEXT = QUESTION_TEMPLATE.format(
    "Alice", 12, "kg", 5, "kg", "Bob", "Alice", 5, "kg"
)


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_flags_copies_and_consistent_variants_but_not_near_misses(
    request, corpus, frame, joins
):
    request.getfixturevalue(joins)
    long_item = generate_text(1, 60)
    numbers = " ".join(map(str, range(20)))
    items = [
        (7, ITEM_TEXT),
        (3, ITEM_TEXT.lower()),
        (4, long_item),
        (5, "Which city lies in Peru?"),
        (6, numbers),
        (8, "Yes."),
    ]
    expected_matches = {
        ITEM_TEXT: (3, "verbatim"),
        ITEM_TEXT.upper().replace(" ", ",\n"): (3, "verbatim"),
        QUESTION_TEMPLATE.format(
            "Émile", "1,250.5", "pounds", "one", "pound", "Dan", "Émile", "one", "pound"
        ): (
            3,
            "reparameterised",
        ),
        QUESTION_TEMPLATE.format(
            "Carol", 30, "kg", 7, "kg", "Dan", "Erin", 7, "kg"
        ): None,
        QUESTION_TEMPLATE.format(
            "Carol", 30, "kg", 7, "kg", "Carol", "Carol", 7, "kg"
        ): None,
        QUESTION_TEMPLATE.format(
            "Carol", 30, "kg", 7, "kg", "Dan", "Carol", 8, "kg"
        ): None,
        QUESTION_TEMPLATE.format(
            "Carol", 30, "kg", 7, "miles", "Dan", "Carol", 7, "hours"
        ): None,
        " ".join(long_item.split()[20:33]): (4, "verbatim"),
        " ".join(long_item.split()[20:32]): None,
        "which city lies in Peru": (5, "verbatim"),
        "Which city lies in Chad?": None,
        numbers: (6, "verbatim"),
        " ".join(map(str, range(50, 90))): None,
        "Yes.": None,
    }
    documents_df = corpus(
        {
            n: f"{generate_text(n + 10, 25)} {text} {generate_text(n + 50, 25)}"
            for n, text in enumerate(expected_matches)
        }
    )
    result_df = find_contamination(documents_df, frame(ITEM_SCHEMA, items)).drop(
        "coverage"
    )
    assert_rows(
        result_df,
        [
            (n, bool(match), int(bool(match)), *(match or (None, None)))
            for n, match in enumerate(expected_matches.values())
        ],
    )


def test_verbatim_matching_is_case_insensitive(corpus, frame):
    base_text = generate_text(1, 30)
    short_item = "which city lies in peru?"
    mixed_case = " ".join(
        word.title() if i % 3 else word for i, word in enumerate(base_text.split())
    )
    copies = [
        (base_text.title(), 1),
        (mixed_case, 1),
        (ITEM_TEXT, 2),
        (ITEM_TEXT.title(), 2),
        ("Which city lies in Peru?", 3),
    ]
    documents_df = corpus(
        {n: f"{generate_text(n + 10, 25)} {text}" for n, (text, _) in enumerate(copies)}
    )
    result_df = find_contamination(
        documents_df,
        frame(ITEM_SCHEMA, [(1, base_text), (2, ITEM_TEXT.lower()), (3, short_item)]),
    )
    assert_rows(
        result_df,
        [
            (n, True, 1, item_id, 1.0, "verbatim")
            for n, (_, item_id) in enumerate(copies)
        ],
    )


def test_detects_reparameterised_question_without_its_long_solution(corpus, frame):
    variant = QUESTION_TEMPLATE.format(
        "Carol", 30, "pounds", 7, "pounds", "Dan", "Carol", 7, "pounds"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Carol", 30, "pounds", 7, "pounds", "Dan", "Erin", 8, "pounds"
    )
    texts = [
        variant,
        " ".join(variant.split()[:25]),
        " ".join(variant.split()[:24]),
        inconsistent_variant,
    ]
    result_df = find_contamination(
        corpus(dict(enumerate(texts))),
        frame(ITEM_SCHEMA, [(1, f"{ITEM_TEXT} {generate_text(1, 100)}")]),
    )
    assert_rows(
        result_df.select("doc_id", "match"),
        list(enumerate(["reparameterised", "reparameterised", None, None])),
    )


def test_deduplicates_shared_instruction_before_comparison(corpus, frame, monkeypatch):
    instruction = "read the passage below and then pick the best answer"
    items = [(n, f"{instruction} {generate_text(n, 20)}") for n in range(30)]
    texts = {
        n: f"{generate_text(100 + n, n % 17)} {instruction} {generate_text(500 + n, 20)}"
        for n in range(200)
    }
    texts |= {
        n: f"{generate_text(100 + n, n % 17)} {items[4][1]}" for n in range(200, 300)
    }
    original_compare = decontamination._compare
    compared_excerpts = []

    def record_and_compare(windows_df, *args):
        compared_excerpts.extend(collect_column(windows_df, "excerpt"))
        return original_compare(windows_df, *args)

    monkeypatch.setattr(decontamination, "_compare", record_and_compare)
    result_df = find_contamination(corpus(texts), frame(ITEM_SCHEMA, items))
    assert_rows(
        result_df.select("doc_id", "n_items", "item_id"),
        [(n, 1, 4) if n >= 200 else (n, 0, None) for n in texts],
    )
    assert sorted(map(compared_excerpts.count, set(compared_excerpts))) == [3, 23]


def test_handles_edge_case_rows(odd_documents, no_documents, frame):
    leaked_texts = [LONG_TEXT, SECOND_DELIVERY, UNNAMED_TEXT]
    items_df = frame(
        ITEM_SCHEMA,
        [
            (None, leaked_texts[0][-200:]),
            (1, leaked_texts[1]),
            (1, leaked_texts[2]),
            (2, None),
            (3, ""),
        ]
        * 2,
    )
    result_df = find_contamination(odd_documents, items_df).select(
        "doc_id", "contaminated"
    )
    assert_rows(
        result_df, [(doc_id, text in leaked_texts) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert_rows(
        decontaminate(odd_documents, items_df),
        [row for row in collect_rows(odd_documents) if row[1] not in leaked_texts],
    )
    assert decontaminate(odd_documents, frame(ITEM_SCHEMA, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert_rows(find_contamination(no_documents, items_df), [])


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = collect_column(load_corpus_table(spark, sample_dir, "benchmark"), "text")
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
