"""Tests for sentence span deduplication. All texts are synthetic."""

from random import Random

import pytest

from opsglass.llm import queries
from opsglass.llm.sentence_dedup import SpanThresholds, remove_repeated_sentences
from tests.comparing import assert_rows, collect_rows
from tests.llm.brute_force import without_repeated_sentences, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, UNNAMED_TEXT, generate_text


def test_keeps_first_occurrence_and_ignores_short_duplicates(corpus):
    passage = generate_text(1, 30)
    short_span = "Yes. No. Perhaps so."
    long_sentence = generate_text(2, 25, 25)
    whitespace_variant = passage.replace(" ", " \t ")
    texts = {
        1: f"{passage} {short_span}",
        2: f"Before. {whitespace_variant}\nAfter.",
        3: f"{short_span} {long_sentence} Between. {long_sentence}",
        4: f"Only two of them. {generate_text(1, 20)}",
    }
    expected = {
        **texts,
        2: "Before. After.",
        3: f"{short_span} {long_sentence} Between. ",
    }
    assert_rows(
        remove_repeated_sentences(corpus(texts)).select("doc_id", "text"),
        expected.items(),
    )


@pytest.mark.parametrize("size", [SpanThresholds(3, 1, 1000), SpanThresholds(2, 5, 7)])
def test_minimal_span_dedup_matches_brute_force(corpus, size):
    rng = Random(7)
    sentences = [
        generate_text(n, n % 8 + 1, 99) + rng.choice([".", "!", '?"', "é.)"])
        for n in range(9)
    ]
    texts = {
        doc_id: "".join(
            sentence + rng.choice([" ", "\n", "  "])
            for sentence in rng.choices(sentences, k=length)
        )
        for doc_id, length in enumerate(rng.choices(range(12), k=120))
    }
    deduped_df = remove_repeated_sentences(corpus(texts), size).drop("removed", "text")
    assert_rows(
        deduped_df,
        without_repeated_sentences(texts, size.sentences, size.words, size.long_words),
    )


def test_detects_fifty_word_duplicates_at_any_offset_in_unpunctuated_text(corpus):
    def generate_unpunctuated_words(seed, num_words):
        return generate_text(seed, num_words, num_words + 1).split()

    passages = {
        doc_id: generate_unpunctuated_words(doc_id % 40, 50) for doc_id in range(120)
    }
    unique_words = {
        doc_id: generate_unpunctuated_words(1000 + doc_id, 30) for doc_id in passages
    }
    texts = {
        n: " ".join(unique_words[n][: n % 31] + passages[n] + unique_words[n][n % 31 :])
        for n in passages
    }
    for doc_id, text in collect_rows(
        remove_repeated_sentences(corpus(texts)).select("doc_id", "text")
    ):
        removed_words = set(texts[doc_id].split()) - set(text.split())
        assert removed_words <= set(passages[doc_id])
        assert len(removed_words) >= 25 if doc_id >= 40 else text == texts[doc_id]


def test_deduplicates_repeated_word_without_splitting_long_sentences(corpus):
    shared_prefix = generate_text(1, 45, 99)
    texts = {
        1: "spam " * 500,
        2: f"{shared_prefix} {generate_text(2, 5, 5)}",
        3: f"{shared_prefix} {generate_text(3, 5, 5)}",
    }
    assert_rows(
        remove_repeated_sentences(corpus(texts)).select("doc_id", "text"),
        {**texts, 1: "spam "}.items(),
    )


def test_handles_edge_case_rows(odd_documents, no_documents, no_broadcast):
    first_occurrence = EDGE_CASE_TEXTS[6][: len(EDGE_CASE_TEXTS[6]) // 30]
    expected = {
        **EDGE_CASE_TEXTS,
        0: "",
        6: first_occurrence,
        7: "",
        None: UNNAMED_TEXT,
    }
    assert_rows(
        remove_repeated_sentences(odd_documents).select("doc_id", "text"),
        expected.items(),
    )
    assert_rows(remove_repeated_sentences(no_documents), [])


def test_empties_duplicates_and_preserves_originals_in_sample_corpus(
    spark, sample_dir, sample_texts
):
    deduped_texts = dict(
        collect_rows(
            queries.sentence_span_dedup(spark, sample_dir).select("doc_id", "text")
        )
    )
    seen_texts, seen_shingles = set(), set()
    for doc_id, text in sorted(sample_texts.items()):
        words = split_words(text)
        shingles = [
            hash(tuple(words[start : start + 20])) for start in range(len(words) - 19)
        ]
        if text in seen_texts and len(words) >= 25:
            assert deduped_texts[doc_id] == ""
        elif len(set(shingles) - seen_shingles) == len(shingles):
            assert deduped_texts[doc_id] == text
        seen_texts.add(text)
        seen_shingles.update(shingles)
