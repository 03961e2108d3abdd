"""Tests for line-level rules and document quality filtering. All texts, including corrupted ones, are synthetic."""

from random import Random

from pyspark.sql import functions as F

from opsglass.llm import queries
from opsglass.llm.corpus import load_corpus_table
from opsglass.llm.quality import clean_documents, clean_lines, judge_documents
from tests.comparing import assert_rows, collect_column, collect_rows
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def test_line_rules_remove_only_failing_lines(corpus):
    valid_line = generate_text(1, 10)
    failed_rules_by_line = {
        "Home | News | Sport | Contact us.": ["navigation"],
        "This site uses Cookies.": ["boilerplate"],
        valid_line: ["boilerplate"],
        "a heading without an end": ["punctuation"],
        "Win### big$$$ now.": ["punctuation"],
        "BUY!! THIS!! TODAY!!": ["punctuation"],
        "so so so so so very very very very good.": ["stutter"],
        "It costs $3.50 & more, or so they said. Call 555": [],
        f"{generate_text(2, 10)} | {generate_text(3, 10)} | {generate_text(4, 10)}": [],
        "这是一个句子。": [],
        " ": [],
    }
    documents_df = corpus(
        {
            doc_id: f"{valid_line}\n{line}"
            for doc_id, line in enumerate(failed_rules_by_line)
        }
    )
    results = collect_column(
        documents_df.withColumn("cleaned", clean_lines(F.col("text"))),
        "cleaned",
        "doc_id",
    )
    assert [result["failed_rules"] for result in results] == list(
        failed_rules_by_line.values()
    )
    assert [result["text"] for result in results] == [
        valid_line if rules else f"{valid_line}\n{line}"
        for line, rules in failed_rules_by_line.items()
    ]


def test_keeps_documents_exactly_at_thresholds(corpus):
    body = generate_text(1, 150)[:699] + "."
    repeated_sentence = generate_text(2, 15, 15)
    expected_kept = {
        generate_text(1, 20): True,
        generate_text(1, 19): False,
        f"{body}\n{'x' * 300}": True,
        f"{body}\n{'x' * 301}": False,
        f"{repeated_sentence} {generate_text(3, 70)} {repeated_sentence}": True,
        f"{repeated_sentence} {generate_text(3, 69)} {repeated_sentence}": False,
    }
    assert collect_column(
        judge_documents(corpus(dict(enumerate(expected_kept)))), "kept", "doc_id"
    ) == list(expected_kept.values())


def test_counts_on_repetitive_texts_match_brute_force(corpus):
    rng = Random(5)
    fragments = ["a ", "a ", "a ", "a\n", "é#\t", "\n", "\u00a0", "🙂\r\n"]
    texts = {doc_id: "".join(rng.choices(fragments, k=doc_id)) for doc_id in range(200)}
    quality_df = judge_documents(corpus(texts))
    assert_rows(
        quality_df.select(quality_df.columns[:7]),
        [(n, *quality_counts(text)) for n, text in texts.items()],
    )


def test_handles_edge_case_rows(odd_documents, no_documents):
    quality_df = judge_documents(odd_documents)
    assert_rows(
        quality_df.select(quality_df.columns[:7]),
        [(n, *quality_counts(text)) for n, text in EDGE_CASE_ROWS],
    )
    passing_rows = [
        row for row in collect_rows(odd_documents) if not quality_counts(row[1])[-1]
    ]
    assert clean_documents(odd_documents).dtypes == odd_documents.dtypes
    assert_rows(clean_documents(odd_documents), passing_rows)
    assert_rows(judge_documents(no_documents), [])


def test_line_rules_agree_with_sample_labels(spark, sample_dir):
    labels_df = load_corpus_table(spark, sample_dir, "labels")
    labelled_df = (
        queries.quality_verdicts(spark, sample_dir)
        .filter(~F.col("base_failed"))
        .join(labels_df, "doc_id")
    )
    pass_rate_by_label = dict(
        collect_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rate_by_label[1] > 0.98
    assert pass_rate_by_label[0] < 0.05
