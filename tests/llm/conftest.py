"""Fixtures for the corpus operators."""

import os

import pytest

from opsglass.llm.corpus import load_corpus_table
from tests.comparing import collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture
def corpus(frame):
    """Return a function that builds a multi-partition documents DataFrame from a dict of `doc_id` to text."""
    return lambda texts: frame(
        "doc_id long, text string", list(texts.items())
    ).repartition(3)


@pytest.fixture
def odd_documents(frame):
    """Return edge-case documents.

    Covers nulls in every standard column, empty and very long texts, duplicate rows and IDs,
    and conflicting column names.
    """
    rows = [
        (
            doc_id,
            text,
            *(["xx", "web", 1] if (doc_id or 0) % 2 else [None] * 3),
            *CONFLICTING_COLUMNS,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    return frame(EDGE_CASE_SCHEMA, rows).repartition(3)


@pytest.fixture
def no_documents(frame):
    return frame(EDGE_CASE_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    return dict(
        collect_rows(
            load_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )


@pytest.fixture(scope="session")
def tokenizer_path():
    return lambda name="word_bpe_49k.json": os.path.join(
        os.environ["TOKENIZER_DIR"], name
    )
