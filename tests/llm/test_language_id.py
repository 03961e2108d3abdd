"""Tests for the linear-chain CRF and language identification, using two small synthetic languages."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsglass.llm import crf, queries
from opsglass.llm.corpus import load_corpus_table
from opsglass.llm.language_id import identify_languages, train_language_model
from tests.building import rows_to_arrow
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS

SYLLABLES = {
    "ka": ["ka", "ki", "ru", "to", "shi"],
    "öl": ["öl", "berg", "sch", "ei", "ung"],
}
SHARED_WORD = "na"


def generate_language_text(lang: str, num_words: int, seed: int) -> str:
    rng = Random(seed)
    words = ("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words))
    return " ".join(SHARED_WORD if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 100, seed))
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return train_language_model(
        spark.createDataFrame(rows_to_arrow("lang string, text string", rows))
    )


def compute_path_weights(potentials, transitions):
    """Return the unnormalised probability of every label sequence for one chain."""
    paths = product(range(len(transitions)), repeat=len(potentials))
    return {
        path: np.prod(potentials[range(len(path)), path])
        * np.exp(sum(transitions[label_pair] for label_pair in pairwise(path)))
        for path in paths
    }


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 10, 13])
    potentials = rng.random((13, 3))
    transitions = rng.normal(size=(3, 3))
    actual = np.multiply(*crf.forward_backward(potentials, bounds, transitions))
    expected = np.zeros_like(actual)
    for start, stop in pairwise(np.unique(bounds)):
        for path, weight in compute_path_weights(
            potentials[start:stop], transitions
        ).items():
            expected[range(start, stop), path] += weight
    assert actual / actual.sum(axis=1)[:, None] == pytest.approx(
        expected / expected.sum(axis=1)[:, None]
    )


def test_gradient_matches_finite_difference_of_log_likelihood():
    chains = crf.Chains.of(pa.array(["Öl, kaki na öl"]))
    true_labels = (1, 0, 0, 1)
    fitted_model = crf.fit(
        [(chains, np.array([0, 0, 1, 1]))],
        ["a", "b"],
        pa.array(["na"], pa.large_string()),
    )
    features = crf.Features.of(chains.distinct, fitted_model.lexicon)

    def compute_log_likelihood():
        weights = compute_path_weights(
            fitted_model.potentials(features)[chains.words].astype(float),
            fitted_model.transitions,
        )
        return np.log(weights[true_labels] / sum(weights.values()))

    gradients = crf.compute_gradient(
        fitted_model, chains, features, np.array(true_labels)
    )
    for params, gradient, index in zip(
        (fitted_model.weights, fitted_model.transitions), gradients, [(0, -1), (1, 0)]
    ):
        baseline = compute_log_likelihood()
        params[index] += 0.01
        assert (compute_log_likelihood() - baseline) / 0.01 == pytest.approx(
            gradient[index], abs=0.01
        )
        params[index] -= 0.01


def test_detects_language_switches_and_labels_shared_word_by_context(corpus, model):
    segments = [
        ("ka", generate_language_text("ka", 15, 100)),
        ("öl", generate_language_text("öl", 10, 101)),
        ("ka", generate_language_text("ka", 15, 102)),
    ]
    text = " 42 ".join(segment for _, segment in segments)
    [(_, lang, score, spans)] = collect_rows(
        identify_languages(corpus({1: text}), model)
    )
    assert (lang, score) == ("ka", pytest.approx(0.75, abs=0.02))
    assert [
        (span["lang"], text.encode()[span["start"] : span["end"]].decode())
        for span in spans
    ] == segments
    assert (np.diag(model.transitions) > model.transitions[[0, 1], [1, 0]] + 1).all()


def test_handles_edge_case_rows(odd_documents, no_documents):
    predictions_df = identify_languages(
        odd_documents, train_language_model(odd_documents)
    ).drop("spans")
    assert_rows(
        predictions_df,
        [
            (n, "und", 0.0) if n in (0, 1, 2, 3) else (n, "xx", 1.0)
            for n, _ in EDGE_CASE_ROWS
        ],
    )
    untrained_model = train_language_model(no_documents)
    assert_rows(
        identify_languages(odd_documents, untrained_model).drop("doc_id").distinct(),
        [("und", 0.0, [])],
    )
    assert_rows(identify_languages(no_documents, untrained_model), [])


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        load_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    [(total_count, correct_count)] = collect_rows(
        labelled_df.agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred")))
    )
    assert total_count > 200
    assert correct_count >= 0.98 * total_count
