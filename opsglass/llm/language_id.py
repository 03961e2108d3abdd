"""Word-level language identification that labels each span of mixed-language text."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsglass.llm.buffers import group_offsets, offsets_to_segment_ids
from opsglass.llm.corpus import find_all_matches
from opsglass.llm.crf import ChainModel, Chains, fit
from opsglass.llm.tasks import map_slices
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES, PHRASES_PER_LANGUAGE = 200, 2000
# A phrase is up to 120 characters, extended to the end of its last word and capped at 160.
_PHRASE = r"(?s)\S.{0,119}\S{0,40}"
_PHRASE_CHARS = 120
_OVERSAMPLING = 4
_PHRASES_PER_CHAIN = 3
_PHRASES_PER_STEP = 240
_LEAST_STEPS = 20
_LEXICON_WORDS_PER_LANGUAGE = 500
_SCORING_BATCH_BYTES = 16 * 2**20
_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"


def train_language_model(
    labelled_docs: DataFrame, phrases_per_language: int = PHRASES_PER_LANGUAGE
) -> ChainModel:
    """Train a language identification CRF on the `text` and `lang` columns.

    The model is fitted on a bounded sample: at most `phrases_per_language` phrases of up to 160
    characters for each of at most `MAX_LANGUAGES` languages. Phrases are sampled by hash from anywhere in
    the texts, so training is deterministic. Documents have one label each, so phrases are concatenated
    into mixed-language sequences to learn the transition weights.

    Rows with a null `lang` or no letters are ignored, and phrases are deduplicated. If there are no
    usable rows, the model has no labels.
    """
    sample = _sample_phrases(labelled_docs, phrases_per_language)
    languages = sorted(set(sample["lang"].to_pylist()))
    batches = []
    word_counts = [Counter() for _ in languages]
    for batch in sample.combine_chunks().to_batches(_PHRASES_PER_STEP):
        phrases = Chains.of(batch["phrase"])
        targets = np.array(
            [languages.index(lang) for lang in batch["lang"].to_pylist()]
        )[offsets_to_segment_ids(phrases.bounds)]
        for label, word in zip(
            targets.tolist(), phrases.distinct.take(phrases.words).to_pylist()
        ):
            word_counts[label][word] += 1
        merged_bounds = np.append(
            phrases.bounds[:-1:_PHRASES_PER_CHAIN], phrases.bounds[-1]
        )
        batches.append((phrases._replace(bounds=merged_bounds), targets))
    lexicon = {
        word
        for counts in word_counts
        for word, _ in counts.most_common(_LEXICON_WORDS_PER_LANGUAGE)
    }
    repeats = max(1, _LEAST_STEPS // max(1, len(batches)))
    return fit(
        batches * repeats, languages, pa.array(sorted(lexicon), pa.large_string())
    )


def identify_languages(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Predict the language of every word in each document, using only its `text`.

    Returns `doc_id`, the language `lang_pred` with the largest expected fraction of words, that fraction
    as `score`, and single-language `spans` as UTF-8 byte offsets. Ties go to the language that sorts
    first. Text that is null or has no letters is labelled `und` with score 0, as is all text if the model
    has no labels. Each input row gets an output row, including duplicates and null ids. Extra columns
    are ignored, and an empty table gives an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    predict = partial(
        _predict_languages, shared=documents.sparkSession.sparkContext.broadcast(model)
    )
    return map_slices(
        texts,
        predict,
        _RESULT_SCHEMA,
        _SCORING_BATCH_BYTES // max(4, len(model.labels)),
    )


def _sample_phrases(labelled_docs: DataFrame, phrases_per_language: int) -> pa.Table:
    """Downsample each language's documents to a few times the required text, then sample phrases from them."""
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.select(
        "lang", "text", (F.xxhash64("text") / 2.0**64).alias("draw")
    )
    sampling_rate = (
        _OVERSAMPLING
        * phrases_per_language
        * _PHRASE_CHARS
        / F.sum(F.octet_length("text"))
    )
    thresholds = materialize_as_parquet(
        hashed_docs.groupBy("lang").agg((F.min("draw") + sampling_rate).alias("limit"))
    )
    if thresholds.count() > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different values of lang"
        )
    sampled_docs = lookup_join(hashed_docs, thresholds, ["lang"]).filter(
        F.col("draw") <= F.col("limit")
    )
    phrases = sampled_docs.select(
        "lang", F.explode(find_all_matches("text", _PHRASE)).alias("phrase")
    )
    phrases = (
        phrases.filter(F.col("phrase").rlike(r"\p{L}"))
        .distinct()
        .withColumn("draw", F.xxhash64("phrase", "lang"))
    )
    ranked = phrases.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sampled_phrases = ranked.filter(F.col("rank") <= phrases_per_language).select(
        "lang", "phrase", F.xxhash64("draw").alias("turn")
    )
    return sampled_phrases.toArrow().sort_by("turn")


def _predict_languages(batch: pa.RecordBatch, shared: Broadcast) -> pa.RecordBatch:
    model = shared.value
    languages = pa.array([*model.labels, UNDETERMINED])
    chains = Chains.of(
        batch["text"] if model.labels else pa.nulls(len(batch), pa.string())
    )
    marginals = model.marginals(chains) if len(chains.words) else np.zeros((0, 1))
    row_ids = offsets_to_segment_ids(chains.bounds)
    word_counts = np.diff(chains.bounds)
    expected_counts = np.array(
        [np.bincount(row_ids, label_probs, len(batch)) for label_probs in marginals.T]
    )

    label_ids = marginals.argmax(axis=1)
    span_offsets = group_offsets(row_ids, label_ids)
    fields = [
        languages.take(label_ids[span_offsets[:-1]]),
        chains.starts[span_offsets[:-1]],
        chains.ends[span_offsets[1:] - 1],
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": languages.take(
                np.where(
                    word_counts > 0, expected_counts.argmax(axis=0), len(model.labels)
                )
            ),
            "score": np.minimum(
                expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0
            ),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(span_offsets, chains.bounds).astype(np.int32), spans
            ),
        }
    )
