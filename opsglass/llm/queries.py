"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.llm.corpus import load_corpus_table
from opsglass.llm.decontamination import find_contamination
from opsglass.llm.language_id import identify_languages, train_language_model
from opsglass.llm.mixing import MixConfig, round_robin_weights, plan_mixes
from opsglass.llm.quality import judge_documents
from opsglass.llm.sentence_dedup import remove_repeated_sentences
from opsglass.llm.simhash import near_duplicate_groups
from opsglass.llm.suffix_dedup import remove_repeated_bytes
from opsglass.llm.token_store import read_tokens, write_tokens
from opsglass.llm.url_filter import (
    ALLOW,
    BLOCK,
    label_page_quality,
    classify_urls,
    create_rule_table,
)
from opsglass.sources.folders import new_temp_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIX_RECIPE = MixConfig(round_robin_weights(3, 1, 2), max_epochs=2)
MIX_BUDGET = 1.5
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentences that duplicate an earlier passage and return each document with its removal counts."""
    deduplicated = remove_repeated_sentences(
        load_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte sequences and return each document's removal counts and output digest."""
    deduplicated = remove_repeated_bytes(
        load_corpus_table(spark, data_dir, "documents"), min_length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    results = judge_documents(load_corpus_table(spark, data_dir, "documents"))
    return results.withColumn("failed_rules", F.array_join("failed_rules", ",")).drop(
        "text"
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token IDs and list the contents of the token store."""
    return store_and_list_tokens(
        load_corpus_table(spark, data_dir, "documents"), new_temp_path(spark)
    )


def store_and_list_tokens(documents: DataFrame, store_path: str) -> DataFrame:
    """Write a token store with the tokenizer in `TOKENIZER_DIR`, then read it back and checksum each document."""
    write_tokens(
        documents,
        store_path,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    stored_tokens = read_tokens(documents.sparkSession, store_path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mixes(
        load_corpus_table(spark, data_dir, "documents"), MIX_RECIPE, [MIX_BUDGET]
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = load_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document contains a benchmark item."""
    documents, benchmark = (
        load_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the quality of its host's pages."""
    pages = load_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, label_page_quality(pages), create_rule_table(spark, URL_RULES)
    )
