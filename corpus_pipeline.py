"""Pipeline from raw documents to packed training tokens: clean, deduplicate, decontaminate, mix and tokenize.

Each stage takes the SparkSession, the previous stage's output and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.llm import queries
from opsglass.llm.corpus import load_corpus_table
from opsglass.llm.decontamination import decontaminate
from opsglass.llm.mixing import mix_sources
from opsglass.llm.quality import clean_documents
from opsglass.llm.simhash import drop_near_duplicates
from opsglass.operators.reuse import materialize_as_parquet
from opsglass.sources.folders import new_temp_path

TOKEN_STORE_CONFIG_KEY = "spark.opsglass.tokenStore"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents and individual lines that fail the quality rules, including null and empty documents."""
    cleaned_df = clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, plus all rows with a null `doc_id`."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Rows with null or empty text are kept."""
    return decontaminate(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count."""
    return mix_sources(docs, queries.MIX_RECIPE, queries.MIX_BUDGET)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write and list the token IDs of every row, including duplicates. Null text yields only the end token.

    Files are written to the new directory set in `spark.opsglass.tokenStore`, or to the shared directory if unset.
    """
    return queries.store_and_list_tokens(
        docs, spark.conf.get(TOKEN_STORE_CONFIG_KEY, None) or new_temp_path(spark)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
