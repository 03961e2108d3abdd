"""End-to-end tests for the corpus pipeline and physical plan checks for its operators. All texts are synthetic."""

import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from opsglass.llm import queries, token_store
from opsglass.llm.licenses import scan_licenses
from opsglass.llm.sentence_dedup import remove_repeated_sentences
from opsglass.llm.suffix_dedup import remove_repeated_bytes
from opsglass.operators.reuse import materialize_as_parquet
from opsglass.statements import load_statement
from tests.building import rows_to_arrow
from tests.comparing import assert_rows, collect_column, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_SCHEMA, generate_text

LEAKED_TEXT = generate_text(90, 30)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        rows_to_arrow("item_id long, text string", [(1, LEAKED_TEXT)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(rows_to_arrow(EDGE_CASE_SCHEMA, []), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(
    spark, frame, odd_documents, folder, configure
):
    configure({corpus_pipeline.TOKEN_STORE_CONFIG_KEY: f"{folder}/tokens"})
    clean_text = generate_text(91, 100)
    original_text = generate_text(92, 2000)
    extra_texts = {
        20: f"Home | News | Shop\n{clean_text}",
        21: original_text,
        22: f"{original_text} Bye.",
        23: f"{generate_text(93, 50)} {LEAKED_TEXT}",
    }
    documents_df = odd_documents.union(
        frame(
            EDGE_CASE_SCHEMA,
            [
                (n, text, "xx", "web", 0, *CONFLICTING_COLUMNS)
                for n, text in extra_texts.items()
            ],
        )
    )

    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize_as_parquet(stage(spark, documents_df, folder))
        assert documents_df.dtypes == odd_documents.dtypes
        id_counts_by_stage.append(Counter(collect_column(documents_df, "doc_id")))
    retained_ids = [None, -5, 4, 8, 9, 20, 21, 2**62]
    assert id_counts_by_stage[:3] == [
        Counter(retained_ids + ids_dropped_later)
        for ids_dropped_later in ([7, 8, 9, 22, 23], [23], [])
    ]
    assert set(id_counts_by_stage[3]) == set(retained_ids)
    assert_rows(
        documents_df.where("doc_id = 20").select("text", "n_chars", "row"),
        [(clean_text, len(clean_text), "row")] * 2,
    )

    token_listing_df = corpus_pipeline.write_token_files(spark, documents_df, folder)
    assert Counter(collect_column(token_listing_df, "doc_id")) == id_counts_by_stage[3]
    assert (
        token_store.read_document(spark, f"{folder}/tokens", 20)[-1] == queries.END_ID
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    assert_rows(corpus_pipeline.run(spark, folder), [])


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a callable that reads the physical plans captured from Parquet writes so far."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out


def scan_sample(spark, data_dir):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licenses(
        documents_df.withColumnsRenamed({"source": "repo", "lang": "path"})
    )


@pytest.mark.parametrize(
    "query, stated",
    [
        (queries.quality_verdicts, "quality_counts"),
        (queries.source_mix, "source_targets"),
        (queries.url_verdicts, "deciding_url_rules"),
        (queries.benchmark_contamination, None),
        (scan_sample, None),
    ],
)
def test_expression_only_operators_stay_on_the_jvm_and_match_sql(
    spark, sample_dir, written_plans, query, stated
):
    result_df = materialize_as_parquet(query(spark, sample_dir))
    plans = written_plans()
    assert "Physical Plan" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
    if stated:
        with duckdb.connect() as connection:
            for table in ("documents", "pages"):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
                )
            expected = connection.sql(load_statement(stated)).to_arrow_table()
        assert_rows(result_df.select(expected.column_names), collect_rows(expected))


@pytest.mark.parametrize(
    "remove_repeats", [remove_repeated_sentences, remove_repeated_bytes]
)
def test_dedup_reuses_text_shuffle_exchange(
    corpus, no_broadcast, capsys, remove_repeats
):
    deduped_df = remove_repeats(
        materialize_as_parquet(corpus({1: LEAKED_TEXT, 2: LEAKED_TEXT}))
    )
    deduped_df.collect()
    deduped_df.explain()
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", capsys.readouterr().out)
