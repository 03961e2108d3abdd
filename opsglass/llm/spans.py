"""Merge byte spans and remove them from document text.

A span is `(doc_id, start, end)`, with zero-based UTF-8 byte offsets and an exclusive `end`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.llm.corpus import let, deduplicate_by_doc_id, array_sum

SPAN_SCHEMA = "doc_id long, start int, end int"


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array for each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.select(
        "doc_id", "start", "end", (F.col("start") > max_previous_end).alias("after_gap")
    )
    runs = with_gap_flags.withColumn("run", F.count_if("after_gap").over(doc_window))
    merged = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def extract_byte_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Return an array of the `[start, end)` slices of a binary value."""
    return let(
        text,
        lambda data: F.zip_with(
            starts, ends, lambda start, end: F.substr(data, start + 1, end - start)
        ),
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from binary texts.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans`, the merged spans as `removed`, the remaining
    bytes as `kept`, and their decoded `text`, where characters split by a span boundary become U+FFFD.
    """
    joined = deduplicate_by_doc_id(texts).join(
        merge_spans_by_document(spans), "doc_id", "left"
    )
    all_documents = joined.unionByName(
        texts.filter(F.col("doc_id").isNull()), allowMissingColumns=True
    )
    removed = F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>"))
    n_bytes = F.octet_length("text")
    retained_segments = extract_byte_ranges(
        F.col("text"),
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], n_bytes),
    )
    segment_strings = retained_segments.cast("array<string>")
    return all_documents.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        (array_sum(removed["end"]) - array_sum(removed["start"])).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"),
        removed.alias("removed"),
        F.array_join(segment_strings, "").cast("binary").alias("kept"),
        F.array_join(F.transform(segment_strings, F.make_valid_utf8), "").alias("text"),
    )
