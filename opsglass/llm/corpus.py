"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsglass.functions.arrays import let, literal_array
from opsglass.sources.tables import require_path, table_path

_NON_SPACE_WHITESPACE = "\t\n\v\f\r"


def load_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the `documents`, `pages` or `benchmark` table from a data directory."""
    path = table_path(data_dir, table)
    require_path(spark, path, table)
    return spark.read.parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of strings inlined in the query plan, to avoid starting a Python worker."""
    fields_ddl = ", ".join(f"{name}: string" for name in columns)
    row_structs = literal_array(
        [dict(zip(columns, row, strict=True)) for row in rows], f"struct<{fields_ddl}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(row_structs))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in the text, or an empty array if the text is null."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. This is over twice as fast as using a regular expression."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _NON_SPACE_WHITESPACE,
        empty_if_null(text),
    )
    return F.array_remove(F.split(normalized, " "), "")


def all_distinct(values: Column) -> Column:
    """Check that an array contains no duplicates."""
    return F.size(F.array_distinct(values)) == F.size(values)


def index_range(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def covered_length(starts: Column, width: Column) -> Column:
    """Count the distinct positions covered by fixed-width windows beginning at `starts`."""

    def incremental_coverage(sorted_starts: Column) -> Column:
        return F.transform(
            sorted_starts,
            lambda start, index: F.least(
                width, start - F.get(sorted_starts, index - 1)
            ),
        )

    return array_sum(let(F.sort_array(starts), incremental_coverage))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def null_safe_join_key(col_name: str) -> Column:
    """Build a join key from a string column so that nulls match only other nulls."""
    return empty_if_null(F.concat(F.lit("="), col_name))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Keep the row whose `text` sorts first for each `doc_id`. Rows with a null `doc_id` are dropped."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked_df = df.filter(F.col("doc_id").isNotNull()).withColumn(
        "delivery", row_number
    )
    return ranked_df.filter(F.col("delivery") == 1).drop("delivery")


def encode_text_utf8(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text`, treating null text as empty."""
    encoded_df = documents.select(
        "doc_id", empty_if_null("text").cast("binary").alias("text")
    )
    # Cast only when needed: a redundant cast would prevent shuffle exchange reuse when this DataFrame is used twice.
    return (
        encoded_df
        if encoded_df.dtypes[0][1] == "bigint"
        else encoded_df.withColumn("doc_id", F.col("doc_id").cast("long"))
    )
