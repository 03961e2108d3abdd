"""Materialization and caching helpers that avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.session import get_shared_dir
from opsglass.sources import folders

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is smaller than a checkpoint and supports column pruning.

    Upstream shuffle files are not needed after the write, so cleanup is enabled to free disk immediately.
    """
    spark = rows.sparkSession
    path = folders.new_temp_path(rows.sparkSession)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a column's expression into each filter, which can repeat a regex match
    or JSON parse many times. Wrapping the expression in a generator acts as a pushdown barrier.
    """
    return rows.withColumn(output_col, F.explode(F.array(expr)))
