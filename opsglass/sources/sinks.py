"""Idempotent writers for plain Parquet tables and text reports.

A job writes each output to its own named subdirectory of the destination directory,
so overwriting one output never affects anything else in the destination.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from opsglass.functions.times import utc_day, utc_hour
from opsglass.operators.lookup import fits_broadcast
from opsglass.operators.reuse import cached
from opsglass.sources import folders

HOURLY_PARTITION_COLUMNS = ("day", "hour")


def hourly_partition_values(ts: Column | str) -> dict[str, Column]:
    """Derive the `HOURLY_PARTITION_COLUMNS` values from a timestamp."""
    return dict(zip(HOURLY_PARTITION_COLUMNS, (utc_day(ts), utc_hour(ts))))


def read_stored(
    spark: SparkSession, dest: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a stored table with the given schema, or return an empty DataFrame if it has not been written yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    path = folders.join_path(dest, name)
    if not folders.exists(spark, path):
        return _empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def list_affected_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str], *subdir_globs: str
) -> list[str]:
    """List the existing day or hour partitions affected by `df`, or the paths under them matching `subdir_globs`.

    Uses a single glob. String partition columns are not pruned because their cardinality is unbounded.
    """
    spark = df.sparkSession
    if not folders.exists(spark, table):
        return []
    time_cols = [
        name
        for name in partition_by
        if not isinstance(df.schema[name].dataType, StringType)
    ]
    [values] = df.agg(
        *[F.collect_set(name).cast("array<string>").alias(name) for name in time_cols]
    ).collect()
    globs = [
        f"{name}={{{','.join(values[name])}}}" if name in time_cols else f"{name}=*"
        for name in partition_by
    ]
    return folders.matching(spark, folders.join_path(table, *globs, *subdir_globs))


def read_partitions(
    spark: SparkSession, table: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Read specific partition directories with the given schema, without listing the rest of the table."""
    if not partitions:
        return _empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table)
        .parquet(*partitions)
        .select(*schema.names)
    )


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def overwrite_table(df: DataFrame, dest: str, name: str) -> DataFrame:
    """Overwrite a table and read it back from storage."""
    df.write.mode("overwrite").parquet(folders.join_path(dest, name))
    return read_stored(df.sparkSession, dest, name, df.schema)


def replace_partitions(
    df: DataFrame, dest: str, name: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(folders.join_path(dest, name))


def overwrite_text(
    lines: DataFrame, dest: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a single string column as UTF-8 text files. Sort order is preserved across files in file name order."""
    lines.write.mode("overwrite").partitionBy(*partition_by).text(
        folders.join_path(dest, name)
    )


def append_new(
    df: DataFrame,
    dest: str,
    name: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    batch_id: str | None = None,
    keep_repeats: bool = False,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append the rows whose keys are not already in the table.

    Reruns are idempotent, and an interrupted run is completed by the next one. The first key must be
    an ID that maps to the same partition on every delivery. Only the affected partitions are scanned,
    so cost does not grow with table history.

    Pass `batch_id` for rows that cannot appear in any other load, such as a streaming micro-batch; only
    earlier attempts at that batch are then scanned. With `keep_repeats`, duplicates are preserved: each
    row is stored as many times as its highest count in any single load.

    `finish` may add derived columns. They are computed for new rows only and are never shuffled.

    Each run writes its own `load` subpartition, which is staged separately and moved into place atomically.
    A plain append shares its staging directory and would commit orphaned files left by a killed run.
    """
    spark = df.sparkSession
    path = folders.join_path(dest, name)
    prefix = f"batch-{batch_id}-" if batch_id else ""

    def write_load(new_df: DataFrame) -> None:
        # Without rebalancing, every task would write its own small file to every partition.
        rebalanced_df = new_df.hint("rebalance", *partition_by)
        output_df = finish(rebalanced_df).withColumn(
            "load", F.lit(f"{prefix}{uuid.uuid4()}")
        )
        replace_partitions(output_df, dest, name, [*partition_by, "load"])

    if not folders.exists(spark, path):
        write_load(df)
        return
    with cached(df):
        if load_dirs := list_affected_partitions(
            df, path, partition_by, f"load={prefix}*"
        ):
            stored = _prune_stored_keys(
                read_partitions(spark, path, load_dirs, df.select(*keys).schema),
                df.select(keys[0]),
            )
            write_load(
                _subtract_stored_rows(df, stored)
                if keep_repeats
                else _join_stored_keys(df, stored, "left_anti")
            )
        else:
            write_load(df)


def _prune_stored_keys(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Prune stored keys before the shuffle: filter to the ID range, then semi-join if `ids` can be broadcast."""
    [id_col] = ids.columns
    [(min_id, max_id)] = ids.agg(F.min(id_col), F.max(id_col)).collect()
    in_range = stored.filter(F.col(id_col).between(min_id, max_id))
    return (
        in_range.join(F.broadcast(ids), id_col, "left_semi")
        if fits_broadcast(ids)
        else in_range
    )


def _join_stored_keys(df: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    renamed = stored.toDF(*[f"_stored_{key}" for key in stored.columns])
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias))
        for key, alias in zip(stored.columns, renamed.columns)
    ]
    return df.join(renamed, join_conditions, how).select(*df.columns)


def _subtract_stored_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    return df.exceptAll(_join_stored_keys(df.distinct(), stored, "inner"))
