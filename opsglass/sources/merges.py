"""Incremental table merges that are crash-safe and idempotent on replay."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsglass.functions.times import utc_day
from opsglass.operators.reuse import cached, materialize
from opsglass.sources import folders
from opsglass.sources.sinks import (
    read_partitions,
    read_stored,
    replace_partitions,
    list_affected_partitions,
)

Transform = Callable[[DataFrame], DataFrame]

# Snapshot directories are reused round-robin, so a reader must finish before this many new versions are written.
SNAPSHOT_VERSIONS = 4


def merge_partials(
    partials: DataFrame,
    dest: str,
    name: str,
    batch_id: str,
    partition_by: Sequence[str],
    combine: Transform,
) -> DataFrame:
    """Merge one batch's partial aggregates into a table of running totals, partitioned by `partition_by`.

    `combine` receives the partials, flagged as `fresh`, together with the stored totals of the affected time
    partitions. No other partition is read or written, so cost does not grow with table history and late rows
    are always accepted. The new totals are staged under the batch ID and then committed to the table.
    On restart, any interrupted commit is completed first, and a replay of the latest batch is not double-counted.

    Returns the updated totals of the affected partitions, with the schema of `partials`.
    """
    spark = partials.sparkSession
    path = folders.join_path(dest, name)
    if _commit_staged(spark, dest, name, partition_by) != batch_id:
        with cached(partials):
            stored = read_partitions(
                spark,
                path,
                list_affected_partitions(partials, path, partition_by),
                partials.schema,
            )
            unioned = stored.withColumn("fresh", F.lit(False)).unionByName(
                partials.withColumn("fresh", F.lit(True))
            )
            write_snapshot(
                combine(unioned).hint("rebalance", *partition_by),
                dest,
                _staging_table_name(name),
                batch_id,
            )
        _commit_staged(spark, dest, name, partition_by)
    return read_snapshot(spark, dest, _staging_table_name(name), partials.schema)


def merge_new_rows(
    df: DataFrame,
    id_col: str,
    dest: str,
    name: str,
    partition_by: Sequence[str],
    pre_aggregate: Transform,
    combine: Transform,
    day_by_day: bool = False,
) -> None:
    """Merge rows into a table of running totals, skipping those whose `id_col` has already been counted.

    Loads may overlap, repeat or cover only part of a day. A ledger tracks IDs by UTC day of `ingest_ts`,
    and a batch's IDs count as processed only once its totals are committed. `pre_aggregate` reduces rows to
    partial aggregates for `merge_partials` and must group by the `batch` column. The whole load is one batch,
    or one batch per ingestion day if `day_by_day` is set.
    """
    spark = df.sparkSession
    ledger_path = folders.join_path(dest, f"{name}_ledger")

    def get_marker_path(batch_id: str) -> str:
        return folders.join_path(ledger_path, "_merged", batch_id)

    if latest_batch_id := _commit_staged(spark, dest, name, partition_by):
        folders.touch(spark, get_marker_path(latest_batch_id))

    new_df = df.withColumn("arrival_day", utc_day("ingest_ts"))
    partitions = list_affected_partitions(
        new_df, ledger_path, ["arrival_day"], "batch=*"
    )
    if committed := [
        path
        for path in partitions
        if folders.exists(spark, get_marker_path(path.rpartition("=")[2]))
    ]:
        new_df = new_df.join(
            read_partitions(spark, ledger_path, committed, df.select(id_col).schema),
            id_col,
            "left_anti",
        )
    day = F.col("arrival_day") if day_by_day else F.lit(None)
    new_df = new_df.withColumn("batch", F.concat_ws("-", day, F.lit(str(uuid.uuid4()))))

    ledger_entries = new_df.select(id_col, "arrival_day", "batch")
    replace_partitions(ledger_entries, dest, f"{name}_ledger", ["arrival_day", "batch"])
    partials = materialize(pre_aggregate(new_df))
    for (batch_id,) in sorted(partials.select("batch").distinct().collect()):
        merge_partials(
            partials.filter(F.col("batch") == batch_id).drop("batch"),
            dest,
            name,
            batch_id,
            partition_by,
            combine,
        )
        folders.touch(spark, get_marker_path(batch_id))


def _staging_table_name(name: str) -> str:
    return f"{name}_staging"


def _commit_staged(
    spark: SparkSession, dest: str, name: str, partition_by: Sequence[str]
) -> str:
    """Copy the latest staged totals into the table if not yet committed, and return their batch ID."""
    version, batch_id = _get_latest_version(spark, dest, _staging_table_name(name))
    staging_path = folders.join_path(
        dest, _version_dir(_staging_table_name(name), version)
    )
    if version and not folders.exists(
        spark, folders.join_path(staging_path, "_COPIED")
    ):
        replace_partitions(spark.read.parquet(staging_path), dest, name, partition_by)
        folders.touch(spark, folders.join_path(staging_path, "_COPIED"))
    return batch_id


def _get_latest_version(spark: SparkSession, dest: str, name: str) -> tuple[int, str]:
    markers = [
        marker.split("-", 2)
        for marker in folders.names(
            spark, folders.join_path(dest, name), "*/_COMPLETE-*"
        )
    ]
    return max(
        ((int(version), label) for _, version, label in markers), default=(0, "")
    )


def _version_dir(name: str, version: int) -> str:
    return f"{name}/version-{version % SNAPSHOT_VERSIONS}"


def read_snapshot(
    spark: SparkSession, dest: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the latest complete version of a snapshot table, or return an empty DataFrame if there is none."""
    version, _ = _get_latest_version(spark, dest, name)
    return read_stored(spark, dest, _version_dir(name, version), schema)


def write_snapshot(df: DataFrame, dest: str, name: str, label: str = "") -> None:
    """Write the next snapshot version, overwriting the oldest. The current version stays readable throughout."""
    version = _get_latest_version(df.sparkSession, dest, name)[0] + 1
    path = folders.join_path(dest, _version_dir(name, version))
    df.write.mode("overwrite").parquet(path)
    folders.touch(
        df.sparkSession, folders.join_path(path, f"_COMPLETE-{version}-{label}")
    )
