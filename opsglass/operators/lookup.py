"""Join a large table with skewed keys to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from opsglass.operators.ranking import frequent_values

BROADCAST_BYTES_CONFIG_KEY = "spark.opsglass.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_SHARE = 0.001
_SALT_TYPES = (IntegralType, StringType, TimestampType)


def _field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 16


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table and say whether it is within `spark.opsglass.broadcastBytes`."""
    max_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes = sum(map(_field_bytes, df.schema), F.lit(32).cast("long"))
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= max_bytes


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an `inner`, `left`, `left_semi` or `left_anti` join to a lookup table with few rows per key.

    The lookup is scanned first to estimate its size, so materialize it if it is expensive to compute.
    A small lookup is broadcast to avoid shuffling `df`. Otherwise, hot keys are salted across all
    partitions, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), [*on], how)
    else:
        salted_df, salted_lookup_df = _salt_hot_keys(df, lookup_df, on)
        joined_df = salted_df.join(
            salted_lookup_df.hint("merge"), [*on, "_salt"], how
        ).drop("_salt")
    return joined_df.select(
        *df.columns, *[name for name in joined_df.columns if name not in df.columns]
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    key_hash = F.xxhash64(*[F.col(name).cast(df.schema[name].dataType) for name in on])
    hot_key_hashes = [
        row["value"] for row in frequent_values(df, key_hash, HOT_KEY_SHARE).collect()
    ]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(key_hash.isin(hot_key_hashes), 4 * num_partitions).otherwise(1)
    hashable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _SALT_TYPES)
    ]
    # The salt is deterministic, so a retried task sends each row to the same shuffle partition.
    # Including the partition ID spreads exact duplicates as well.
    return (
        df.withColumn(
            "_salt", F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), num_salts)
        ),
        lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
