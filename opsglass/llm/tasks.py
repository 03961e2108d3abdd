"""Helpers for running vectorised Python over size-bounded Arrow batches and shuffling the output by bucket."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

import opsglass
from opsglass.llm.buffers import group_offsets, lengths_to_offsets
from opsglass.sources import folders

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 4096
_ARCHIVE = "opsglass-code.zip"
_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(opsglass.__file__).parent
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = folders.join_path(folders.new_temp_path(spark), _ARCHIVE)
        folders.write_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folders.to_qualified_uri(spark, path))


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `SLICE_ROWS` rows and `text_bytes` bytes of `text`.

    A slice may exceed the byte limit by up to one text value.
    """
    for batch in batches:
        slice_keys = [np.arange(len(batch)) // SLICE_ROWS]
        if "text" in batch.schema.names:
            lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            slice_keys.append(lengths_to_offsets(lengths)[:-1] // text_bytes)
        for start, stop in pairwise(group_offsets(*slice_keys)):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame, func: BatchFunction, schema: str, text_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `func` to each size-bounded Arrow slice of `df`."""
    return _map_slices(
        df, _with_output_schema(func, schema), StructType.fromDDL(schema), text_bytes
    )


def bucket_count(spark: SparkSession, n_items: int, items_per_bucket: int) -> int:
    """Return a bucket count that bounds the work per bucket and keeps every shuffle partition busy."""
    return max(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_items / items_per_bucket),
    )


def bucket_records(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    n_buckets: int,
    text_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map slices of `df` to records and bucket them by the high bits of `key`, a 64-bit hash.

    Each slice's records are packed into one row of arrays per bucket. For records of a few bytes,
    this makes the shuffle several times smaller and faster than using one row per record.
    """
    make_records = _with_output_schema(func, schema)
    packed_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in StructType.fromDDL(schema)
    ]

    def pack_by_bucket(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = make_records(batch)
        bucket_ids = (records["key"].to_numpy().view(np.uint64) >> 32) * n_buckets >> 32
        bucket_ids = bucket_ids.astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        offsets = group_offsets(bucket_ids[order]).astype(np.int32)
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, records[name].take(order))
            for name in records.schema.names
        }
        return pa.record_batch(
            {**list_columns, "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32)}
        )

    return _map_slices(
        df,
        pack_by_bucket,
        StructType(packed_fields).add("bucket", "integer"),
        text_bytes,
    )


def reduce_buckets(
    bucketed_df: DataFrame, func: BatchFunction, schema: str
) -> DataFrame:
    """Shuffle the output of `bucket_records` and apply `func` to all the records of each bucket."""
    reducer = _with_output_schema(func, schema)

    def unpack_and_reduce(bucket: pa.Table) -> pa.Table:
        column_names = [name for name in bucket.schema.names if name != "bucket"]
        return pa.table(
            reducer(
                pa.record_batch(
                    {
                        name: bucket[name].combine_chunks().flatten()
                        for name in column_names
                    }
                )
            )
        )

    return bucketed_df.groupBy("bucket").applyInArrow(unpack_and_reduce, schema)


def _with_output_schema(func: BatchFunction, schema: str) -> BatchFunction:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda batch: func(batch).cast(arrow_schema)


def _map_slices(
    df: DataFrame, func: BatchFunction, schema: StructType, text_bytes: int
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, slice_batches(batches, text_bytes)), schema
    )
