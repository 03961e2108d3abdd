"""Tokenize a corpus into bit-packed binary files and read them back.

A store is a directory of token files (see `token_files`), range-partitioned by ascending `doc_id`, and
a Parquet `manifest` that lists them. Each task attempt writes uniquely named files, and only the
manifest is committed, so orphaned files from a lost executor are never read.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsglass.llm.buffers import to_binary_array, group_offsets
from opsglass.llm.corpus import empty_if_null
from opsglass.llm.tasks import ship_package, slice_batches
from opsglass.llm.token_files import TokenReader, TokenWriter, required_bit_width
from opsglass.llm.tokenizing import encoder_for
from opsglass.sources import folders

_MANIFEST_SCHEMA = "task int, part int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
_READ_BATCH_TOKENS = 2**19


def write_tokens(
    documents: DataFrame,
    dest: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 2**28,
) -> DataFrame:
    """Tokenize each row's text, append `end_id`, and write the token ids in ascending `doc_id` order.

    Ids use the minimum bit width for the vocabulary. `dest` must be reachable from all executors and
    must not already contain a store. The tokenizer's JSON file is read on the driver. Output rolls over
    to a new file once it reaches `tokens_per_file`. Returns the manifest, as `read_manifest` does.

    Null text is treated as empty and produces only `end_id`; invalid UTF-8 becomes U+FFFD. Duplicate rows
    are preserved, as data mixing requires, and ties in `doc_id` are ordered by a hash of the text. Null
    `doc_id`s sort first. Extra columns are ignored, and empty input produces a store with no token files.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be from 0 to 2^31 - 1")
    spark = documents.sparkSession
    ship_package(spark)
    write_partition = partial(
        _write_files,
        folder=folders.to_qualified_uri(spark, dest),
        tokenizer=spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        ),
        end_id=end_id,
        tokens_per_file=tokens_per_file,
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )
    # The input partition id is the last range key so that even duplicate rows can be split across tasks.
    keyed_texts = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_texts = keyed_texts.repartitionByRange(
        "doc_id", "content", "origin"
    ).sortWithinPartitions("doc_id", "content")
    sanitized_texts = sorted_texts.select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    sanitized_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        folders.join_path(dest, "manifest")
    )
    return read_manifest(spark, dest)


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per `file`, with its `doc_id` range, its counts, and its global token offset `start`."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        folders.join_path(store, "manifest")
    )
    start = F.sum("n_tokens").over(Window.orderBy("task", "part")) - F.col("n_tokens")
    return manifest.withColumn("start", start).drop("task", "part")


def read_tokens(spark: SparkSession, store: str, as_bytes: bool = False) -> DataFrame:
    """Return one row per stored document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is an array, or a binary value of little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    ship_package(spark)
    files = read_manifest(spark, store).select("file", "start")
    read_partition = partial(
        _read_files, folder=folders.to_qualified_uri(spark, store), as_bytes=as_bytes
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return files.repartition(max(1, files.count())).mapInArrow(read_partition, schema)


def read_document(spark: SparkSession, store: str, doc_id: int) -> np.ndarray:
    """Return one document's token ids, reading only its blocks. Raises KeyError for an unknown `doc_id`."""
    candidate_files = read_manifest(spark, store).filter(
        F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
    )
    if (entry := candidate_files.orderBy("start").first()) is None:
        raise KeyError(doc_id)
    file_system, root = FileSystem.from_uri(folders.to_qualified_uri(spark, store))
    with file_system.open_input_file(f"{root}/{entry['file']}") as file:
        return TokenReader(file).document(doc_id)


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    # Spark allocates one core per task, so the tokenizer must not start a thread for every core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = encoder_for(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    file_system, root = FileSystem.from_uri(folder)
    file_system.create_dir(root)
    slices = slice_batches(batches)
    for part, first_batch in enumerate(slices):
        file_name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.tokens"
        with file_system.open_output_stream(f"{root}/{file_name}") as stream:
            writer = TokenWriter(
                stream, required_bit_width(max(encoder.largest_id, end_id))
            )
            for batch in chain([first_batch], slices):
                ids, lengths = encoder.encode(batch["text"])
                writer.append(
                    batch["doc_id"],
                    np.insert(ids, np.cumsum(lengths), end_id),
                    lengths + 1,
                )
                if writer.n_tokens >= tokens_per_file:
                    break
            doc_ids = writer.finish().tolist() or [None]
        file_stats = [doc_ids[0], doc_ids[-1], writer.n_documents, writer.n_tokens]
        columns = [
            np.int32([partition_id]),
            np.int32([part]),
            [file_name],
            *[pa.array([stat], pa.int64()) for stat in file_stats],
        ]
        yield pa.record_batch(
            columns, names=[field.split()[0] for field in _MANIFEST_SCHEMA.split(",")]
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{root}/{entry['file']}") as file:
            reader = TokenReader(file)
            doc_ids = reader.doc_ids
            for start, stop in pairwise(
                group_offsets(reader.offsets[:-1] // _READ_BATCH_TOKENS)
            ):
                offsets = reader.offsets[start : stop + 1]
                ids, relative_offsets = (
                    reader.tokens(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                if as_bytes:
                    ids_column = to_binary_array(
                        ids.view(np.uint8), 4 * relative_offsets
                    ).cast(pa.binary())
                else:
                    ids_column = pa.ListArray.from_arrays(
                        relative_offsets.astype(np.int32), ids.astype(np.int32)
                    )
                range_columns = {
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": doc_ids[start:stop], **range_columns, "ids": ids_column}
                )
