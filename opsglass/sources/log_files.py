"""Readers for plain and rotated text files containing log lines or newline-delimited JSON."""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsglass.session import overridden
from opsglass.sources import folders

PATHS_PER_READ_KEY = "spark.opsglass.pathsPerRead"
DEFAULT_PATHS_PER_READ = 10_000
_MAX_CONCURRENT_READS = 3
_COPIES_PER_ROW = 4096
_LISTING_TASKS_PER_CORE = 4
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*\Z")
# Spark's default file open cost is 4 MB, which would limit a task to 32 files regardless of their size.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}


@dataclass(frozen=True)
class LogSource:
    """A file, directory or glob pattern, with its log type and host (inferred from directory names if unset).

    `portion` restricts the source to a subset of the glob matches or directory entries.
    """

    log_type: str
    path: str
    host: str | None = None
    portion: tuple[str, ...] = ()

    @classmethod
    def parse(cls, spec: str) -> "LogSource":
        """Parse `LOG_TYPE=PATH` or `LOG_TYPE@HOST=PATH`."""
        label, path = spec.split("=", 1)
        log_type, _, host = label.partition("@")
        return cls(log_type, path, host or None)


def parent_dir_name(file_uri: Column | str) -> Column:
    """Return the name of a file's parent directory, or just the value for a `key=value` partition directory."""

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    name = percent_decode(
        F.substring_index(F.substring_index(file_uri, "/", -2), "/", 1)
    )
    value = percent_decode(
        F.regexp_replace(name, r"\A\w+=(?:__HIVE_DEFAULT_PARTITION__\z)?", "")
    )
    return F.when(name.rlike(r"\A\w+="), value).otherwise(name)


def _list_partitioned_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's non-hidden paths if any is a `key=value` partition directory, else an empty list."""
    paths_by_name = {
        path.rpartition("/")[2]: path for path in folders.list_dir(spark, folder)
    }
    visible = {
        name: path
        for name, path in paths_by_name.items()
        if not _HIDDEN_NAME_PATTERN.match(name)
    }
    is_partitioned = any(
        "=" in name and not folders.is_file(spark, path)
        for name, path in visible.items()
    )
    return list(visible.values()) if is_partitioned else []


def _listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return listing settings that avoid Spark's default task per host directory and block lookup per file."""
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        "spark.sql.sources.ignoreDataLocality": "true",
    }


def read_log_files(
    spark: SparkSession, sources: Sequence[LogSource], streaming: bool = False
) -> DataFrame:
    """Read one row per non-empty line, with its host, log type, source file and file modification time.

    The host defaults to the file's parent directory name, as in `/logs/*/syslog*`.
    Files are decompressed based on their extension. A stream reads each file only once, so it
    requires rotated files or chunks that are moved into place atomically.
    """

    def read_source(source: LogSource) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        file_path = F.col("_metadata.file_path")
        is_literal_path = not folders.is_glob_pattern(source.path)
        # Recursive lookup skips Spark's partition discovery, which is quadratic in the number of directories.
        recursive = is_literal_path and bool(
            source.portion or _list_partitioned_dir(spark, source.path)
        )
        paths = [folders.escape_glob(path) for path in source.portion] or source.path
        return reader.text(paths, recursiveFileLookup=recursive).select(
            (
                parent_dir_name(file_path)
                if source.host is None
                else F.lit(source.host)
            ).alias("host"),
            F.lit(source.log_type).alias("log_type"),
            file_path.alias("source_file"),
            F.col("_metadata.file_modification_time").alias("ingest_ts"),
            F.col("value").alias("message"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )

    with overridden(spark, _listing_conf(spark)):
        return reduce(DataFrame.unionByName, map(read_source, sources)).filter(
            F.col("message") != ""
        )


def _batch_sources(
    spark: SparkSession, sources: Sequence[LogSource]
) -> Iterator[list[LogSource]]:
    """Yield read batches, splitting sources with many paths into chunks and grouping the rest into one batch."""
    max_paths = int(spark.conf.get(PATHS_PER_READ_KEY, str(DEFAULT_PATHS_PER_READ)))
    small_sources = []
    for source in sources:
        list_paths = (
            folders.matching
            if folders.is_glob_pattern(source.path)
            else _list_partitioned_dir
        )
        if len(paths := source.portion or list_paths(spark, source.path)) > max_paths:
            yield from (
                [replace(source, portion=chunk)] for chunk in batched(paths, max_paths)
            )
        else:
            small_sources.append(source)
    if small_sources:
        yield small_sources


def compact_log_files(spark: SparkSession, sources: Sequence[LogSource]) -> DataFrame:
    """Compact the output of `read_log_files` into a few large files in the shared directory and read it back.

    A fleet produces many small files, which cost more to open than to read. Compaction opens each file
    once and gives later passes a consistent snapshot, even if a file grows or is rotated in the meantime.

    Spark keeps a read's entire file listing in memory, so each read covers at most `spark.opsglass.pathsPerRead`
    of a source's host directories or glob matches. A few reads run concurrently to overlap listing and copying.
    """
    temp_dir = folders.new_temp_path(spark)

    def compact_batch(index: int, batch: Sequence[LogSource]) -> StructType:
        lines = _with_line_positions(read_log_files(spark, batch))
        lines.write.parquet(folders.join_path(temp_dir, str(index)))
        return lines.schema

    with overridden(spark, SMALL_FILES_CONF | _listing_conf(spark)), ThreadPoolExecutor(
        _MAX_CONCURRENT_READS
    ) as pool:
        jobs = (
            partial(compact_batch, index, batch)
            for index, batch in enumerate(_batch_sources(spark, sources))
        )
        schema, *_ = pool.map(
            call, (inheritable_thread_target(spark)(job) for job in jobs)
        )
    return spark.read.schema(schema).parquet(temp_dir, recursiveFileLookup=True)


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add a `place` column that increases monotonically within each file block. Compacted lines already have it."""
    return (
        lines
        if "place" in lines.columns
        else lines.withColumn("place", F.monotonically_increasing_id())
    )


def compute_file_ids(lines: DataFrame) -> DataFrame:
    """Compute a `file_id` for each `source_file` that is stable across appends, renames and compression.

    The ID is a hash of the host, the log type and the first line.
    """
    file_keys = ["source_file", "log_type", "ingest_ts"]
    first_line_hash = F.min_by(
        F.xxhash64("host", "log_type", "message"), "place"
    ).alias("opening")
    blocks = (
        _with_line_positions(lines)
        .groupBy(*file_keys, "block_start")
        .agg(first_line_hash)
    )
    return blocks.groupBy(*file_keys).agg(
        F.min_by("opening", "block_start").alias("file_id")
    )


def with_line_ids(lines: DataFrame, file_id: Column | None = None) -> DataFrame:
    """Add a `line_id` that is independent of how files are split or read and distinguishes duplicate lines.

    The ID is a hash of the file ID, the line and its occurrence number among its duplicates. By default a
    file is identified by its path and modification time. Duplicates are pre-aggregated before the shuffle.
    """
    file_id = F.xxhash64("source_file", "ingest_ts") if file_id is None else file_id
    line_keys = ["file_id", "host", "log_type", "message"]
    line_counts = (
        lines.withColumn("file_id", file_id)
        .groupBy(*line_keys, "ingest_ts", "source_file")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*line_keys).orderBy("ingest_ts", "source_file")
    )
    chunk_starts = F.sequence(
        F.col("last") - F.col("count") + 1, "last", F.lit(_COPIES_PER_ROW)
    )
    occurrence_numbers = F.sequence(
        "first", F.least("last", F.col("first") + _COPIES_PER_ROW - 1)
    )
    chunks = line_counts.withColumn("last", running_count).withColumn(
        "first", F.explode(chunk_starts)
    )
    line_id = F.xxhash64(*line_keys, "number").alias("line_id")
    return chunks.withColumn("number", F.explode(occurrence_numbers)).select(
        line_id, "host", "log_type", "source_file", "ingest_ts", "message"
    )


def to_json_payloads(lines: DataFrame, channel: str) -> DataFrame:
    """Convert the output of `with_line_ids` to the `json_payloads` schema."""
    renamed = lines.withColumnsRenamed({"line_id": "payload_id", "message": "body"})
    return renamed.select(
        "payload_id", F.lit(channel).alias("channel"), "host", "ingest_ts", "body"
    )
