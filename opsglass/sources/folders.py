"""Path utilities for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from opsglass.session import get_shared_dir


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a directory path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_sorted_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths of a listing, fetched as one string to avoid a slow JVM call per path."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _extract_sorted_paths(spark, fs.globStatus(hadoop_path))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_glob_pattern(path: str) -> bool:
    """Return whether Spark readers interpret the path as a glob pattern."""
    return escape_glob(path) != path


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths directly under a directory, or an empty list if it is a file or does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        _extract_sorted_paths(spark, fs.listStatus(hadoop_path))
        if fs.isDirectory(hadoop_path)
        else []
    )


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the base names of the directory entries that match a glob pattern, sorted by path."""
    return [
        path.rpartition("/")[2] for path in matching(spark, join_path(folder, pattern))
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for libraries that do not know the cluster's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the shared directory."""
    return join_path(get_shared_dir(spark), f"opsglass-{uuid.uuid4().hex}")
