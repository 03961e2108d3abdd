"""Batch and streaming readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsglass.sources import folders
from opsglass.sources.schemas import SCHEMAS


class InputError(ValueError):
    """Raised when an input does not exist or is missing columns from its declared schema."""


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `InputError` if nothing matches the path."""
    if not folders.glob_exists(spark, path):
        raise InputError(f"there is no {description} at {path}")


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of `table`.

    A missing column raises `InputError`. Spark would otherwise read it as nulls, so a table without
    its status column would appear healthy.
    """
    require_path(spark, path, table)
    schema = StructType.fromDDL(SCHEMAS[table])
    df = spark.read.parquet(path)
    missing_cols = [name for name in schema.names if name not in df.columns]
    if missing_cols:
        raise InputError(
            f"{table} at {path} lacks the columns: {', '.join(missing_cols)}"
        )
    # Casting rebuilds every nested value, so skip it when the types already match.
    types_match = all(
        df.schema[field.name].dataType == field.dataType for field in schema
    )
    return df.select(*schema.names) if types_match else df.to(schema)


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet from a directory (recursively) or a single file, using the declared schema of `table`.

    If files already exist, their columns are validated before the stream starts.
    """
    require_path(spark, path, table)
    is_single_file = folders.is_file(spark, path)
    if is_single_file or folders.glob_exists(
        spark, folders.join_path(path, "*.parquet")
    ):
        read_table(spark, path, table)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_single_file:
        # The file source accepts only directories and globs, so convert the file name to a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return folders.join_path(data_dir, f"{table}.parquet")


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a data directory."""
    return read_table(spark, table_path(data_dir, table), table)


def load_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the given order."""
    return [load_table(spark, data_dir, table) for table in tables]


def load_streams(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Stream several tables from a data directory, in the given order."""
    return [read_stream(spark, table_path(data_dir, table), table) for table in tables]
