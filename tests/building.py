"""Helpers for building small input tables in tests."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsglass.sources.schemas import SCHEMAS

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")

# Defaults for non-nullable columns, excluding the leading ID column.
_REQUIRED_COLUMN_DEFAULTS = {
    "access_logs": {"ingest_ts": START},
    "raw_logs": {"host": "web-1", "ingest_ts": START, "message": ""},
    "json_payloads": {
        "channel": "requests",
        "host": "web-1",
        "ingest_ts": START,
        "body": "",
    },
    "host_readings": {"host": "web-1", "ts": START, "ingest_ts": START},
    "container_probes": {"host": "web-1", "container": "search", "ts": START},
    "metric_scrapes": {"instance": "web-1:9100", "ts": START},
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test week."""
    return START + timedelta(**offset)


def rows_to_arrow(schema: str, rows) -> pa.Table:
    """Convert tuples or dictionaries to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def build_input_table(name: str, rows) -> pa.Table:
    """Build an input table. IDs start at 1, required columns get defaults, and other omitted columns are null."""
    first_column = SCHEMAS[name].split()[0]
    records = [
        {
            **({first_column: row_id} if first_column.endswith("id") else {}),
            **_REQUIRED_COLUMN_DEFAULTS.get(name, {}),
            **row,
        }
        for row_id, row in enumerate(rows, 1)
    ]
    return rows_to_arrow(SCHEMAS[name], records)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_text_output(folder: Path) -> str:
    """Concatenate the part files of a text output in filename order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(folder.glob("part-*"))
    )
