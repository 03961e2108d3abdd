"""Helpers for starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opsglass.functions.times import MINUTE, to_micros
from opsglass.sources import folders
from opsglass.sources.tables import require_path


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings for a streaming query.

    `every` is the trigger interval. With `catch_up`, the query instead processes all available data and stops.
    It resumes from the `checkpoint` directory, which defaults to a subdirectory of the destination.
    """

    every: timedelta = MINUTE
    catch_up: bool = False
    checkpoint: str | None = None


EVERY_MINUTE = Schedule()
CATCH_UP = Schedule(catch_up=True)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    dest: str,
    name: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a streaming query with the schedule's trigger and checkpoint.

    If the stream has already written to the destination, its checkpoint must exist. A new checkpoint
    would restart batch IDs at zero, and they would silently collide with the batches already stored.
    """
    marker_path = folders.join_path(dest, f"_{name}_started")
    checkpoint = schedule.checkpoint or folders.join_path(dest, f"{name}_checkpoint")
    if folders.exists(spark, marker_path):
        require_path(spark, checkpoint, f"checkpoint of the stream that wrote {name}")
    interval = f"{to_micros(schedule.every)} microseconds"
    trigger = (
        {"availableNow": True} if schedule.catch_up else {"processingTime": interval}
    )
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    folders.touch(spark, marker_path)
    return query


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    dest: str,
    name: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its ID. The handler must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, str(batch_id))

    return start(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch),
        dest,
        name,
        schedule,
    )
