"""Test that streaming results match batch results regardless of batching, arrival order and restarts."""

import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from opsglass.plans.logs.indices import read_data_view
from opsglass.sources.log_files import LogSource
from opsglass.sources.tables import InputError, load_table, read_stream
from opsglass.statements import load_statement
from opsglass.streaming import (
    availability,
    errors,
    health,
    heartbeat,
    logs,
    metrics,
    requests,
)
from opsglass.streaming.running import CATCH_UP, Schedule
from tests.building import INF, NAN, build_input_table, at
from tests.comparing import assert_matches_sql, assert_rows, collect_column

# Maps each reference SQL name to (streaming job, result reader, input tables).
JOBS = {
    "stream_log_ingest": (
        logs.ingest_log_stream,
        logs.index_tag_counts,
        ["raw_logs", "json_payloads"],
    ),
    "stream_log_dedup": (logs.deduplicate_log_stream, logs.stored_lines, ["raw_logs"]),
    "stream_error_monitor": (
        errors.monitor_errors,
        errors.worst_endpoints,
        ["access_logs"],
    ),
    "stream_error_log_correlation": (
        errors.correlate_errors,
        errors.correlated_errors,
        ["access_logs", "raw_logs"],
    ),
    "stream_recovery_watch": (
        availability.watch_recovery,
        availability.recovery_windows,
        ["access_logs"],
    ),
    "stream_incidents": (
        availability.track_incidents,
        availability.flow_incidents,
        ["access_logs", "endpoint_rules"],
    ),
    "stream_health_monitor": (
        health.monitor_health,
        health.event_summary,
        ["host_readings"],
    ),
    "stream_metric_slots": (
        metrics.keep_metric_slots,
        metrics.metric_slots,
        ["metric_scrapes"],
    ),
    "stream_request_intake": (
        requests.ingest_request_stream,
        requests.intake_summary,
        ["json_payloads"],
    ),
    "stream_monitor_heartbeat": (
        heartbeat.monitor_with_heartbeat,
        heartbeat.heartbeat_reports,
        ["access_logs"],
    ),
}


class LandingDirectory:
    """A landing directory that serves as the streaming file source for one table."""

    def __init__(self, spark, root, table):
        self.folder = root / f"{table}_landing"
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), table, files_per_batch=1)

    def deliver(self, arrow_table):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table, self.folder / f".{filename}")
        (self.folder / f".{filename}").rename(self.folder / filename)


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing a batch's output and committing it."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_late_data_restart_and_batch_replay(
    spark, odd_dir, tmp_path, dest, name
):
    job, read_result, tables = JOBS[name]
    landings = {
        table: LandingDirectory(spark, tmp_path, table)
        for table in tables
        if table != "endpoint_rules"
    }
    inputs = [
        (
            landings[table].stream
            if table in landings
            else load_table(spark, odd_dir, table)
        )
        for table in tables
    ]
    schedule = Schedule(catch_up=True, checkpoint=str(tmp_path / "restart"))

    def deliver_chunks(table, *chunk_indices):
        arrow_table = pq.read_table(f"{odd_dir}/{table}.parquet")
        for i in chunk_indices:
            landings[table].deliver(
                arrow_table[i * len(arrow_table) // 3 : (i + 1) * len(arrow_table) // 3]
            )

    leading_table, *lagging_tables = landings
    deliver_chunks(leading_table, 2, 0)
    job(*inputs, dest, schedule=schedule).awaitTermination()
    delete_last_commit(tmp_path / "restart")
    deliver_chunks(leading_table, 1)
    for table in lagging_tables:
        deliver_chunks(table, 1, 2, 0)
    job(*inputs, dest, schedule=schedule).awaitTermination()
    assert_matches_sql(read_result(spark, dest), load_statement(name), odd_dir)


def test_error_monitor_reports_on_trigger_interval_and_retains_history(
    spark, tmp_path, dest
):
    landing = LandingDirectory(spark, tmp_path, "access_logs")
    query = errors.monitor_errors(
        landing.stream, dest, schedule=Schedule(every=timedelta(milliseconds=200))
    )
    try:
        for _ in range(2):
            landing.deliver(
                build_input_table(
                    "access_logs", [{"is_error": True, "endpoint": "/pay"}] * 2
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    history_df = spark.read.parquet(f"{dest}/monitor_reports")
    assert_rows(
        history_df.select("report_number", "total_errors", "verdict"),
        [(0, 2, "OK"), (1, 4, "ALERT")],
    )


def test_small_batch_writes_one_file_per_day_regardless_of_shuffle_partitions(
    spark, tmp_path, dest, configure
):
    configure({"spark.sql.shuffle.partitions": "40"})
    landing = LandingDirectory(spark, tmp_path, "raw_logs")
    for start_id in (0, 100):
        landing.deliver(
            build_input_table(
                "raw_logs", [{"line_id": start_id + n} for n in range(200)]
            )
        )
    logs.deduplicate_log_stream(landing.stream, dest, CATCH_UP).awaitTermination()
    assert logs.stored_lines(spark, dest).count() == 300
    assert len(list((tmp_path / "distinct_lines").rglob("*.parquet"))) == 2


def test_existing_destination_rejects_new_checkpoint(spark, tmp_path, dest):
    landing = LandingDirectory(spark, tmp_path, "access_logs")
    availability.watch_recovery(
        landing.stream, dest, schedule=CATCH_UP
    ).awaitTermination()
    with pytest.raises(InputError, match="no checkpoint"):
        availability.watch_recovery(
            landing.stream, dest, schedule=Schedule(checkpoint=f"{dest}/elsewhere")
        )


def test_open_incident_survives_restart_and_is_updated_on_close(
    spark, table, tmp_path, dest
):
    landing = LandingDirectory(spark, tmp_path, "access_logs")
    rules_df = table("endpoint_rules", [{"endpoint": "/pay", "flow": "pay"}])

    def ingest_and_get_incidents(ts, is_error):
        landing.deliver(
            build_input_table(
                "access_logs", [{"endpoint": "/pay", "ts": ts, "is_error": is_error}]
            )
        )
        availability.track_incidents(
            landing.stream, rules_df, dest, schedule=CATCH_UP
        ).awaitTermination()
        return availability.flow_incidents(spark, dest)

    assert_rows(
        ingest_and_get_incidents(at(), True), [("pay", at(minutes=1), None, 30, 0.0)]
    )
    assert_rows(
        ingest_and_get_incidents(at(days=3), False),
        [("pay", at(minutes=1), at(days=3, minutes=1), 30, 0.0)],
    )
    assert_rows(
        ingest_and_get_incidents(at(days=1), False),
        [("pay", at(minutes=1), at(days=1, minutes=1), 30, 0.0)],
    )


def test_availability_equal_to_target_neither_opens_nor_closes_incident(frame):
    windows = [
        ("pay", at(minutes=n), pct)
        for n, pct in enumerate([99.0, 98.0, 99.0, 97.0, 99.5, 99.0])
    ]
    schema = "flow string, window_end timestamp, availability_pct double"
    incidents_df = availability.incidents_from_windows(frame(schema, windows))
    assert_rows(incidents_df, [("pay", at(minutes=1), at(minutes=4), 2, 97.0)])


def test_log_files_are_indexed_once_on_arrival(spark, tmp_path, dest):
    (tmp_path / "landing").mkdir()
    for name in ("first", "second"):
        # The log line is synthetic test data.
        (tmp_path / "landing" / name).write_text(
            f"2026-03-02T10:00:00Z web-1 app: {name} failed\n\n"
        )
        logs.ingest_log_files(
            spark, [LogSource("syslog", f"{dest}/landing")], dest, CATCH_UP
        ).awaitTermination()
    stored_df = read_data_view(spark, dest, "syslog-*", table=logs.FILE_EVENT_TABLE)
    assert collect_column(stored_df, "text", "text") == [
        "first failed",
        "second failed",
    ]


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"stream_log_ingest"}))
def test_files_read_per_batch_do_not_grow_with_history(
    spark, table, tmp_path, dest, monkeypatch, name
):
    job, _, (source_table, *other_tables) = JOBS[name]
    landing = LandingDirectory(spark, tmp_path, source_table)
    rules_df = table("endpoint_rules", [{"endpoint": "/pay", "flow": "pay"}])
    for hour in range(5):
        ts = at(hours=hour, minutes=40)
        ids = dict.fromkeys(
            ["request_id", "line_id", "reading_id", "scrape_id", "payload_id"], hour
        )
        row = {
            **ids,
            "ts": ts,
            "ingest_ts": ts,
            "host": "a",
            "endpoint": "/pay",
            "is_error": True,
        }
        landing.deliver(build_input_table(source_table, [{**row, "body": "m 1"}]))
    file_counts = [0] * 5
    read_parquet = DataFrameReader.parquet

    def read_and_count_files(reader, *paths):
        df = read_parquet(reader, *paths)
        file_counts[len(list(tmp_path.glob("restart/commits/[0-9]*")))] += len(
            df.inputFiles()
        )
        return df

    inputs = [
        (
            rules_df
            if table_name == "endpoint_rules"
            else LandingDirectory(spark, tmp_path, table_name).stream
        )
        for table_name in other_tables
    ]
    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_files)
    schedule = Schedule(catch_up=True, checkpoint=str(tmp_path / "restart"))
    job(landing.stream, *inputs, dest, schedule=schedule).awaitTermination()
    # These two jobs look back to the start of the day, reading at most one file for each of its 24 hours.
    allowed_growth = (
        3 if name in ("stream_incidents", "stream_monitor_heartbeat") else 0
    )
    assert file_counts[4] <= file_counts[1] + allowed_growth


def test_oversized_or_reserved_log_type_does_not_crash_stream(spark, tmp_path, dest):
    log_types = ["y" * 5000, "__HIVE_DEFAULT_PARTITION__"]
    log_landing = LandingDirectory(spark, tmp_path, "raw_logs")
    payload_landing = LandingDirectory(spark, tmp_path, "json_payloads")
    events = [
        {"channel": "logs", "body": f'{{"log_type":"{log_type}"}}'}
        for log_type in log_types
    ]
    payload_landing.deliver(build_input_table("json_payloads", events))
    logs.ingest_log_stream(
        log_landing.stream, payload_landing.stream, dest, CATCH_UP
    ).awaitTermination()
    assert_rows(
        logs.index_tag_counts(spark, dest),
        [(f"{log_type}-2026.03.02", 1, 0, 0, 0, 0) for log_type in log_types],
    )


def test_error_monitor_streams_from_request_table_as_files_are_ingested(
    spark, tmp_path, dest
):
    (tmp_path / "api-1").mkdir()
    for name in ("first", "second"):
        (tmp_path / "api-1" / name).write_text(
            '{"timestamp":"2026-03-02T00:00:00","endpoint":"/a","status":500}\n' * 2
        )
        requests.ingest_request_file_stream(
            spark, f"{dest}/api-1", dest, schedule=CATCH_UP
        ).awaitTermination()
        request_stream = read_stream(spark, f"{dest}/requests", "access_logs")
        errors.monitor_errors(
            request_stream, dest, schedule=CATCH_UP
        ).awaitTermination()
        delete_last_commit(tmp_path / "requests_checkpoint")
    assert_rows(errors.worst_endpoints(spark, dest), [(1, "/a", 4, 4, "ALERT")])


def test_live_heartbeat_reports_when_source_is_idle(spark, tmp_path, dest):
    landing = LandingDirectory(spark, tmp_path, "access_logs")
    interval = timedelta(seconds=1)
    query = heartbeat.monitor_with_heartbeat(
        landing.stream, dest, interval=interval, schedule=Schedule(every=interval)
    )
    try:
        deadline = time.monotonic() + 120
        while (
            not any(progress["numInputRows"] for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_rows(
        heartbeat.heartbeat_reports(spark, dest).drop("checked_at").distinct(),
        [(0, True, 0, "OK", [])],
    )


@pytest.mark.parametrize("count, is_split", [(40, False), (40_000, True)])
def test_index_file_count_depends_on_data_size_not_task_count(
    spark, tmp_path, dest, configure, count, is_split
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    columns = [
        "'app' AS log_type",
        "timestamp_seconds(0) AS ingest_ts",
        "md5(string(id)) AS message",
    ]
    lines_df = spark.range(count, numPartitions=8).selectExpr(*columns)
    lines_df.write.parquet(f"{dest}/landing")
    input_stream = spark.readStream.schema(lines_df.schema).parquet(f"{dest}/landing")
    logs.index_events(input_stream, dest, "events", CATCH_UP).awaitTermination()
    assert (len(list(tmp_path.glob("events/type_key=app/*/*.parquet"))) > 1) == is_split
    assert spark.read.parquet(f"{dest}/events").count() == count


@pytest.mark.parametrize("batches", [1, 2])
def test_edge_case_scrapes_are_deduplicated_consistently_within_and_across_batches(
    spark, tmp_path, dest, batches
):
    # The scrape bodies are synthetic test data.
    scrapes = [
        *[
            {
                "scrape_id": 1,
                "ts": at(seconds=1),
                "body": 'm{a="1",b="2"} 1\nearly +Inf\nearly 2\ntied 1',
            }
        ]
        * 3,
        {"scrape_id": 2, "ts": at(seconds=1), "body": "tied NaN"},
        {"scrape_id": 0, "ts": at(seconds=14), "body": 'm{b="2",a="1"} 3\nm{a='},
        {"scrape_id": 3, "ts": at(seconds=15), "body": "tied 4"},
        {"scrape_id": 4, "ts": at(seconds=16), "body": None},
        {"scrape_id": 5, "ts": at(seconds=17), "body": ""},
        {"scrape_id": 6, "instance": None, "body": "nameless 5"},
        {"scrape_id": 7, "instance": None, "body": "nameless 6"},
        {"scrape_id": 8, "ts": None, "body": "timeless 7"},
        {"scrape_id": None, "body": "unnumbered 8"},
    ]
    landing = LandingDirectory(spark, tmp_path, "metric_scrapes")
    for batch_id in range(batches):
        landing.deliver(build_input_table("metric_scrapes", scrapes[batch_id::batches]))
    metrics.keep_metric_slots(
        landing.stream, dest, schedule=CATCH_UP
    ).awaitTermination()
    assert_rows(
        metrics.metric_slots(spark, dest),
        [
            ("web-1:9100", 'm{a="1",b="2"}', at(), at(seconds=14), 3.0),
            ("web-1:9100", "early", at(), at(seconds=1), INF),
            ("web-1:9100", "tied", at(), at(seconds=1), NAN),
            ("web-1:9100", "tied", at(seconds=15), at(seconds=15), 4.0),
            (None, "nameless", at(), at(), 6.0),
            ("web-1:9100", "unnumbered", at(), at(), None),
        ],
    )


def test_scrape_storm_in_one_slot_is_deduplicated_separately_and_survives_replay(
    spark, tmp_path, dest
):
    # The scrape bodies are synthetic test data.
    scrape_count = 2 * metrics.MIN_STORM_SCRAPES
    storm_scrapes = [
        {"instance": "stuck", "body": f"m {n + 1}"} for n in range(scrape_count)
    ]
    landing = LandingDirectory(spark, tmp_path, "metric_scrapes")
    landing.deliver(
        build_input_table(
            "metric_scrapes", [*storm_scrapes, {"instance": "calm", "body": "m 1"}]
        )
    )
    for _ in range(2):
        metrics.keep_metric_slots(
            landing.stream, dest, schedule=CATCH_UP
        ).awaitTermination()
        delete_last_commit(tmp_path / "metric_slots_checkpoint")
    stored_df = spark.read.parquet(f"{dest}/{metrics.SLOT_TABLE}")
    assert_rows(
        stored_df.select("instance", "batch"), [("calm", "0"), ("stuck", "0-storms")]
    )
    assert_rows(
        metrics.metric_slots(spark, dest).select("instance", "value"),
        [("calm", 1.0), ("stuck", float(scrape_count))],
    )


def test_metric_slots_combines_single_batch_and_multi_batch_hour_partitions(
    spark, tmp_path, dest
):
    assert_rows(metrics.metric_slots(spark, dest), [])
    # The scrape bodies are synthetic test data.
    initial_scrapes = [
        {"ts": ts, "body": "m 1"}
        for ts in (at(hours=1), at(hours=11), at(days=1, hours=1))
    ]
    late_scrapes = [{"scrape_id": 4, "ts": at(hours=1, seconds=5), "body": "m 2"}]
    landing = LandingDirectory(spark, tmp_path, "metric_scrapes")
    for scrapes in (initial_scrapes, late_scrapes):
        landing.deliver(build_input_table("metric_scrapes", scrapes))
    metrics.keep_metric_slots(
        landing.stream, dest, schedule=CATCH_UP
    ).awaitTermination()
    expected = [(at(hours=1), 2.0), (at(hours=11), 1.0), (at(days=1, hours=1), 1.0)]
    assert_rows(
        metrics.metric_slots(spark, dest).select("slot_start", "value"), expected
    )
    assert_rows(
        metrics.metric_slots(spark, dest, last_day=at().date()).select(
            "slot_start", "value"
        ),
        expected[:2],
    )
