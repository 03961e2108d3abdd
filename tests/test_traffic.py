"""Tests for request ingestion and export, alerts, availability, sketches and traffic forecasting."""

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from opsglass.plans.traffic import (
    accuracy,
    alerts,
    budget,
    documents,
    forecast,
    restore,
    rollup,
    sketches,
    slo,
    visits,
)
from opsglass.plans.traffic.dashboard import error_count, requests_by
from opsglass.sources.tables import load_table, read_table
from tests import brute_force
from tests.building import at
from tests.comparing import assert_rows, collect_column, collect_rows

LAST_DAY = date(2026, 3, 8)


def make_request_rows(num_successes, num_errors, **columns):
    return [{"is_error": False, **columns}] * num_successes + [
        {"is_error": True, **columns}
    ] * num_errors


@pytest.mark.parametrize("errors, verdict", [(0, "OK"), (2, "OK"), (3, "ALERT")])
def test_alert_fires_only_above_threshold(table, errors, verdict):
    report = alerts.build_error_report(
        alerts.aggregate_error_counts(
            table("access_logs", make_request_rows(1, errors))
        )
    )
    assert_rows(
        report.select("total_errors", "verdict", "endpoint_lines"),
        [(errors, verdict, [])],
    )


def test_error_check_appends_one_report_per_run(spark, table, dest):
    access_logs = table("access_logs", make_request_rows(1, 3, endpoint="/pay"))
    alerts.run_error_check(access_logs, dest)
    [text] = collect_column(
        alerts.run_error_check(access_logs, dest, threshold=5), "report"
    )
    assert text.splitlines() == [
        "Error check at 2026-03-02 00:00:00 UTC",
        "Total errors: 3",
        "OK: Error count within threshold",
        "",
        "Errors by endpoint:",
        "  /pay: 3 errors",
    ]
    assert sorted(
        collect_column(spark.read.parquet(f"{dest}/error_reports"), "verdict")
    ) == ["ALERT", "OK"]


@pytest.mark.parametrize(
    "good, bad, expected",
    [
        (99, 1, [(100, 1, 99.0, "PASS")]),
        (19_799, 201, [(20_000, 201, 98.99, "FAIL")]),
        (0, 0, []),
    ],
)
def test_availability_is_truncated_before_slo_check(table, good, bad, expected):
    assert_rows(
        slo.availability(table("access_logs", make_request_rows(good, bad))), expected
    )


def test_error_budget_uses_configured_target(table):
    access_logs = table(
        "access_logs",
        make_request_rows(999, 1, ts=at()) + make_request_rows(0, 1, ts=at(hours=6)),
    )
    burn = budget.error_budget_burn(
        access_logs, table("endpoint_rules", []), target=99.9
    )
    assert_rows(
        burn.drop("flow"),
        [
            (at(), 1.0, 1.0, 1.0, False),
            (at(hours=6), 1000.0, 1000.0, 2000 / 1001, True),
        ],
    )


def test_hourly_summary_merges_late_requests_idempotently(spark, table, dest):
    initial_rows = [{"ts": at(), "response_ms": 5}, {"ts": at(hours=1)}, {"ts": None}]
    late_rows = [
        {
            "ts": at(minutes=59),
            "response_ms": 7,
            "is_error": True,
            "ingest_ts": at(days=1),
        }
    ]
    for batch in (
        initial_rows,
        initial_rows + late_rows,
        initial_rows + late_rows,
        initial_rows,
    ):
        rollup.update_hourly_summary(table("access_logs", batch), dest)
    summary = rollup.update_hourly_summary(table("access_logs", []), dest)
    assert_rows(
        summary, [(at(), None, 2, 1, 12, 7), (at(hours=1), None, 1, 0, None, None)]
    )
    assert collect_column(
        spark.read.parquet(f"{dest}/untimed_requests"), "request_id"
    ) == [3]


def test_ingestion_stores_valid_requests_and_quarantines_invalid_payloads(
    spark, table, dest
):
    valid = (
        '{"timestamp": "2026-03-02T03:00:00+03:00", "status": 400, "is_error": false}'
    )
    invalid = {
        "{": "bad_json",
        '{"status": "x"}': "bad_timestamp",
        valid.replace("400", "4e2"): "bad_number",
    }
    payloads = table(
        "json_payloads",
        [{"body": body} for body in (valid, valid.replace("400", "399"), *invalid)],
    )
    documents.ingest_requests(payloads, dest)
    assert documents.ingest_requests(payloads, dest).count() == 5
    stored = read_table(spark, f"{dest}/requests", "access_logs")
    assert_rows(
        stored.select("request_id", "ts", "is_error"),
        [(1, at(), True), (2, at(), False)],
    )
    assert_rows(
        spark.read.parquet(f"{dest}/rejected_requests").select("body", "reject_reason"),
        invalid.items(),
    )


def test_resend_deduplication_is_idempotent(spark, odd_dir, dest):
    deduplicated = documents.collapse_resends(
        load_table(spark, odd_dir, "access_logs"), f"{dest}/once"
    )
    assert_rows(
        documents.collapse_resends(deduplicated, f"{dest}/twice"),
        collect_rows(deduplicated),
    )


def test_exported_documents_decode_to_the_stored_values(spark, data_dir, dest):
    access_logs = load_table(spark, data_dir, "access_logs")
    expected = {}
    for values in collect_rows(access_logs):
        row = dict(zip(access_logs.columns, values))
        ts = row.pop("ts")
        ingest_ts = row.pop("ingest_ts")
        _ = row.pop("host")
        row["timestamp"] = ts and f"{ts:%Y-%m-%dT%H:%M:%S.%f}"
        expected[row["request_id"]] = f"{ingest_ts:%Y.%m.%d}", {
            k: v for k, v in row.items() if v is not None
        }
    exported = collect_rows(documents.export_requests(access_logs, dest))
    assert len(exported) == len(expected)
    assert {
        request_id: (folder, json.loads(document))
        for request_id, folder, document in exported
    } == expected


def test_export_decode_round_trip_recomputes_only_error_flag(spark, odd_dir, dest):
    timestamped = slo.drop_null_timestamps(load_table(spark, odd_dir, "access_logs"))
    payloads = documents.export_requests(timestamped, dest).select(
        "request_id",
        F.lit("requests").alias("channel"),
        F.col("document").alias("body"),
    )
    expected = timestamped.drop("host", "ingest_ts").withColumn(
        "is_error", F.col("status") >= 400
    )
    assert_rows(
        documents.decode_requests(payloads).select(*expected.columns),
        collect_rows(expected),
    )


def test_export_overwrites_previous_output(table, dest):
    documents.export_requests(table("access_logs", [{}, {}]), dest)
    second_export = documents.export_requests(
        table("access_logs", [{"ingest_ts": at(days=1)}]), dest
    )
    assert_rows(second_export, [(1, "2026.03.03", '{"request_id":1}')])


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def access_logs(request, spark):
    return load_table(
        spark, request.getfixturevalue(request.param), "access_logs"
    ).repartition(5)


def test_latency_estimates_are_within_half_a_percentile(access_logs, dest):
    latency_rows = collect_rows(access_logs.select("ts", "response_ms").dropna())
    periods = {
        "all": latency_rows,
        **brute_force.group_by_key(latency_rows, lambda row: str(row[0].date())),
    }
    actual = collect_rows(sketches.summarize_latency(access_logs, dest))
    assert {period: count for period, count, *_ in actual} == {
        period: len(rows) for period, rows in periods.items()
    }
    for period, _, *estimates in actual:
        latencies = sorted(ms for _, ms in periods[period])
        for pct, estimate in zip((50, 95, 99), estimates):
            assert (
                brute_force.quantile(latencies, pct - 0.5)
                <= estimate
                <= brute_force.quantile(latencies, pct + 0.5)
            )


def test_daily_and_cumulative_distinct_client_estimates_are_within_tolerance(
    access_logs, dest
):
    client_rows = collect_rows(
        access_logs.select("ts", "ip", "is_error").dropna(subset=["ts", "ip"])
    )
    by_day = brute_force.group_by_key(client_rows, lambda row: row[0].date())
    actual = sorted(collect_rows(sketches.summarize_clients(access_logs, dest)))
    assert [(day, count) for day, count, *_ in actual] == sorted(
        (day, len(rows)) for day, rows in by_day.items()
    )
    seen_ips, seen_error_ips = set(), set()
    for day, _, *estimates in actual:
        ips = {ip for _, ip, _ in by_day[day]}
        error_ips = {ip for _, ip, failed in by_day[day] if failed}
        seen_ips = seen_ips | ips
        seen_error_ips = seen_error_ips | error_ips
        assert estimates == pytest.approx(
            [len(ips), len(error_ips), len(seen_ips), len(seen_error_ips)], rel=0.02
        )


def test_sketches_merge_across_runs(table, dest):
    for day, response_ms in enumerate([10, 30]):
        request = {
            "request_id": day,
            "ts": at(days=day),
            "response_ms": response_ms,
            "ip": "",
        }
        daily_logs = table("access_logs", [request])
        latency = sketches.summarize_latency(daily_logs, dest)
        clients = sketches.summarize_clients(daily_logs, dest)
    assert_rows(latency.filter("period = 'all'"), [("all", 2, 10.0, 30.0, 30.0)])
    assert_rows(clients.drop("day"), [(1, 1, 0, 1, 0)] * 2)


def test_heavy_hitters_are_detected_within_error_bounds(access_logs):
    counts = Counter(collect_column(access_logs.dropna(subset="ip"), "ip"))
    total = counts.total()
    heavy_hitters = collect_rows(sketches.heavy_clients(access_logs))
    assert {ip for ip, _, _ in heavy_hitters} >= {
        ip for ip, count in counts.items() if count >= total / 500
    }
    for ip, estimate, reported_total in heavy_hitters:
        assert counts[ip] >= total / 1000 >= abs(estimate - counts[ip])
        assert reported_total == total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    ip = (
        F.when(row_id < 1000, "heavy")
        .when(row_id < 1499, "light")
        .otherwise(row_id.cast("string"))
    )
    [(top_ip, estimate, _)] = collect_rows(
        sketches.heavy_clients(
            spark.range(500_000).repartition(7).select(ip.alias("ip"))
        )
    )
    assert top_ip == "heavy"
    assert abs(estimate - 1000) <= 500


@pytest.mark.parametrize(
    "tables, tolerance", [("sample_dir", 0.25), ("large_sample_dir", 0.15)]
)
def test_forecast_is_within_tolerance_on_holdout_day(request, spark, tables, tolerance):
    access_logs = load_table(spark, request.getfixturevalue(tables), "access_logs")
    hourly_rows = sorted(collect_rows(forecast.forecast_traffic(access_logs, LAST_DAY)))
    actual = Counter(
        ts.hour
        for ts in collect_column(access_logs, "ts")
        if ts and ts.date() == LAST_DAY
    )
    assert [(start, count) for start, count, _ in hourly_rows] == [
        (at(days=6, hours=h), actual[h]) for h in range(24)
    ]
    assert (
        sum(abs(count - predicted) for _, count, predicted in hourly_rows)
        < tolerance * actual.total()
    )


def test_forecast_ignores_future_data_outlier_dates_and_spikes(table):
    baseline = [
        {"ts": at(days=day, hours=hour)}
        for day in range(6)
        for hour in range(1, 24)
        for _ in range(10)
    ]
    anomalies = (
        [{"ts": at(days=3, hours=5)}] * 100
        + [{"ts": at(days=-9000 * n)} for n in (1, 2)]
        + [{"ts": None}]
    )
    future = [{"ts": at(days=6, hours=2)}] * 500

    def predict(rows):
        return collect_column(
            forecast.forecast_traffic(table("access_logs", rows), LAST_DAY),
            "forecast",
            "hour_start",
        )

    assert predict(baseline + anomalies) == pytest.approx([0] + [10] * 23, abs=1.5)
    assert predict(baseline + anomalies + future) == pytest.approx(
        predict(baseline + anomalies)
    )


def test_hourly_summary_accumulates_batches_without_double_counting(table, dest):
    sizes = enumerate([3, 2, 4])
    batches = [
        [{"request_id": 10 * hour + n, "ts": at(hours=hour)} for n in range(size)]
        for hour, size in sizes
    ]
    for batch in [*batches, batches[0] + batches[2]]:
        summary = rollup.update_hourly_summary(table("access_logs", batch), dest)
    assert_rows(
        summary.select("hour_start", "requests"),
        [(at(), 3), (at(hours=1), 2), (at(hours=2), 4)],
    )


def test_daily_sketches_merge_late_requests_idempotently(table, dest):
    initial = [
        {"request_id": n, "ts": at(), "response_ms": n, "ip": f"c{n % 5}"}
        for n in range(1, 20)
    ]
    late = [
        {
            "request_id": 20,
            "ts": at(),
            "response_ms": 900,
            "ip": "new",
            "is_error": True,
            "ingest_ts": at(days=1),
        }
    ]
    for batch in (initial, late, initial + late):
        latency = sketches.summarize_latency(table("access_logs", batch), dest)
        clients = sketches.summarize_clients(table("access_logs", batch), dest)
    assert_rows(
        latency, [(period, 20, 10.0, 19.0, 900.0) for period in ("2026-03-02", "all")]
    )
    assert_rows(clients.drop("day"), [(20, 6, 1, 6, 1)])


def test_decode_rejects_trailing_content_and_nested_values_invalidate_only_their_field(
    table,
):
    prefix = '{"timestamp":"2026-03-02T00:00:00","method":"GET"'
    nested = '{"a":1,"a":2}'
    expected_by_body = {
        prefix + '}],"x":[1': ("bad_json", None, None),
        prefix + '}],"closed":true} junk': ("bad_json", None, None),
        f'{prefix},"is_error":{nested}}}': (None, "GET", None),
        f'{prefix},"ip":{nested}}}': (None, "GET", None),
        f'{prefix},"status":{nested}}}': ("bad_number", "GET", None),
    }
    decoded = documents.decode_requests(
        table("json_payloads", [{"body": body} for body in expected_by_body])
    )
    assert collect_rows(decoded.select("reject_reason", "method", "ip")) == list(
        expected_by_body.values()
    )


def test_json_lines_file_ingestion_is_idempotent(spark, tmp_path, dest):
    (tmp_path / "api-1").mkdir()
    (tmp_path / "api-1" / "a.json").write_text(
        '{"timestamp":"2026-03-02T00:00:00","status":500}\n' * 2 + "oops\n"
    )
    for _ in range(2):
        stored = documents.ingest_request_files(spark, f"{dest}/api-1", dest)
    expected = [("api-1", True, None)] * 2 + [("api-1", None, "bad_json")]
    assert_rows(stored.select("host", "is_error", "reject_reason"), expected)


def test_restore_recovers_exported_rows_and_quarantines_malformed_lines(
    spark, odd_dir, tmp_path, dest
):
    access_logs = load_table(spark, odd_dir, "access_logs")
    export_dir = tmp_path / documents.EXPORT_DIR
    documents.export_requests(access_logs, dest)
    malformed_lines = ["{", '{"status":200}', '{"request_id":-1,"is_error":"true"}']
    (export_dir / "2026.01.01").mkdir()
    (export_dir / "2026.01.01" / "by-hand.json").write_text("\n".join(malformed_lines))
    for _ in range(2):
        restored = restore.restore_requests(spark, str(export_dir), dest)
    expected = access_logs.withColumn("ingest_day", F.to_date("ingest_ts"))
    assert_rows(restored, collect_rows(expected.select(restored.columns)))
    assert_rows(
        spark.read.parquet(f"{dest}/{restore.UNREADABLE_TABLE}").select("line"),
        zip(malformed_lines),
    )


def test_restore_drops_only_exact_duplicates_within_each_day(spark, tmp_path, dest):
    # All documents, including the malformed ones, are synthetic test data.
    original = '{"request_id":1,"status":200}'
    modified = '{"request_id":1,"status":500}'
    id_only = '{"request_id":2}'
    files = {
        "2026.01.01/a": [
            original,
            modified,
            id_only,
            id_only,
            "",
            "{",
            '{"request_id":null}',
        ],
        "2026.01.01/b": ['{"status":200,"request_id":1}'],
        "again/2026.01.01/a": [modified],
        "2026.01.02/a": [original, id_only],
        "2026.01.03/a": [],
    }
    for name, lines in files.items():
        (tmp_path / "export" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "export" / name).write_text("\n".join(lines))
    for _ in range(2):
        restored = restore.restore_requests(spark, f"{dest}/export", dest)
        assert_rows(
            restored.select(F.dayofmonth("ingest_day"), "request_id", "status"),
            [(1, 1, 200), (1, 1, 500), (1, 2, None), (2, 1, 200), (2, 2, None)],
        )
    assert_rows(
        restore.restore_requests(spark, f"{dest}/export/2026.01.03", f"{dest}/empty"),
        [],
    )


def test_visit_continues_when_gap_equals_session_timeout(table):
    rows = [
        ("a", -1, True),
        ("a", 29, False),
        ("a", 59.01, True),
        ("b", 0, None),
        ("a", 200, True),
    ]
    access_logs = table(
        "access_logs",
        [{"ip": ip, "ts": at(minutes=m), "is_error": failed} for ip, m, failed in rows],
    )
    expected = [
        (date(2026, 3, 1), "other", 1, 0, 1, 0, 0),
        (date(2026, 3, 2), "other", 3, 1, 0, 2, 1),
    ]
    assert_rows(
        visits.visit_outcomes(access_logs, table("endpoint_rules", [])), expected
    )


def test_burn_rate_alerts_fire_only_above_threshold_and_resolve_when_traffic_stops(
    table,
):
    rules = table(
        "endpoint_rules",
        [{"endpoint": name, "flow": name} for name in ("down", "edge")],
    )
    rows = make_request_rows(0, 1, endpoint="down", ts=at()) + make_request_rows(
        94, 6, endpoint="edge", ts=at()
    )
    actual = budget.burn_rate_alerts(
        table("access_logs", rows), rules, as_of=at(minutes=10)
    )
    expected = [
        ("down", "fast", at(minutes=1), at(minutes=6), 100.0),
        ("down", "slow", at(minutes=1), None, 100.0),
    ]
    assert_rows(actual, expected)


def test_error_flag_audit_uses_status_400_as_inclusive_threshold(table):
    rows = [
        ("a", 399, True),
        ("a", 400, None),
        ("a", 400, False),
        ("a", None, True),
        ("b", 400, True),
    ]
    access_logs = table(
        "access_logs", [dict(zip(("host", "status", "is_error"), row)) for row in rows]
    )
    assert_rows(accuracy.error_flag_audit(access_logs), [("a", 3, 2, 1, 66.66, 33.33)])


def test_request_arriving_at_grace_period_end_is_late(table):
    on_time_rows = make_request_rows(
        1, 0, ts=at(), ingest_ts=at(minutes=65, microseconds=-1)
    )
    access_logs = table(
        "access_logs",
        on_time_rows + make_request_rows(0, 1, ts=at(), ingest_ts=at(minutes=65)),
    )
    assert_rows(
        accuracy.late_arrival_impact(access_logs),
        [(at(), 2, 1, 3900.0, 100.0, 50.0, True)],
    )


def test_dashboard_panels_include_null_values_in_counts(table):
    access_logs = table(
        "access_logs", make_request_rows(2, 0, status=200) + make_request_rows(0, 1)
    )
    assert_rows(requests_by(access_logs, "status"), [(200, 2, 66.67), (None, 1, 33.33)])
    assert_rows(error_count(access_logs), [(1, 33.33)])
