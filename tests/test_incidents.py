"""Tests for incident investigation. All requests, IP addresses and log lines are synthetic."""

from datetime import date, timedelta
from itertools import combinations

import pytest

from opsglass.plans.incidents import causes, context, impact, origins, writeup
from opsglass.plans.traffic import alerts
from opsglass.sources.tables import load_table
from opsglass.statements import load_statement
from tests import brute_force
from tests.building import at
from tests.comparing import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def misconfigured_client(table):
    """Return 50 requests with 8 errors, half of them from an internal client using disallowed HTTP methods."""
    errors = [
        ("10.0.0.1", "PUT", "/api/login", 1278),
        ("10.0.0.1", "PUT", "/api/login", 1301),
        ("10.0.0.1", "DELETE", "/api/transfer", 1345),
        ("10.0.0.1", "DELETE", "/api/transfer", 1390),
        ("192.168.1.50", "POST", "/api/login", 1290),
        ("192.168.1.50", "GET", "/api/balance", 1310),
        ("198.51.100.5", "GET", "/api/users", 1322),
        ("203.0.113.2", "GET", "/health", 1366),
    ]
    requests = [(*error, True) for error in errors] + [
        ("192.0.2.1", "GET", "/api/balance", 100, False)
    ] * 42
    columns = ("ip", "method", "endpoint", "response_ms", "is_error")
    return table(
        "access_logs",
        [{"ts": at(), **dict(zip(columns, request))} for request in requests],
    )


@pytest.fixture
def rules(table):
    flows = ("login", "transfer")
    return table(
        "endpoint_rules",
        [
            {"endpoint": f"/api/{f}", "flow": f, "allowed_methods": ["POST"]}
            for f in flows
        ],
    )


def test_error_check_alerts_above_threshold(misconfigured_client, dest):
    [report] = alerts.run_error_check(misconfigured_client, dest).collect()
    assert report.verdict_line == "!! ALERT: Error count 8 exceeds threshold 2"
    counts = [
        ("/api/login", 3),
        ("/api/transfer", 2),
        ("/api/balance", 1),
        ("/api/users", 1),
        ("/health", 1),
    ]
    assert report.endpoint_lines == [
        f"{endpoint}: {count} errors" for endpoint, count in counts
    ]
    assert collect_rows(alerts.errors_by_endpoint(misconfigured_client)) == counts


def test_incident_report_identifies_misconfigured_client(
    spark, misconfigured_client, rules, dest
):
    report_df = impact.report_incidents(misconfigured_client, rules, dest)
    assert_rows(
        report_df,
        [
            (
                date(2026, 3, 2),
                50,
                8,
                84.0,
                "/api/login",
                "10.0.0.1",
                75.0,
                4,
                1278,
                1390,
            )
        ],
    )
    assert spark.read.parquet(f"{dest}/incident_errors_by_endpoint").count() == 5
    assert_rows(
        spark.read.parquet(f"{dest}/incident_errors_by_source").select(
            "errors", "network"
        ),
        [(4, "Internal"), (2, "Internal"), (1, "External"), (1, "External")],
    )


def test_investigation_finds_disallowed_methods_and_no_attack(
    misconfigured_client, rules
):
    assert_rows(
        origins.single_source_check(misconfigured_client),
        [(at(), 8, "10.0.0.1", 4, 50.0, False)],
    )
    assert_rows(
        impact.wrong_method_calls(misconfigured_client, rules).select(
            "ip", "endpoint", "method"
        ),
        [("10.0.0.1", "/api/login", "PUT"), ("10.0.0.1", "/api/transfer", "DELETE")],
    )
    assert_rows(
        impact.error_latency_range(misconfigured_client, by=[]), [(8, 1278, 1390)]
    )
    flows_df = impact.incident_impact(misconfigured_client, rules).select(
        "flow", "failures"
    )
    assert_rows(flows_df, [("login", 3), ("transfer", 2), ("other", 3)])
    assert impact.incident_impact(misconfigured_client, rules, end=at()).count() == 0


def test_error_clusters_match_brute_force(spark, data_dir):
    access_logs_df = load_table(spark, data_dir, "access_logs")
    errors = collect_rows(
        access_logs_df.filter("is_error AND ts IS NOT NULL").select(
            "request_id", "ts", "host", "ip"
        )
    )
    ts_by_id = {request_id: ts for request_id, ts, _, _ in errors}
    edges = [
        (a[0], b[0])
        for a, b in combinations(errors, 2)
        if abs(a[1] - b[1]) <= timedelta(minutes=5)
        and any(a[k] is not None and a[k] == b[k] for k in (2, 3))
    ]
    expected = [
        (
            request_id,
            min(cluster),
            len(cluster),
            min(map(ts_by_id.get, cluster)),
            max(map(ts_by_id.get, cluster)),
        )
        for cluster in brute_force.components(ts_by_id, edges)
        for request_id in cluster
    ]
    assert_rows(context.error_clusters(access_logs_df), expected)


def test_errors_linked_transitively_by_host_or_client_form_one_cluster(
    table, no_broadcast
):
    chain = [
        {
            "ts": at(minutes=5 * n),
            "host": f"h{n // 2}",
            "ip": f"c{(n + 1) // 2}",
            "is_error": True,
        }
        for n in range(24)
    ]
    clusters_df = (
        context.error_clusters(table("access_logs", chain))
        .drop("request_id")
        .distinct()
    )
    assert_rows(clusters_df, [(1, 24, at(), at(minutes=115))])


def test_injected_root_causes_rank_first(table, rules):
    def make_requests(hour, is_error):
        requests = [
            {
                "ts": at(hours=hour, minutes=n % 59),
                "host": f"h{n % 7}",
                "ip": "gateway" if n % 5 else f"c{n % 4}",
                "method": "PUT" if n % 3 == 0 else "POST",
                "endpoint": "/api/login" if n % 11 < 2 else "/free",
            }
            for n in range(600)
        ]
        return [{**request, "is_error": is_error(request)} for request in requests]

    access_logs = (
        make_requests(0, lambda request: request["ip"] == "c1")
        + make_requests(1, lambda request: request["ip"] == "c1")
        + make_requests(2, lambda request: False)
        + make_requests(
            3, lambda request: {"gateway", "PUT", "/api/login"} <= set(request.values())
        )
        + make_requests(5, lambda request: request["host"] in ("h1", "h2"))
        + make_requests(7, lambda request: request["host"] in ("h3", "h4"))
    )
    reading = {"mem_pct": 95.0, "cluster_status": "green"}
    readings = [
        {**reading, "host": h, "ts": at(hours=5, minutes=m)}
        for h in ("h1", "h2")
        for m in range(60)
    ]
    line = {
        "log_type": "syslog",
        "message": "2026-03-02T07:00:00Z h ledger: write failed",
    }
    lines = [
        {**line, "host": h, "ingest_ts": at(hours=7, minutes=m)}
        for h in ("h3", "h4")
        for m in range(60)
    ]
    tables = (
        table("access_logs", access_logs),
        table("raw_logs", lines),
        table("host_readings", readings),
    )
    ranked_df = causes.rank_root_causes(*tables, rules)
    assert_rows(
        ranked_df.filter("place = 1").select(
            "breach_start", "breach_end", "dimension", "cause", "score"
        ),
        [
            (at(), at(hours=2), "client", "c1", 1.0),
            (at(hours=3), at(hours=4), "wrong_method", "gateway", 1.0),
            (at(hours=5), at(hours=6), "resource", "memory critical", 1.0),
            (at(hours=7), at(hours=8), "logged_error", "ledger", 1.0),
        ],
    )


def test_reports_every_breach_and_flags_unclear_causes(table, rules):
    sparse_rows = [
        {"ts": at(), "ip": "once", "is_error": True},
        {"ts": at()},
        {"ts": at(hours=2), "is_error": True},
    ]
    burst_rows = [
        {"ts": at(hours=4), "ip": f"c{n % 15:02}", "is_error": True} for n in range(30)
    ]
    tables = (
        table("access_logs", sparse_rows + burst_rows),
        table("raw_logs", []),
        table("host_readings", []),
    )
    assert_rows(
        causes.rank_root_causes(*tables, rules).select(
            "breach_start", "place", "cause", "clear"
        ),
        [
            (at(), 1, "no clear cause", False),
            (at(), 2, "once", False),
            (at(hours=2), 1, "no clear cause", False),
        ]
        + [(at(hours=4), n + 1, f"c{n:02}", True) for n in range(15)],
    )


def test_writeup_preserves_layout_and_overwrites_previous_version(
    misconfigured_client, table, rules, tmp_path, dest
):
    writeup.write_up_incidents(misconfigured_client, rules, dest)
    new_df = table(
        "access_logs",
        [
            {"ts": at(), "endpoint": "/x`\n## Fake", "is_error": True},
            {"ts": at(hours=3)},
        ],
    )
    writeup.write_up_incidents(misconfigured_client.union(new_df), rules, dest)
    [file] = (tmp_path / writeup.WRITEUP_DIR).glob("*.md")
    lines = file.read_text().splitlines()
    assert file.name == "2026-03-02T00-resolved.md"
    headings = [
        "Summary",
        "Timeline",
        "Error breakdown",
        "Impact",
        "Investigation findings",
    ]
    assert [line[3:] for line in lines if line.startswith("## ")] == headings
    assert (
        "Availability was 82.35% against a target of 99%: 9 of 51 requests failed."
        in lines
    )
    assert "66.67% of the errors came from internal addresses. Most came from:" in lines
    assert {
        "- ` 10.0.0.1 `: 4 (internal)",
        "- ` login `: 3",
        "- ` /x??## Fake `: 1",
    } <= set(lines)


def test_writeups_are_written_without_collecting_to_driver(
    table, rules, tmp_path, dest, monkeypatch
):
    requests_df = table(
        "access_logs", [{"ts": at(hours=n), "is_error": n % 2 == 0} for n in range(5)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(requests_df),
            "toLocalIterator",
            lambda *_: pytest.fail("the documents were collected"),
        )
        patch.setattr(
            writeup.folders,
            "write_file",
            lambda *_: pytest.fail("a document was not written by Spark"),
        )
        stored_df = writeup.write_up_incidents(requests_df, rules, dest)
    files = sorted((tmp_path / writeup.WRITEUP_DIR).glob("*.md"))
    assert [file.stem for file in files] == [
        "2026-03-02T00-resolved",
        "2026-03-02T02-resolved",
        "2026-03-02T04-open",
    ]
    assert [file.read_text() for file in files] == [
        row["document"] for row in stored_df.orderBy("opened_at").collect()
    ]


def test_writeup_metrics_match_reference_sql(spark, data_dir, dest):
    tables = [
        load_table(spark, data_dir, name) for name in ("access_logs", "endpoint_rules")
    ]
    metrics_df = writeup.write_up_incidents(*tables, dest).drop("document")
    assert_matches_sql(metrics_df, load_statement("incident_figures"), data_dir)
