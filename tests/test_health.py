"""Tests for health verdicts, the shift check, persisted host state and host clustering."""

import math
from statistics import fmean

import pytest

from opsglass.plans.health import capacity, events, history, shift, state
from opsglass.plans.health.rules import HealthRules
from opsglass.sources.merges import read_snapshot
from opsglass.sources.tables import load_table
from tests import brute_force
from tests.building import NAN, at, read_text_output
from tests.comparing import assert_rows, collect_column, collect_rows


def test_critical_memory_event_reports_first_top_process_on_tie(table):
    memory_usage = [("broken", NAN), (None, 12.25), ("second", 12.25), ("small", 1.0)]
    processes = [None] + [
        {"name": name, "memory_percent": memory_pct}
        for name, memory_pct in memory_usage
    ]
    readings_df = table(
        "host_readings",
        [
            {"mem_pct": 90.4, "processes": processes},
            {"mem_pct": 91.0},
            {"mem_pct": 90.0},
        ],
    )
    assert collect_column(
        events.memory_events(readings_df), "message", "reading_id"
    ) == [
        "Memory critical: 90.4% used. Top process: unknown (12.2%)",
        "Memory critical: 91.0% used.",
        "Memory warning: 90.0% used",
    ]


def test_health_cycle_applies_rules_and_is_idempotent(table, dest):
    services = [
        {"service": "cron", "probe_rc": 3, "restart_rc": 0},
        {"service": "docker", "probe_rc": 3},
    ]
    readings_df = table(
        "host_readings", [{"disk_pct": 11.0, "mem_pct": NAN, "services": services}]
    )
    rules = HealthRules(disk_warn=10, services=["cron"])
    events.run_health_cycle(readings_df, dest, rules)
    assert_rows(
        events.run_health_cycle(readings_df, dest, rules).select(
            "check_name", "level", "action"
        ),
        [
            ("disk", "warning", "none — monitoring"),
            ("service", "critical", "restarted cron successfully"),
            ("elasticsearch", "critical", "check if container is running"),
        ],
    )


def test_shift_check_applies_thresholds_to_integer_percentages(table):
    mem_used_values = (754, 755, 904, 905, 906)
    readings = [
        {"host": str(n), "mem_used": n, "mem_total": 1000, "disk_pct": 70.1}
        for n in mem_used_values
    ]
    checks_df = shift.host_checks(table("host_readings", readings))
    assert collect_column(checks_df.filter("item = 'memory'"), "verdict", "host") == [
        "PASS",
        "WARN",
        "WARN",
        "WARN",
        "FAIL",
    ]
    assert_rows(
        checks_df.filter("item = 'disk'").select("verdict", "figure").distinct(),
        [("WARN", 71.0)],
    )


def test_shift_report_has_ordered_sections_remediation_hints_and_breach_counts(
    table, tmp_path
):
    readings_df = table(
        "host_readings", [{"disk_pct": 50.0}, {"disk_pct": 99.0, "ts": at(hours=2)}]
    )
    access_logs_df = table(
        "access_logs", [{"is_error": True}, {}, {}, {"ingest_ts": at(hours=2)}]
    )
    shift.run_shift_check(
        readings_df,
        table("raw_logs", [{}]),
        access_logs_df,
        str(tmp_path),
        as_of=at(hours=1),
    )
    lines = read_text_output(tmp_path / "shift_report").splitlines()
    headings = ["Resources", "Services", "Containers", "Cluster", "Availability"]
    assert [line for line in lines if line.startswith("==")] == [
        f"== {heading} ==" for heading in headings
    ]
    assert lines[0] == "Shift check, Monday 02 March 2026, 01:00:00 UTC"
    assert lines[2] == "[PASS] web-1: disk is 50% full"
    assert (
        "[FAIL] web-1: docker is not running; run: sudo systemctl restart docker"
        in lines
    )
    assert (
        "[FAIL] web-1: kibana is not running; run: docker compose up -d kibana" in lines
    )
    assert "[PASS] fleet: 4 documents are indexed" in lines
    assert "66.66%, below the target of 99%: 1 errors in 3 requests" in lines[-1]


def test_container_becomes_unhealthy_on_fifth_consecutive_failure(table):
    probes = [
        {"ts": at(minutes=n), "exit_code": code}
        for n, code in enumerate([1, 0, 1, 1, 1, 1, 1, 0])
    ]
    states = collect_column(
        history.container_health_states(table("container_probes", probes)),
        "state",
        "probe_id",
    )
    assert states == ["starting", *["healthy"] * 5, "unhealthy", "healthy"]


def test_host_state_merge_handles_out_of_order_and_replayed_batches(spark, table, dest):
    newer_batch = [
        {"reading_id": 1, "host": "a", "ts": at(hours=2)},
        {"reading_id": 2, "host": "b", "disk_pct": 5.0},
    ]
    older_batch = [
        {"reading_id": 3, "host": "a", "ts": at(hours=1), "disk_pct": 9.0},
        {"reading_id": 4, "host": "c"},
    ]
    for batch in (newer_batch, older_batch, older_batch):
        state.merge_readings(table("host_readings", batch), dest)
    snapshot_df = read_snapshot(
        spark, dest, state.STATE_TABLE, "host string, reading_id long, disk_pct double"
    )
    assert_rows(snapshot_df, [("a", 1, None), ("b", 2, 5.0), ("c", 4, None)])


def test_clusters_are_compact_and_hosts_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    readings_df = load_table(spark, data_dir, "host_readings")
    non_null_rows = collect_rows(
        readings_df.select("host", "disk_pct", "mem_pct", "reading_id")
        .dropna()
        .distinct()
    )
    finite_rows = [row for row in non_null_rows if math.isfinite(row[1] + row[2])]

    def compute_centroid(rows):
        return fmean(row[1] for row in rows), fmean(row[2] for row in rows)

    result = capacity.behaviour_groups(readings_df).toArrow()
    profiles = [
        (host, *compute_centroid(host_rows))
        for host, host_rows in brute_force.group_by_key(
            finite_rows, lambda row: row[0]
        ).items()
    ]
    assert_rows(result.select([0, 1, 2]), profiles)

    hosts = collect_rows(result)
    centroids = {
        group_id: compute_centroid(members)
        for group_id, members in brute_force.group_by_key(
            hosts, lambda row: row[3]
        ).items()
    }
    assert len(centroids) == 4
    for _, disk, memory, group_id, distance in hosts:
        assert distance == pytest.approx(
            math.dist((disk, memory), centroids[group_id]), abs=1e-9
        )
        assert (
            distance
            <= min(
                math.dist((disk, memory), centroid) for centroid in centroids.values()
            )
            + 0.1
        )
    global_centroid = compute_centroid(hosts)
    assert (
        sum(row[4] ** 2 for row in hosts)
        < sum(math.dist(row[1:3], global_centroid) ** 2 for row in hosts) / 2
    )


@pytest.mark.parametrize("profiles", [1, 3, 4])
def test_few_distinct_profiles_form_one_cluster_each(table, profiles):
    readings = [
        {"host": str(n), "disk_pct": float(min(n, profiles - 1)), "mem_pct": 1.0}
        for n in range(40)
    ]
    clusters_df = capacity.behaviour_groups(table("host_readings", readings))
    assert (
        collect_column(
            clusters_df.select("group_id", "distance").distinct(), "distance"
        )
        == [0.0] * profiles
    )


def test_upsert_host_state_merges_batch_with_unchanged_row_count(table, dest):
    reading_a = {"reading_id": 1, "host": "a"}
    reading_b = {"reading_id": 2, "host": "b"}
    state.upsert_host_state(table("host_readings", [reading_a, reading_a]), dest)
    assert collect_column(
        state.upsert_host_state(table("host_readings", [reading_a, reading_b]), dest),
        "host",
        "host",
    ) == [*"ab"]


def test_top_processes_breaks_ties_by_position_and_skips_nan_and_null(table):
    processes = [
        {"pid": pid, "memory_percent": memory_pct}
        for pid, memory_pct in [(1, NAN), (9, 40.0), (2, 40.0), (3, 39.9)]
    ]
    readings = [{"reading_id": 1, "processes": processes}] * 2 + [
        {"processes": [{"pid": 5}]},
        {"processes": []},
    ]
    assert_rows(
        capacity.top_processes(table("host_readings", readings)).select(
            "reading_id", "pid"
        ),
        [(1, 9)],
    )


def test_container_outage_requires_five_consecutive_failures_including_timeouts(table):
    durations = [9, 9, 9, 9, 5, 5.1, 9, 9, 9, 9, 1, 9, 9, 9, 9, 9]
    probes = [
        {"ts": at(minutes=n), "exit_code": 0, "duration_s": float(duration)}
        for n, duration in enumerate(durations)
    ]
    outages_df = history.container_outages(table("container_probes", probes)).drop(
        "host", "container"
    )
    assert_rows(
        outages_df,
        [(6, at(minutes=5), at(minutes=10), 5), (12, at(minutes=11), None, 5)],
    )


def test_service_reliability_excludes_unresolved_outages_from_recovery_time(table):
    probes = [
        ("a", 0, 3, 1),
        ("a", 1, 3, 0),
        ("a", 3, 0, None),
        ("b", 0, 3, 1),
        ("b", 1, 0, None),
        ("b", 2, 3, None),
    ]
    readings = [
        {
            "host": host,
            "ts": at(minutes=n),
            "services": [
                {"service": "docker", "probe_rc": probe_rc, "restart_rc": restart_rc}
            ],
        }
        for host, n, probe_rc, restart_rc in probes
    ]
    fleet_df = table(
        "fleet_hosts", [{"host": host, "host_group": "web"} for host in "ab"]
    )
    reliability_df = history.service_reliability(
        table("host_readings", readings), fleet_df
    )
    assert_rows(reliability_df, [("web", "docker", 3, 2, 1, 120.0, 180.0, 33.33)])
