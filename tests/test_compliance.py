"""Tests for compliance policy audits."""

import json

import pytest
from pyspark.sql import functions as F

from opsglass.plans.compliance import audits, findings
from opsglass.plans.compliance.policy import BASELINE, Policy, SettingRule
from opsglass.sources.tables import load_table
from tests.building import at, read_text_output
from tests.comparing import assert_rows, collect_column, collect_rows


def test_policy_file_replaces_default_rules(spark, table, tmp_path, dest):
    rules = {
        "required_packages": ["vim"],
        "files": [
            {"path": "/srv", "owner": "app"},
            {"path": "/opt", "mode": "0700", "optional": True},
        ],
        "settings": [
            {"name": "retries", "at_most": 3},
            {"name": "zone", "equals": "UTC"},
        ],
    }
    (tmp_path / "policy.json").write_text(json.dumps(rules))
    facts = {
        "files": [{"path": "/srv", "owner": "root"}, {"path": "/srv", "owner": "app"}],
        "settings": [{"name": "retries", "value": "4"}],
    }
    hosts_df = table(
        "fleet_hosts", [{"host": "up", "gathered_ts": at(), **facts}, {"host": "down"}]
    )
    findings_df = audits.audit_baseline(
        hosts_df, dest, Policy.parse(str(tmp_path / "policy.json"))
    )
    assert_rows(
        findings_df.select("item", "problem"),
        [("vim", "missing"), ("retries", "differs"), ("zone", "missing")],
    )
    assert collect_column(spark.read.parquet(f"{dest}/unreachable_hosts"), "host") == [
        "down"
    ]


def test_setting_rule_requires_exactly_one_constraint():
    with pytest.raises(ValueError, match="either equals or at_most"):
        SettingRule("retries")


def test_combining_policies_deduplicates_rules():
    assert BASELINE + BASELINE == BASELINE


def test_compliance_report_formats_host_summaries(table, tmp_path):
    facts = {
        "gathered_ts": at(hours=9),
        "os": "Testix 1",
        "kernel": "6.1",
        "uptime_s": 90_120,
    }
    audits.report_compliance(
        table("fleet_hosts", [{"host": "b"}, {"host": "a", **facts}]),
        str(tmp_path),
        Policy(),
    )
    compliant_section, unreachable_section = (
        read_text_output(tmp_path / "compliance_report").strip().split("\n\n")
    )
    assert compliant_section.splitlines() == [
        "Host: a",
        "Date: Monday 02 March 2026, 09:00:00",
        "OS: Testix 1",
        "Kernel: 6.1",
        "Uptime: 1 d 1 h 2 min",
        "Findings: 0",
        "Status: compliant",
    ]
    assert unreachable_section.endswith("Findings: unknown\nStatus: unreachable")


def test_package_plan_is_idempotent(spark, odd_dir, dest):
    plan_df = audits.plan_package_changes(
        load_table(spark, odd_dir, "fleet_hosts"), f"{dest}/first"
    )
    packages_df = spark.read.parquet(f"{dest}/first/host_packages")
    hosts_df = packages_df.groupBy("host").agg(
        F.collect_list("package").alias("packages"), F.lit(at()).alias("gathered_ts")
    )
    expected = [
        (host, [], [], False, package_count)
        for host, package_count in collect_rows(
            plan_df.select("host", "packages_after")
        )
    ]
    assert_rows(audits.plan_package_changes(hosts_df, f"{dest}/second"), expected)


def test_setting_drift_allows_value_at_limit_and_excludes_unreachable_hosts(table):
    policy = Policy(settings=(SettingRule("age", at_most=3600),))
    hosts = [
        {
            "host": value,
            "host_group": "web",
            "gathered_ts": at(),
            "settings": [{"name": "age", "value": value}],
        }
        for value in ("3600", "3601", "soon")
    ]
    fleet_df = table("fleet_hosts", [*hosts, {"host": "down", "host_group": "web"}])
    expected = [(value, "age", "at most 3600", [value]) for value in ("3601", "soon")]
    assert_rows(findings.setting_drift_detail(fleet_df, policy), expected)
    [(group, *_, drifted_count, host_count, drift_pct)] = findings.drift_by_rule(
        fleet_df, policy
    ).collect()
    assert (group, drifted_count, host_count, drift_pct) == ("web", 2, 3, 66.67)
