"""Audit jobs that write findings, the compliance report and the package remediation plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import literal_array
from opsglass.functions.numbers import int_div
from opsglass.functions.text import format_message
from opsglass.functions.times import format_time
from opsglass.plans.compliance.findings import (
    banned_packages,
    policy_violations,
    is_reachable,
    missing_packages,
    policy_findings,
)
from opsglass.plans.compliance.policy import BASELINE, FULL_POLICY, HARDENING, Policy
from opsglass.sources.sinks import overwrite_table, overwrite_text

HOST_REPORT_TEMPLATE = (
    "Host: {host}\nDate: {date}\nOS: {os}\nKernel: {kernel}\nUptime: {uptime}\n"
    "Findings: {findings}\nStatus: {status}\n"
)


def _run_audit(
    fleet_hosts: DataFrame, dest: str, table_name: str, policy: Policy
) -> DataFrame:
    unreachable_hosts = fleet_hosts.filter(~is_reachable()).select("host", "host_group")
    overwrite_table(unreachable_hosts, dest, "unreachable_hosts")
    return overwrite_table(policy_findings(fleet_hosts, policy), dest, table_name)


def audit_baseline(
    fleet_hosts: DataFrame, dest: str, policy: Policy = BASELINE
) -> DataFrame:
    """Write each host's baseline policy violations and the list of unreachable hosts."""
    return _run_audit(fleet_hosts, dest, "baseline_findings", policy)


def audit_hardening(
    fleet_hosts: DataFrame, dest: str, policy: Policy = HARDENING
) -> DataFrame:
    """Write each host's hardening policy violations and the list of unreachable hosts."""
    return _run_audit(fleet_hosts, dest, "hardening_findings", policy)


def report_compliance(
    fleet_hosts: DataFrame, dest: str, policy: Policy = FULL_POLICY
) -> DataFrame:
    """Write each host's system facts, finding count and status as a table and a text report.

    Unreachable hosts are neither compliant nor drifted, and have a null finding count.
    """
    finding_count = F.col("findings")
    uptime_s = F.col("uptime_s")
    status = (
        F.when(finding_count.isNull(), "unreachable")
        .when(finding_count == 0, "compliant")
        .otherwise("drifted")
    )
    hosts = fleet_hosts.withColumn(
        "findings",
        F.when(is_reachable(), F.size(policy_violations(policy))).cast("long"),
    )
    hosts = hosts.select(
        "host",
        "gathered_ts",
        "os",
        "kernel",
        "uptime_s",
        "findings",
        status.alias("status"),
    )
    hosts = overwrite_table(hosts, dest, "compliance")

    facts = {
        name: F.col(name) for name in ("host", "os", "kernel", "findings", "status")
    }
    facts["date"] = format_time("gathered_ts", "long")
    uptime_text = format_message(
        "{days} d {hours} h {minutes} min",
        days=int_div(uptime_s, 86400),
        hours=int_div(uptime_s % 86400, 3600),
        minutes=int_div(uptime_s % 3600, 60),
    )
    facts["uptime"] = F.when(uptime_s.isNotNull(), uptime_text)
    template_values = {
        name: F.coalesce(fact.cast("string"), F.lit("unknown"))
        for name, fact in facts.items()
    }
    overwrite_text(
        hosts.orderBy("host").select(
            format_message(HOST_REPORT_TEMPLATE, **template_values)
        ),
        dest,
        "compliance_report",
    )
    return hosts.drop("gathered_ts")


def plan_package_changes(
    fleet_hosts: DataFrame, dest: str, policy: Policy = FULL_POLICY
) -> DataFrame:
    """Return the packages to install and remove per reachable host, and write its target package list."""
    installed_packages = F.array_compact(F.coalesce("packages", literal_array([])))
    target_packages = F.array_except(
        F.array_union(installed_packages, literal_array(policy.required_packages)),
        literal_array(policy.banned_packages),
    )
    hosts = fleet_hosts.filter(is_reachable())
    overwrite_table(
        hosts.select("host", F.explode(target_packages).alias("package")),
        dest,
        "host_packages",
    )
    changes = hosts.withColumns(
        {"to_install": missing_packages(policy), "to_remove": banned_packages(policy)}
    )
    has_changes = F.size("to_install") + F.size("to_remove") > 0
    return changes.select(
        "host",
        "to_install",
        "to_remove",
        has_changes.alias("changed"),
        F.size(target_packages).alias("packages_after"),
    )
