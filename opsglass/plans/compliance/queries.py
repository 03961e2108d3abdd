"""Entry points that run the compliance analyses and jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsglass.plans.compliance import audits, findings
from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_table


def baseline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the baseline policy."""
    return audits.audit_baseline(
        load_table(spark, data_dir, "fleet_hosts"), new_temp_path(spark)
    )


def hardening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the security hardening policy."""
    return audits.audit_hardening(
        load_table(spark, data_dir, "fleet_hosts"), new_temp_path(spark)
    )


def compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's system facts and compliance status."""
    return audits.report_compliance(
        load_table(spark, data_dir, "fleet_hosts"), new_temp_path(spark)
    )


def package_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages to install and remove on each host."""
    return audits.plan_package_changes(
        load_table(spark, data_dir, "fleet_hosts"), new_temp_path(spark)
    )


def file_drift_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file attributes that differ from the policy."""
    return findings.file_drift_detail(load_table(spark, data_dir, "fleet_hosts"))


def setting_drift_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual values of drifted settings."""
    return findings.setting_drift_detail(load_table(spark, data_dir, "fleet_hosts"))


def policy_drift_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of hosts violating each rule, per host group."""
    return findings.drift_by_rule(load_table(spark, data_dir, "fleet_hosts"))
