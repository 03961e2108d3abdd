"""Detect configuration drift by comparing host facts with a policy.

Facts are stored in array columns on each host's row and the policy is a literal, so every check is
a scan of the inventory with no join or shuffle.
"""

import operator
from collections.abc import Callable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import any_match, find_first_entry, holds, literal_array
from opsglass.functions.numbers import pct_round
from opsglass.plans.compliance.policy import FULL_POLICY, Policy

FILE_ATTRIBUTES = ("kind", "mode", "owner", "grp")


def is_reachable() -> Column:
    """Return whether facts could be gathered from a host."""
    return F.col("gathered_ts").isNotNull()


def _file_rules(policy: Policy) -> Column:
    entry_type = "struct<path: string, kind: string, mode: string, owner: string, grp: string, optional: boolean>"
    return literal_array([asdict(rule) for rule in policy.files], entry_type)


def _setting_rules(policy: Policy) -> Column:
    entry_type = "struct<name: string, equals: string, at_most: long>"
    return literal_array([asdict(rule) for rule in policy.settings], entry_type)


def _finding(area: str, item: Column, problem: Column) -> Column:
    return F.struct(
        F.lit(area).alias("area"), item.alias("item"), problem.alias("problem")
    )


def _violation_type(
    array_col: str,
    key_field: str,
    item: Column,
    is_compliant: Callable[[Column], Column],
    optional: Column | bool = False,
) -> Column:
    """Return `differs` or `missing`, or null if any matching entry complies or an optional item is absent."""
    return (
        F.when(
            any_match(
                F.col(array_col),
                lambda entry: (entry[key_field] == item) & is_compliant(entry),
            ),
            None,
        )
        .when(holds(F.col(array_col)[key_field], item), "differs")
        .when(~F.lit(optional), "missing")
    )


def missing_packages(policy: Policy) -> Column:
    """Return a sorted array of required packages missing from a host."""
    required = literal_array(sorted(set(policy.required_packages)))
    return F.filter(required, lambda name: ~holds(F.col("packages"), name))


def banned_packages(policy: Policy) -> Column:
    """Return a sorted array of banned packages installed on a host."""
    banned = literal_array(sorted(set(policy.banned_packages)))
    return F.filter(banned, lambda name: holds(F.col("packages"), name))


def _service_drift(name: Column) -> Column:
    problem = _violation_type(
        "services", "service", name, lambda entry: entry["active"] & entry["enabled"]
    )
    return _finding("service", name, problem)


def _file_drift(rule: Column) -> Column:
    def is_compliant(entry: Column) -> Column:
        return reduce(
            operator.and_,
            (
                rule[name].isNull() | (entry[name] == rule[name])
                for name in FILE_ATTRIBUTES
            ),
        )

    return _finding(
        "file",
        rule["path"],
        _violation_type("files", "path", rule["path"], is_compliant, rule["optional"]),
    )


def _setting_drift(rule: Column) -> Column:
    def is_compliant(entry: Column) -> Column:
        numeric_value = F.when(
            entry["value"].rlike(r"\A[0-9]+\z"), entry["value"]
        ).try_cast("long")
        return (entry["value"] == rule["equals"]) | (numeric_value <= rule["at_most"])

    return _finding(
        "setting",
        rule["name"],
        _violation_type("settings", "name", rule["name"], is_compliant),
    )


def policy_violations(policy: Policy) -> Column:
    """Return a host's findings as an array of structs with `area`, `item` and `problem` fields."""
    check_results = F.concat(
        F.transform(
            missing_packages(policy),
            lambda name: _finding("package", name, F.lit("missing")),
        ),
        F.transform(
            banned_packages(policy),
            lambda name: _finding("package", name, F.lit("banned")),
        ),
        F.transform(literal_array(policy.services), _service_drift),
        F.transform(_file_rules(policy), _file_drift),
        F.transform(_setting_rules(policy), _setting_drift),
    )
    return F.filter(check_results, lambda finding: finding["problem"].isNotNull())


def policy_findings(fleet_hosts: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """Return one row per reachable host and violated rule."""
    return fleet_hosts.filter(is_reachable()).select(
        "host", F.inline(policy_violations(policy))
    )


def file_drift_detail(
    fleet_hosts: DataFrame, policy: Policy = FULL_POLICY
) -> DataFrame:
    """Return the expected and actual value of each file attribute that violates the policy."""
    rule, file_entry = F.col("rule"), F.col("found")

    def compare_attribute(
        attribute: str, expected: Column, actual: Column, should_check: Column
    ) -> Column:
        mismatch = F.struct(
            F.lit(attribute).alias("attribute"),
            expected.alias("expected"),
            actual.alias("actual"),
        )
        return F.when(
            should_check & expected.isNotNull() & ~expected.eqNullSafe(actual), mismatch
        )

    mismatches = F.array(
        compare_attribute(
            "exists",
            F.lit("true"),
            file_entry.isNotNull().cast("string"),
            ~rule["optional"],
        ),
        *[
            compare_attribute(
                name, rule[name], file_entry[name], file_entry.isNotNull()
            )
            for name in FILE_ATTRIBUTES
        ],
    )
    return (
        fleet_hosts.filter(is_reachable())
        .withColumn("rule", F.explode(_file_rules(policy)))
        .withColumn("found", find_first_entry(F.col("files"), "path", rule["path"]))
        .select("host", "rule.path", F.inline(F.array_compact(mismatches)))
    )


def setting_drift_detail(
    fleet_hosts: DataFrame, policy: Policy = FULL_POLICY
) -> DataFrame:
    """Return the expected and actual values of each setting that violates the policy."""
    rule = F.col("rule")
    expected = F.coalesce(
        rule["equals"], F.concat(F.lit("at most "), rule["at_most"].cast("string"))
    )
    setting_values = F.filter("settings", lambda entry: entry["name"] == rule["name"])[
        "value"
    ]
    actual = F.array_sort(
        F.array_distinct(F.coalesce(F.array_compact(setting_values), literal_array([])))
    )
    return (
        fleet_hosts.filter(is_reachable())
        .withColumn("rule", F.explode(_setting_rules(policy)))
        .filter(_setting_drift(rule)["problem"].isNotNull())
        .select(
            "host",
            rule["name"].alias("setting"),
            expected.alias("expected"),
            actual.alias("actual"),
        )
    )


def drift_by_rule(fleet_hosts: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """Return the count and percentage of reachable hosts violating each rule, per host group.

    A rule violated by most of a group suggests a problem with its image rather than individual hosts.
    """
    reachable_hosts = fleet_hosts.filter(is_reachable())
    group_sizes = reachable_hosts.groupBy(F.col("host_group").alias("sized_group")).agg(
        F.count("*").alias("group_hosts")
    )
    violation_counts = (
        reachable_hosts.select("host_group", F.inline(policy_violations(policy)))
        .groupBy("host_group", "area", "item")
        .agg(F.count("*").alias("hosts"))
    )
    joined = violation_counts.join(
        group_sizes, F.col("host_group").eqNullSafe(F.col("sized_group"))
    ).drop("sized_group")
    return joined.withColumn(
        "share_pct", pct_round(F.col("hosts"), F.col("group_hosts"))
    )
