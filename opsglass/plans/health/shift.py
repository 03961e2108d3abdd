"""The start-of-shift check: one verdict per item, from every host's latest reading."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import any_match, literal_array
from opsglass.functions.numbers import is_finite, parse_decimal
from opsglass.functions.text import format_message, text_field
from opsglass.functions.times import format_time, timestamp_literal
from opsglass.operators.filters import range_filter
from opsglass.operators.ranking import total_count
from opsglass.plans.health.rules import DEFAULT_RULES, HealthRules, cluster_level
from opsglass.plans.health.state import get_latest_readings
from opsglass.plans.traffic.slo import (
    TARGET_PCT,
    availability_pct,
    request_count_aggs,
    slo_verdict,
)
from opsglass.sources.sinks import overwrite_table, overwrite_text

VERDICTS = PASS, WARN, FAIL = ("PASS", "WARN", "FAIL")
SECTIONS = ("resources", "services", "containers", "cluster", "availability")


def _build_check(
    section: str,
    item: str,
    verdict: Column,
    message: Column,
    metric: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(item).alias("item"),
        F.coalesce(verdict, F.lit(PASS)).alias("verdict"),
        F.lit(metric).cast("double").alias("figure"),
        message.alias("message"),
    )


def _resource_checks(rules: HealthRules) -> list[Column]:
    """Build the disk, memory and load checks. Disk and memory use whole percentages to match `df` and `free`."""

    def build_resource_check(
        item: str, metric: Column, verdict: Column, template: str
    ) -> Column:
        formatted = F.call_function("format_number", metric, F.lit("0.##"))
        message = F.when(metric.isNull(), f"{item} could not be read").otherwise(
            format_message(template, figure=formatted)
        )
        return _build_check("resources", item, verdict, message, metric)

    disk = F.when(is_finite(F.col("disk_pct")), F.ceil("disk_pct")).cast("double")
    memory = F.rint(F.try_divide(F.col("mem_used") * 100.0, F.col("mem_total")))
    load = parse_decimal(text_field(F.col("loadavg"), 1))
    return [
        build_resource_check(
            "disk", disk, rules.disk_level(disk, VERDICTS), "disk is {figure}% full"
        ),
        build_resource_check(
            "memory",
            memory,
            rules.memory_level(memory, VERDICTS),
            "memory is {figure}% used",
        ),
        build_resource_check("load", load, F.lit(PASS), "load average is {figure}"),
    ]


def _presence_check(
    section: str, name: str, field: str, expected: object, state: str, command: str
) -> Column:
    """Build a check that passes if the `section` array has an entry for `name` whose `field` equals `expected`."""
    name_field = section.removesuffix("s")
    is_up = any_match(
        F.col(section),
        lambda entry: (entry[name_field] == name) & (entry[field] == expected),
    )
    message = F.when(is_up, f"{name} is {state}").otherwise(
        f"{name} is not {state}; run: {command} {name}"
    )
    return _build_check(section, name, F.when(is_up, PASS).otherwise(FAIL), message)


def host_checks(readings: DataFrame, rules: HealthRules = DEFAULT_RULES) -> DataFrame:
    """Run the resource, service, container and cluster checks on each reading."""
    status = F.coalesce("cluster_status", F.lit("unreachable"))
    checks = [
        *_resource_checks(rules),
        *[
            _presence_check(
                "services", name, "probe_rc", 0, "running", "sudo systemctl restart"
            )
            for name in rules.services
        ],
        *[
            _presence_check(
                "containers",
                name,
                "health",
                "healthy",
                "healthy",
                "docker compose restart",
            )
            for name in rules.healthy_containers
        ],
        *[
            _presence_check(
                "containers", name, "running", True, "running", "docker compose up -d"
            )
            for name in rules.running_containers
        ],
        _build_check(
            "cluster",
            "cluster",
            cluster_level(VERDICTS),
            format_message("cluster is {status}", status=status),
        ),
    ]
    return readings.select("host", F.inline(F.array(*checks)))


def fleet_checks(
    raw_logs: DataFrame, access_logs: DataFrame, target: float = TARGET_PCT
) -> DataFrame:
    """Run the fleet-wide checks (null `host`): document count and, if there are requests, availability."""
    requests = F.col("requests")
    errors = F.col("errors")
    totals = access_logs.agg(*request_count_aggs()).withColumn(
        "documents", requests + total_count(raw_logs)
    )
    documents = F.col("documents")
    availability = availability_pct()
    verdict = slo_verdict(target)
    template_values = {
        "pct": availability.cast("decimal(5,2)"),
        "target": f"{target:g}",
    }
    pass_message = format_message(
        "availability is {pct}%, which meets the target of {target}%", **template_values
    )
    fail_message = format_message(
        "availability is {pct}%, below the target of {target}%: {errors} errors in {requests} requests;"
        " run the error check",
        errors=errors,
        requests=requests,
        **template_values,
    )
    checks = F.array(
        _build_check(
            "cluster",
            "documents",
            F.lit(PASS),
            format_message("{n} documents are indexed", n=documents),
            documents,
        ),
        _build_check(
            "availability",
            "availability",
            verdict,
            F.when(verdict == FAIL, fail_message).otherwise(pass_message),
            availability,
        ),
    )
    return totals.select(
        F.lit(None).cast("string").alias("host"), F.inline(checks)
    ).filter(F.col("figure").isNotNull())


def run_shift_check(
    host_readings: DataFrame,
    raw_logs: DataFrame,
    access_logs: DataFrame,
    dest: str,
    as_of: datetime | None = None,
    target: float = TARGET_PCT,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Run all host and fleet checks and write the verdicts as a table and a timestamped five-section report."""
    ingested_logs = [
        range_filter(df, "ingest_ts", lte=as_of) if as_of else df
        for df in (raw_logs, access_logs)
    ]
    checks = host_checks(
        get_latest_readings(host_readings.drop("processes"), as_of), rules
    )
    checks = overwrite_table(
        checks.unionByName(fleet_checks(*ingested_logs, target)), dest, "shift_checks"
    )
    overwrite_text(
        _format_report_lines(
            checks, timestamp_literal(as_of) if as_of else F.current_timestamp()
        ),
        dest,
        "shift_report",
    )
    return checks


def _format_report_lines(checks: DataFrame, checked_at: Column) -> DataFrame:
    sections = literal_array(SECTIONS)
    single_row_df = checks.sparkSession.range(1, numPartitions=1)
    headings = single_row_df.select(
        F.explode(literal_array([None, *SECTIONS])).alias("section")
    )
    title = format_message(
        "Shift check, {time} UTC", time=format_time(checked_at, "long")
    )
    heading = format_message("== {section} ==", section=F.initcap("section"))
    heading = F.when(F.col("section").isNull(), title).otherwise(heading)
    line = format_message(
        "[{verdict}] {host}: {message}",
        verdict=F.col("verdict"),
        host=F.coalesce("host", F.lit("fleet")),
        message=F.col("message"),
    )
    return (
        checks.withColumn("line", line)
        .unionByName(headings.withColumn("line", heading), allowMissingColumns=True)
        .orderBy(F.array_position(sections, F.col("section")), "host", "item")
        .select("line")
    )
