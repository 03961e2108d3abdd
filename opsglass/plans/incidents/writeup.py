"""Markdown write-ups of availability incidents, from breach to recovery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.network import classify_ip
from opsglass.functions.numbers import pct_round
from opsglass.functions.text import format_message, null_if_empty
from opsglass.functions.times import HOUR, floor_time, format_time
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import episode_number
from opsglass.plans.traffic.slo import (
    TARGET_PCT,
    availability,
    availability_pct,
    summed_count_aggs,
    drop_null_timestamps,
    with_flow,
)
from opsglass.sources import folders
from opsglass.sources.sinks import overwrite_table, overwrite_text

WRITEUP_DIR = "writeups"
_STAGING_DIR = "_staged"
MAX_LISTED_ITEMS = 10
WRITEUP_TEMPLATE = """\
# Availability incident of {opened} UTC ({state})

## Summary

Availability was {pct}% against a target of {target}%: {errors} of {requests} requests failed.

## Timeline

- {opened} UTC: the first hour below the target begins.
- {worst} UTC: the worst hour begins, at {worst_pct}%.
- {ending}

## Error breakdown

{endpoints}

## Impact

{flows}

## Investigation findings

{internal_pct}% of the errors came from internal addresses. Most came from:

{sources}
"""


def write_up_incidents(
    access_logs: DataFrame,
    endpoint_rules: DataFrame,
    dest: str,
    target: float = TARGET_PCT,
) -> DataFrame:
    """Write one Markdown document per incident to `writeups`, overwriting any previous output.

    An hour below the target opens an incident, and the next hour above it closes the incident.
    """
    hour = floor_time("ts", HOUR).alias("hour")
    incident_hours = materialize(
        _incident_hours(
            availability(drop_null_timestamps(access_logs), [hour], target), target
        )
    )
    errors = access_logs.filter("is_error").groupBy(hour, "endpoint", "ip").count()
    errors = with_flow(
        lookup_join(errors, incident_hours.select("hour", "opened_at"), ["hour"]),
        endpoint_rules,
        fallback=None,
    )
    worst_hour = F.min(F.struct("availability_pct", "hour")).alias("worst")
    incidents = (
        incident_hours.groupBy("opened_at", "closed_at")
        .agg(*summed_count_aggs(), worst_hour)
        .withColumn("availability_pct", availability_pct())
        .join(_error_breakdowns(errors), "opened_at")
    )

    def format_entries(col_name: str) -> Column:
        return F.transform(
            col_name,
            lambda entry: F.concat(entry["value"], F.lit(": "), entry["count"]),
        )

    breakdown_cols = {
        "endpoint_lines": format_entries("endpoint"),
        "source_lines": format_entries("ip"),
        "impact_lines": format_entries("flow"),
    }
    summary_cols = ["opened_at", "closed_at", "requests", "errors", "availability_pct"]
    writeups = incidents.withColumns(
        {**breakdown_cols, "document": _render_writeup(target)}
    ).select(*summary_cols, *breakdown_cols, "document")
    stored = overwrite_table(writeups, dest, "incident_writeups")

    opened_hour = F.substring(format_time("opened_at", "iso"), 1, len("yyyy-MM-ddTHH"))
    documents = stored.select(
        format_message(
            "{stamp}-{state}.md", stamp=opened_hour, state=_incident_state()
        ).alias("file"),
        "document",
    )
    overwrite_text(documents.select("file").orderBy("file"), dest, WRITEUP_DIR)
    _write_documents(documents, folders.join_path(dest, WRITEUP_DIR))
    return stored


def _write_documents(documents: DataFrame, folder: str) -> None:
    """Write each `document` from the executors, then rename Spark's auto-named part file to its `file` value."""
    spark = documents.sparkSession
    # Strip the trailing newline because the text writer appends its own.
    trimmed = documents.withColumn(
        "document", F.regexp_replace("document", r"\n\z", "")
    )
    overwrite_text(trimmed, folder, _STAGING_DIR, partition_by=["file"])
    for part_path in folders.matching(
        spark, folders.join_path(folder, _STAGING_DIR, "file=*", "part-*")
    ):
        folders.rename(
            spark,
            part_path,
            folders.join_path(folder, part_path.split("/")[-2].removeprefix("file=")),
        )


def _incident_hours(hourly_availability: DataFrame, target: float) -> DataFrame:
    """Return each incident's hours in the range [`opened_at`, `closed_at`), with at most one row per hour."""
    hour = F.col("hour")
    episode_window = Window.partitionBy("episode")
    is_breached = F.col("availability_pct") < target
    is_recovered = F.col("availability_pct") > target
    return (
        hourly_availability.withColumn(
            "episode", episode_number(is_recovered, Window.orderBy(hour))
        )
        .withColumn("opened_at", F.min(F.when(is_breached, hour)).over(episode_window))
        .withColumn("closed_at", F.max(F.when(is_recovered, hour)).over(episode_window))
        .filter((hour >= F.col("opened_at")) & ~is_recovered)
    )


def _error_breakdowns(errors: DataFrame) -> DataFrame:
    """Collect each incident's error counts by `endpoint`, `ip`, `flow` and `network` into arrays, highest first."""
    dimensions = ["endpoint", "ip", "flow", "network"]
    counts = materialize(
        errors.withColumn("network", classify_ip(F.col("ip")))
        .unpivot(["opened_at", "count"], dimensions, "kind", "value")
        .groupBy("opened_at", "kind", "value")
        .agg(F.sum("count").alias("count"))
    )
    is_ranked = F.col("kind").isin("endpoint", "ip") & F.col("value").isNotNull()
    rank = F.row_number().over(
        Window.partitionBy("opened_at", "kind").orderBy(F.desc("count"), "value")
    )
    top_counts = (
        counts.filter(is_ranked)
        .withColumn("place", rank)
        .filter(F.col("place") <= MAX_LISTED_ITEMS)
        .drop("place")
    )
    entry = F.when(
        F.col("value").isNotNull(), F.struct(-F.col("count"), "value", "count")
    )
    breakdown_aggs = [
        F.sort_array(F.collect_list(F.when(F.col("kind") == dim, entry))).alias(dim)
        for dim in dimensions
    ]
    return (
        top_counts.unionByName(counts.filter(~is_ranked))
        .groupBy("opened_at")
        .agg(*breakdown_aggs)
    )


def _incident_state() -> Column:
    return F.when(F.col("closed_at").isNull(), "open").otherwise("resolved")


def _render_writeup(target: float) -> Column:
    def render_bullet_list(col_name: str) -> Column:
        def render_bullet(entry: Column) -> Column:
            # Values are untrusted input, so replace characters that could end the line or the Markdown code span.
            value = F.regexp_replace(entry["value"], r"[`\p{Cc}\p{Zl}\p{Zp}]", "?")
            network = F.coalesce(
                F.lower(classify_ip(entry["value"])), F.lit("no IPv4 address")
            )
            note = (
                F.concat(F.lit(" ("), network, F.lit(")")) if col_name == "ip" else ""
            )
            return format_message(
                "- ` {value} `: {count}{note}",
                value=value,
                count=entry["count"],
                note=note,
            )

        return F.coalesce(
            null_if_empty(F.array_join(F.transform(col_name, render_bullet), "\n")),
            F.lit("None known."),
        )

    internal_errors = F.get(
        F.filter("network", lambda entry: entry["value"] == "Internal"), 0
    )["count"]
    recovery_text = F.concat(
        format_time("closed_at", "report"),
        F.lit(" UTC: the first hour above the target begins."),
    )
    return format_message(
        WRITEUP_TEMPLATE,
        opened=format_time("opened_at", "report"),
        state=_incident_state(),
        pct=F.col("availability_pct").cast("decimal(5,2)"),
        target=f"{target:g}",
        errors=F.col("errors"),
        requests=F.col("requests"),
        worst=format_time("worst.hour", "report"),
        worst_pct=F.col("worst.availability_pct").cast("decimal(5,2)"),
        ending=F.coalesce(recovery_text, F.lit("The incident is still open.")),
        endpoints=render_bullet_list("endpoint"),
        flows=render_bullet_list("flow"),
        internal_pct=pct_round(F.zeroifnull(internal_errors), F.col("errors")).cast(
            "decimal(5,2)"
        ),
        sources=render_bullet_list("ip"),
    )
