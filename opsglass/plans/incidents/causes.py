"""Root cause ranking for availability SLO breaches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_round
from opsglass.functions.times import HOUR, floor_time, shift_time
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import with_running_total, with_session
from opsglass.plans.health.rules import (
    CRITICAL,
    DEFAULT_RULES,
    HealthRules,
    cluster_level,
)
from opsglass.plans.incidents.impact import is_wrong_method, with_allowed_methods
from opsglass.plans.logs.parsing import error_lines
from opsglass.plans.traffic.slo import (
    TARGET_PCT,
    availability,
    error_rate_pct,
    request_count_aggs,
    summed_count_aggs,
    drop_null_timestamps,
)

# Requests are joined to their host's symptoms within tumbling windows of this size.
_SYMPTOM_WINDOW = timedelta(minutes=5)
NO_CLEAR_CAUSE = "no clear cause"


def breach_hours(access_logs: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Return the hours with availability below the target, each with its breach's time range and totals.

    Consecutive hours form one breach. There is at most one row per hour, regardless of traffic volume.
    """
    hours = availability(
        drop_null_timestamps(access_logs),
        [floor_time("ts", HOUR).alias("hour")],
        target,
    )
    hours = materialize(hours.filter(F.col("verdict") == "FAIL"))
    breach_window = Window.partitionBy("breach_start")
    return with_session(hours, [], "hour", HOUR, "hour", "breach_start").select(
        "hour",
        "breach_start",
        shift_time(F.max("hour").over(breach_window), HOUR).alias("breach_end"),
        F.sum("requests").over(breach_window).alias("breach_requests"),
        F.sum("errors").over(breach_window).alias("breach_errors"),
    )


def _cause_struct(dimension: str, value: Column) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), value.alias("cause"))


def _host_symptoms(
    raw_logs: DataFrame, host_readings: DataFrame, rules: HealthRules
) -> DataFrame:
    """Return the distinct symptoms per host and time window, derived from readings and error logs."""
    levels = {
        "disk critical": rules.disk_level(F.col("disk_pct")),
        "memory critical": rules.memory_level(F.col("mem_pct")),
        "search cluster critical": cluster_level(),
    }
    resource_causes = F.array(
        *[
            _cause_struct("resource", F.when(level == CRITICAL, name))
            for name, level in levels.items()
        ]
    )
    service_causes = F.transform(
        rules.probed_services(),
        lambda entry: _cause_struct(
            "service_down", F.when(entry["probe_rc"] != 0, entry["service"])
        ),
    )
    reading_symptoms = host_readings.select(
        "host", "ts", F.inline(F.concat(resource_causes, service_causes))
    )
    log_symptoms = error_lines(raw_logs).select(
        "host",
        F.col("ingest_ts").alias("ts"),
        F.inline(F.array(_cause_struct("logged_error", F.col("origin")))),
    )
    return (
        reading_symptoms.unionByName(log_symptoms)
        .filter(F.col("cause").isNotNull())
        .select(
            "host",
            floor_time("ts", _SYMPTOM_WINDOW).alias("slot"),
            "dimension",
            "cause",
        )
        .distinct()
    )


def rank_root_causes(
    access_logs: DataFrame,
    raw_logs: DataFrame,
    host_readings: DataFrame,
    endpoint_rules: DataFrame,
    target: float = TARGET_PCT,
    clear_score: float = 0.1,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank the candidate root causes of each breach, most likely first.

    A candidate is a subset of the breach's requests: those for one client, method, endpoint or host,
    one client's requests with disallowed methods, or those served by a host under resource pressure,
    with a service down or with error logs from a given program. It is ranked if its error rate is
    100% or exceeds the breach's overall rate. `score` is the F1 score: the harmonic mean of the
    fraction of errors the candidate covers (recall) and its own error rate (precision), so a gateway
    does not rank highly on traffic volume alone.

    A candidate is `clear` if it has more than one error and scores at least `clear_score`; these rank first.
    A breach with no clear candidate gets a `NO_CLEAR_CAUSE` placeholder as its top-ranked row.
    """
    hours = materialize(breach_hours(access_logs, target))
    breach_cols = [name for name in hours.columns if name != "hour"]

    def join_breach_hours(df: DataFrame, ts_col: str, how: str) -> DataFrame:
        return lookup_join(
            df.withColumn("hour", floor_time(ts_col, HOUR)), hours, ["hour"], how
        )

    requests = access_logs.select("ts", "host", "ip", "method", "endpoint", "is_error")
    requests = join_breach_hours(requests, "ts", "inner")
    request_attributes = F.array(
        _cause_struct("client", F.col("ip")),
        _cause_struct("method", F.col("method")),
        _cause_struct("endpoint", F.col("endpoint")),
        _cause_struct("host", F.col("host")),
        _cause_struct("wrong_method", F.when(is_wrong_method(), F.col("ip"))),
    )
    counts_by_attribute = (
        with_allowed_methods(requests, endpoint_rules)
        .select(*breach_cols, "is_error", F.inline(request_attributes))
        .filter(F.col("cause").isNotNull())
        .groupBy(*breach_cols, "dimension", "cause")
        .agg(*request_count_aggs())
    )
    symptoms = _host_symptoms(
        join_breach_hours(raw_logs, "ingest_ts", "left_semi"),
        join_breach_hours(host_readings, "ts", "left_semi"),
        rules,
    )
    counts_by_symptom = (
        requests.groupBy(
            *breach_cols, "host", floor_time("ts", _SYMPTOM_WINDOW).alias("slot")
        )
        .agg(*request_count_aggs())
        .join(symptoms, ["host", "slot"])
        .groupBy(*breach_cols, "dimension", "cause")
        .agg(*summed_count_aggs())
    )
    return _rank_causes(
        counts_by_attribute.unionByName(counts_by_symptom),
        hours.drop("hour"),
        clear_score,
    )


def _rank_causes(
    candidates: DataFrame, breaches: DataFrame, clear_score: float
) -> DataFrame:
    requests = F.col("requests")
    errors = F.col("errors")
    breach_errors = F.col("breach_errors")
    has_high_error_rate = (
        errors / requests > breach_errors / F.col("breach_requests")
    ) | (errors == requests)
    score = 2 * errors / (requests + breach_errors)
    scored = candidates.filter(has_high_error_rate).withColumns(
        {"score": score, "clear": (errors > 1) & (score >= clear_score)}
    )
    scored = materialize(scored)
    unexplained_breaches = breaches.distinct().join(
        scored.filter("clear"), "breach_start", "left_anti"
    )
    placeholder_cols = {
        "dimension": F.lit("none"),
        "cause": F.lit(NO_CLEAR_CAUSE),
        "clear": F.lit(False),
    }
    causes = scored.unionByName(
        unexplained_breaches.withColumns(placeholder_cols), allowMissingColumns=True
    )

    # An attack can produce millions of client candidates, so compute ranks in range buckets of the sort order.
    sort_keys = [~F.col("clear"), -F.col("score"), F.col("dimension")]
    causes = causes.withColumns({"standing": F.struct(*sort_keys), "one": F.lit(1)})
    range_bucket = F.struct(*sort_keys, F.substring("cause", 1, 6))
    ranked = with_running_total(
        causes, ["breach_start"], ["standing", "cause"], "one", "place", range_bucket
    )
    return ranked.select(
        "breach_start",
        "breach_end",
        "breach_errors",
        "place",
        "dimension",
        "cause",
        "requests",
        "errors",
        error_rate_pct().alias("error_rate_pct"),
        pct_round(errors, breach_errors).alias("covered_pct"),
        "score",
        "clear",
    )
