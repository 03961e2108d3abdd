"""Traffic dashboard aggregations and search over stored requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_round
from opsglass.operators.filters import Range, Term
from opsglass.operators.ranking import share_of_total
from opsglass.operators.reuse import materialize
from opsglass.plans.traffic.slo import request_count_aggs, summed_count_aggs


def requests_by(access_logs: DataFrame, field: str) -> DataFrame:
    """Return the request count and share for each value of `field`, including null."""
    counts = access_logs.groupBy(field).agg(F.count("*").alias("requests"))
    return share_of_total(counts, "requests", "share_pct")


def error_count(access_logs: DataFrame) -> DataFrame:
    """Return one row with the count and share of failed requests."""
    errors = F.count_if("is_error")
    return access_logs.agg(
        errors.alias("requests"), pct_round(errors, F.count("*")).alias("share_pct")
    )


def panel_counts(access_logs: DataFrame) -> DataFrame:
    """Count requests and errors by `status`, by `endpoint` and overall (the `errors` panel) in one scan."""
    base_counts = access_logs.groupBy("status", "endpoint").agg(*request_count_aggs())
    panel = F.when(F.grouping("status") == 0, "status").when(
        F.grouping("endpoint") == 0, "endpoint"
    )
    grouped = base_counts.groupingSets(
        [["status"], ["endpoint"], []], "status", "endpoint"
    )
    return grouped.agg(panel.otherwise("errors").alias("panel"), *summed_count_aggs())


def traffic_dashboard(access_logs: DataFrame) -> DataFrame:
    """Return the `status`, `endpoint` and `errors` panels in one DataFrame."""
    counts = materialize(panel_counts(access_logs))
    is_overall = F.col("panel") == "errors"
    overall = counts.filter(is_overall)
    errors_panel = overall.agg(
        F.lit("errors").alias("panel"), F.zeroifnull(F.sum("errors")).alias("requests")
    )
    bucket = F.coalesce("endpoint", F.col("status").cast("string")).alias("bucket")
    share = pct_round(F.col("requests"), overall.agg(F.sum("requests")).scalar()).alias(
        "share_pct"
    )
    panels = counts.filter(~is_overall).unionByName(
        errors_panel, allowMissingColumns=True
    )
    return panels.select("panel", bucket, "requests", share)


def search_requests(
    access_logs: DataFrame, terms: Sequence[Term] = (), ranges: Sequence[Range] = ()
) -> DataFrame:
    """Return the requests that satisfy all exact-match terms and range filters."""
    for condition in (*terms, *ranges):
        access_logs = condition.apply(access_logs)
    return access_logs
