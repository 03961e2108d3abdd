"""Command-line interface with one subcommand per job or analysis, plus `query` for the named queries."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsglass.catalog import QUERIES
from opsglass.options import add_option, to_option_flag, get_option_value
from opsglass.plans.banking import failure_model, failures, investigation, latency
from opsglass.plans.compliance import audits, findings
from opsglass.plans.health import capacity, events, history, shift, state
from opsglass.plans.incidents import causes, context, impact, origins, writeup
from opsglass.plans.logs import (
    classifier,
    indices,
    intake,
    quality,
    review,
    search,
    templates,
    triage,
)
from opsglass.plans.metrics import anomalies, counters, rules, storage, targets
from opsglass.plans.traffic import (
    accuracy,
    alerts,
    budget,
    dashboard,
    documents,
    forecast,
    rollup,
    sketches,
    slo,
)
from opsglass.plans.traffic.restore import restore_requests
from opsglass.plans.traffic.visits import visit_outcomes
from opsglass.session import build_session
from opsglass.sources.schemas import SCHEMAS
from opsglass.sources.tables import (
    InputError,
    read_stream,
    read_table,
    require_path,
    table_path,
)
from opsglass.streaming import (
    availability,
    errors,
    health,
    heartbeat,
    logs,
    metrics,
    requests,
)

COMMANDS: dict[str, Callable] = {
    "ingest-logs": indices.ingest_logs,
    "ingest-log-files": intake.ingest_files,
    "review-logs": review.review_stored_logs,
    "search-logs": search.search_lines,
    "view-logs": indices.read_data_view,
    "reindex-logs": indices.reindex_by_event_time,
    "expired-logs": indices.list_expired_logs,
    "count-log-files": indices.account_for_files,
    "clock-drift": quality.clock_drift,
    "triage": triage.triage_error_lines,
    "mine-templates": templates.mine_templates,
    "train-triage-model": classifier.train_triage_model,
    "score-log-lines": classifier.score_log_lines,
    "ingest-requests": documents.ingest_requests,
    "ingest-request-files": documents.ingest_request_files,
    "collapse-resends": documents.collapse_resends,
    "export-requests": documents.export_requests,
    "restore-requests": restore_requests,
    "visit-outcomes": visit_outcomes,
    "search-requests": dashboard.search_requests,
    "requests-by": dashboard.requests_by,
    "error-count": dashboard.error_count,
    "error-check": alerts.run_error_check,
    "availability": slo.availability_by_scope,
    "slo-dashboard": slo.slo_dashboard,
    "error-budget": budget.error_budget_burn,
    "burn-alerts": budget.burn_rate_alerts,
    "late-arrivals": accuracy.late_arrival_impact,
    "update-hourly-summary": rollup.update_hourly_summary,
    "summarize-latency": sketches.summarize_latency,
    "view-latency": sketches.latency_from_summaries,
    "summarize-clients": sketches.summarize_clients,
    "view-clients": sketches.clients_from_summaries,
    "heavy-clients": sketches.heavy_clients,
    "forecast-traffic": forecast.forecast_traffic,
    "report-incidents": impact.report_incidents,
    "write-up-incidents": writeup.write_up_incidents,
    "incident-impact": impact.incident_impact,
    "single-source-check": origins.single_source_check,
    "error-bursts": origins.error_bursts,
    "enrich-sources": origins.enrich_sources,
    "error-clusters": context.error_clusters,
    "root-causes": causes.rank_root_causes,
    "investigate-database": investigation.run_investigation,
    "find-retries": failures.failed_transaction_retries,
    "double-postings": failures.double_postings,
    "latency-baselines": latency.latency_baselines,
    "train-failure-model": failure_model.train_failure_model,
    "score-transactions": failure_model.score_transactions,
    "shift-check": shift.run_shift_check,
    "health-cycle": events.run_health_cycle,
    "container-states": history.container_health_states,
    "service-outages": history.service_outages,
    "level-changes": history.level_changes,
    "update-host-state": state.upsert_host_state,
    "silent-hosts": state.silent_hosts,
    "forecast-disks": capacity.disk_full_forecast,
    "group-hosts": capacity.behaviour_groups,
    "audit-baseline": audits.audit_baseline,
    "audit-hardening": audits.audit_hardening,
    "report-compliance": audits.report_compliance,
    "plan-packages": audits.plan_package_changes,
    "file-drift": findings.file_drift_detail,
    "ingest-scrapes": storage.ingest_scrapes,
    "downsample": storage.downsample,
    "target-liveness": targets.target_liveness,
    "scrape-gaps": targets.scrape_gaps,
    "counter-rates": counters.counter_rates,
    "histogram-quantiles": counters.histogram_quantiles,
    "detect-anomalies": anomalies.detect_anomalies,
    "metric-alerts": rules.rule_alerts,
    "stream-logs": logs.ingest_log_stream,
    "stream-log-files": logs.ingest_log_files,
    "stream-distinct-lines": logs.deduplicate_log_stream,
    "stream-requests": requests.ingest_request_stream,
    "stream-request-files": requests.ingest_request_file_stream,
    "stream-error-monitor": errors.monitor_errors,
    "stream-heartbeat": heartbeat.monitor_with_heartbeat,
    "view-heartbeat": heartbeat.heartbeat_reports,
    "stream-correlation": errors.correlate_errors,
    "stream-recovery": availability.watch_recovery,
    "view-recovery": availability.recovery_windows,
    "stream-incidents": availability.track_incidents,
    "view-incidents": availability.flow_incidents,
    "stream-health": health.monitor_health,
    "stream-metric-slots": metrics.keep_metric_slots,
    "view-metric-slots": metrics.metric_slots,
}

# Lookup tables that streaming jobs read as static DataFrames.
_STATIC_TABLES = ("endpoint_rules", "fleet_hosts", "ip_ranges")


def _is_streaming(function: Callable) -> bool:
    return inspect.signature(function).return_annotation is StreamingQuery


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", metavar="PATH", help="a new Parquet folder for the whole result"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --out",
    )


def _add_command_options(parser: ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    if parameters.keys() & SCHEMAS.keys():
        parser.add_argument(
            "--data",
            metavar="DIR",
            help="a folder that holds TABLE.parquet for each table",
        )
    for name, parameter in parameters.items():
        if name in SCHEMAS:
            parser.add_argument(
                to_option_flag(name),
                metavar="PATH",
                help="this table, if it is not in --data",
            )
        elif name != "spark":
            add_option(parser, name, parameter.annotation, parameter.default)
    if _is_streaming(function):
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files of a table in one micro-batch",
        )
    else:
        _add_result_options(parser)


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each command function's docstring as its help text."""
    parser = ArgumentParser(
        prog="opsglass", description="Service-reliability analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in sorted(QUERIES.items())
    )
    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query.",
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    query_parser.add_argument(
        "--data",
        metavar="DIR",
        required=True,
        help="a folder that holds TABLE.parquet for each table",
    )
    _add_result_options(query_parser)

    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        command_parser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_command_options(command_parser, function)
    return parser


def _resolve_table_paths(parser: ArgumentParser, args: Namespace) -> dict[str, str]:
    tables = [table for table in SCHEMAS if table in args]
    missing_flags = [
        to_option_flag(table)
        for table in tables
        if not (getattr(args, table) or args.data)
    ]
    if missing_flags:
        parser.error(f"{args.command} needs --data, or {' and '.join(missing_flags)}")
    return {
        table: getattr(args, table) or table_path(args.data, table) for table in tables
    }


def _run_command(
    spark: SparkSession, args: Namespace, paths: dict[str, str]
) -> DataFrame | StreamingQuery:
    if args.command == "query":
        return QUERIES[args.name](spark, args.data)
    function = COMMANDS[args.command]
    if "store" in args:
        require_path(spark, args.store, "store")

    def resolve_argument(parameter: inspect.Parameter):
        name = parameter.name
        if name == "spark":
            return spark
        if name not in paths:
            return get_option_value(args, name, parameter.annotation, parameter.default)
        if _is_streaming(function) and name not in _STATIC_TABLES:
            return read_stream(spark, paths[name], name, args.files_per_batch)
        return read_table(spark, paths[name], name)

    return function(
        *map(resolve_argument, inspect.signature(function).parameters.values())
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    paths = _resolve_table_paths(parser, args)
    try:
        result = _run_command(build_session(f"opsglass {args.command}"), args, paths)
    except InputError as error:
        parser.exit(1, f"opsglass: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.out:
        result.write.parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
