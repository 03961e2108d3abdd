"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from opsglass.catalog import QUERIES
from opsglass.plans.compliance import findings
from opsglass.plans.health import events, state
from opsglass.plans.logs import indices, parsing, triage
from opsglass.plans.metrics import samples, storage
from opsglass.plans.traffic import dashboard, documents, restore
from opsglass.sources import sinks
from opsglass.streaming import metrics


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, sample_dir, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, sample_dir))


def get_shuffle_partitionings(plan):
    """Return the partitioning of each shuffle in the plan, with the one closest to the scan last."""
    return re.findall(r"- Exchange (.*?), [A-Z_]+,", plan)


def test_log_pipeline_matches_each_format_once_without_shuffling(sample, plan_of):
    for lines_df in (
        indices.route_to_indices(parsing.process_logs(sample("raw_logs"))),
        parsing.error_lines(sample("raw_logs")),
    ):
        plan = plan_of(lines_df)
        assert plan.count("regexp_replace(") == 2
        assert get_shuffle_partitionings(plan) == []


def test_json_payload_is_parsed_once(query_plan):
    assert query_plan("merge_log_sources").count("from_json(") == 1


def test_policy_findings_use_single_scan(sample, plan_of):
    plan = plan_of(findings.policy_findings(sample("fleet_hosts")))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_health_events_and_samples_shuffle_only_to_deduplicate(sample, plan_of):
    for df in (
        events.health_events(sample("host_readings")),
        samples.parse_samples(sample("metric_scrapes")),
    ):
        plan = plan_of(df)
        assert plan.count("FileScan") == len(get_shuffle_partitionings(plan)) == 1


def test_scrapes_and_readings_avoid_sort_aggregate(sample, plan_of):
    readings_df = sample("host_readings")
    scrapes_df = sample("metric_scrapes")
    for df in (
        events.health_events(readings_df),
        state.get_latest_readings(readings_df),
        samples.parse_samples(scrapes_df),
    ):
        assert "SortAggregate" not in plan_of(df)


def test_slot_batch_shuffles_only_scrapes_and_sorts_samples_once(
    spark, sample_dir, plan_of, monkeypatch
):
    write_plans = []
    monkeypatch.setattr(
        metrics, "replace_partitions", lambda df, *_: write_plans.append(plan_of(df))
    )
    QUERIES["stream_metric_slots"](spark, sample_dir)
    [plan] = write_plans
    post_explode_plan, _ = plan.split("Generate inline(")
    assert not re.search("Exchange|HashAggregate", post_explode_plan)
    assert re.findall(
        r"Sort \[(\w+)#\d+ ASC NULLS FIRST, (\w+)", post_explode_plan
    ) == [("day", "hour")]


def test_stored_slots_shuffle_by_instance_and_slot_without_hash_aggregate(
    spark, table, dest, plan_of
):
    slots_df = samples.last_sample_per_slot(
        samples.parse_samples(table("metric_scrapes", [{"body": "m 1"}]))
    )
    for batch_id in range(2):
        slots_df.write.parquet(
            f"{dest}/{metrics.SLOT_TABLE}/day=2026-03-02/hour=0/batch={batch_id}"
        )
    plan = plan_of(metrics.metric_slots(spark, dest))
    [partitioning] = get_shuffle_partitionings(plan)
    assert re.findall(r"(\w+)#", partitioning) == ["instance", "slot_start"]
    assert "HashAggregate" not in plan


def test_single_batch_slots_are_scanned_once_without_shuffling(query_plan):
    plan = query_plan("stream_metric_slots")
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_restored_requests_with_unique_ids_reach_writer_without_shuffling(
    spark, table, dest, plan_of, monkeypatch
):
    documents.export_requests(table("access_logs", [{}, {}]), dest)
    write_plans = {}
    monkeypatch.setattr(
        restore,
        "append_new",
        lambda df, _, name, *__: write_plans.update({name: plan_of(df)}),
    )
    restore.restore_requests(spark, f"{dest}/{documents.EXPORT_DIR}", dest)
    assert write_plans[restore.RESTORED_TABLE].count("InMemoryTableScan") == 1
    assert "Exchange" not in write_plans[restore.RESTORED_TABLE]


def test_labels_are_projected_after_sample_shuffle(
    spark, sample_dir, plan_of, monkeypatch
):
    write_plans = {}
    monkeypatch.setattr(
        sinks,
        "replace_partitions",
        lambda df, _, name, __: write_plans.update({name: plan_of(df)}),
    )
    QUERIES["metric_scrape_ingest"](spark, sample_dir)
    post_shuffle_plan, _ = write_plans[storage.SAMPLE_TABLE].split("Exchange", 1)
    assert "AS labels" in post_shuffle_plan
    assert "AS metric" in post_shuffle_plan


def test_dashboard_panel_counts_use_single_scan(sample, plan_of):
    assert plan_of(dashboard.panel_counts(sample("access_logs"))).count("FileScan") == 1


def test_stored_lines_are_not_parsed_again(table, dest, plan_of):
    plan = plan_of(
        triage.triage_error_lines(indices.ingest_logs(table("raw_logs", [{}]), dest))
    )
    assert "FileScan" in plan
    assert "regexp" not in plan


def test_single_health_check_prunes_unused_columns(query_plan):
    assert (
        "struct<reading_id:bigint,host:string,ts:timestamp,disk_pct:double>"
        in query_plan("disk_events")
    )


def test_search_predicates_are_pushed_down(query_plan):
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*?)\]", query_plan("request_search")
    )
    for predicate in (
        "EqualTo(method,POST)",
        "LessThanOrEqual(status,599)",
        "GreaterThan(response_ms,500)",
    ):
        assert predicate in pushed_filters
    assert "LessThan(ts," in pushed_filters


def test_top_endpoints_avoid_global_sort(query_plan):
    assert "TakeOrderedAndProject" in query_plan("errors_by_endpoint")


@pytest.mark.parametrize("name", ["enrich_request_sources", "requests_from_suspects"])
def test_request_join_is_broadcast_for_small_lookup_and_salted_for_large_lookup(
    query_plan, configure, name
):
    assert get_shuffle_partitionings(query_plan(name)) == []
    configure({"spark.opsglass.broadcastBytes": "0"})
    plan = query_plan(name)
    assert "Broadcast" not in plan
    assert [
        ("_salt" in partitioning) for partitioning in get_shuffle_partitionings(plan)
    ] == [True, True]


@pytest.mark.parametrize(
    "name, slice_column",
    [
        ("container_health_states", "_slice"),
        ("service_outages", "_slice"),
        ("health_level_changes", "_slice"),
        ("errors_with_resources", "_slice"),
        ("errors_with_log_context", "_slice"),
        ("failed_transaction_retries", "_slice"),
        ("counter_rates", "window_start"),
    ],
)
def test_first_window_over_raw_rows_is_partitioned_by_time(
    query_plan, name, slice_column
):
    plan = query_plan(name)
    assert (
        slice_column
        in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)[-1]
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
