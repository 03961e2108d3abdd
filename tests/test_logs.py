"""Tests for the log pipeline. All log lines are synthetic."""

import json
import os
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from opsglass.plans.logs import (
    classifier,
    indices,
    intake,
    parsing,
    review,
    templates,
    triage,
)
from opsglass.plans.period import HOLDOUT_START
from opsglass.sources.log_files import LogSource
from opsglass.sources.tables import load_table
from tests.building import at
from tests.comparing import assert_rows, collect_column, collect_rows

APACHE_TIME = "[Mon Apr 06 10:15:32.123456 2026]"


def make_syslog_row(text, timestamp="2026-03-02T10:00:00Z", **columns):
    return {
        "log_type": "syslog",
        "message": f"{timestamp} web-1 app[7]: {text}",
        **columns,
    }


def test_tags_lines_by_log_format(table):
    cases = [
        (
            "apache_error",
            f"{APACHE_TIME} [core:error] [pid 8:tid 9] disk full",
            ["apache_critical"],
        ),
        (
            "apache_error",
            f"{APACHE_TIME} [ssl:crit] [pid 8:tid 9] bad key",
            ["apache_critical"],
        ),
        (
            "apache_error",
            f"{APACHE_TIME} [core:emerg] [pid 8:tid 9] error, halting",
            [],
        ),
        (
            "apache_error",
            f"{APACHE_TIME} [php:error] [pid 77] no thread id",
            ["grok_parse_failed"],
        ),
        ("syslog", "2026-04-06T10:00:01Z web-1 sshd[22]: FAILED login", []),
        (
            "syslog",
            "2026-04-06T10:00:02Z web-1 backup[5]: done with 0 errors",
            ["syslog_error"],
        ),
        ("syslog", "<30>2026-04-06T10:00:03Z error-host kernel: tick", []),
        (
            "syslog",
            "2026-04-06T10:00:04Z web-1 systemd-resolved[9]: lookup failed",
            ["grok_parse_failed"],
        ),
        ("syslog", "Apr  6 10:00:05 web-1 cron[7]: error", ["grok_parse_failed"]),
        ("other", "error in an unknown format", []),
    ]
    logs_df = table(
        "raw_logs",
        [{"log_type": log_type, "message": message} for log_type, message, _ in cases],
    )
    assert collect_column(parsing.process_logs(logs_df), "tags", "line_id") == [
        tags for _, _, tags in cases
    ]
    emerg_only_df = parsing.tag_lines(
        parsing.parse_lines(logs_df), critical_severities=["emerg"]
    )
    assert collect_column(emerg_only_df, "tags", "line_id")[:3] == [
        [],
        [],
        ["apache_critical"],
    ]


def test_parses_apache_line_into_ten_fields_and_utc_timestamp(table):
    text = "[client 10.0.0.1:5123] " + "long " * 5000
    line = {
        "log_type": "apache_error",
        "message": f"[Mon Mar 2 3:00:01,5 26] [a:b:crit] [pid 08:tid {2**50}] {text}",
    }
    fields = ("Mon", "Mar", "2", "3:00:01,5", "26", "a:b", "crit", 8, 2**50, text)
    assert_rows(
        parsing.apache_error_events(table("raw_logs", [line])),
        [(1, True, *fields, at(seconds=1.5), True)],
    )


def test_ingest_routes_by_ingest_time_keeps_duplicates_and_is_idempotent(table, dest):
    late_row = make_syslog_row("up", line_id=1, ingest_ts=at(days=1))
    logs_df = table("raw_logs", [late_row, late_row, {"line_id": 2, "log_type": ""}])
    indices.ingest_logs(logs_df, dest)
    stored_df = indices.ingest_logs(logs_df, dest).select("index_name", "hostname")
    assert_rows(
        stored_df, [("syslog-2026.03.03", "web-1")] * 2 + [("unknown-2026.03.02", None)]
    )


def test_path_unsafe_log_types_are_preserved_on_rerun(spark, table, dest):
    log_types = [
        "通知 é",
        " padded ",
        "a/../b",
        "100%",
        "x*{y,z}[0]",
        "_hidden",
        ".",
        "null",
        "line\nbreak",
    ]
    log_types += ["y" * 5000, "__HIVE_DEFAULT_PARTITION__", "audit", "Audit"]
    logs_df = table("raw_logs", [{"log_type": name} for name in log_types])
    indices.ingest_logs(logs_df, dest)
    assert (
        collect_column(indices.ingest_logs(logs_df, dest), "log_type", "line_id")
        == log_types
    )
    assert collect_column(
        indices.read_data_view(spark, dest, "__HIVE*"), "log_type"
    ) == ["__HIVE_DEFAULT_PARTITION__"]
    assert_rows(
        indices.reindex_by_event_time(logs_df, dest),
        [(f"{name}-2026.03.02", 1, 0, 1) for name in log_types],
    )


def test_ingest_keeps_duplicates_added_in_later_batches(table, dest):
    for num_copies in (1, 3, 2):
        stored_df = indices.ingest_logs(
            table("raw_logs", [{"line_id": 1}] * num_copies), dest
        )
    assert stored_df.count() == 3


def test_appended_and_rotated_files_are_ingested_exactly_once(spark, tmp_path, dest):
    host_dir = tmp_path / "hosts" / "web-7"
    host_dir.mkdir(parents=True)
    sources = [
        LogSource("syslog", f"{tmp_path}/hosts/*/syslog*"),
        LogSource.parse(f"json@app-1={host_dir}/events"),
    ]
    real, noise, routine = (
        make_syslog_row(text)["message"]
        for text in ("write failed", "error, will retry", "up")
    )

    def write_log_file(name, lines, day):
        (host_dir / name).write_text("\n".join(lines))
        os.utime(host_dir / name, (0, at(days=day).timestamp()))

    write_log_file("syslog", [real, real], day=0)
    write_log_file("events", [json.dumps(make_syslog_row("up")), "{cut"], day=0)
    intake.ingest_files(spark, sources, dest)
    write_log_file("syslog.1", [real, real, noise], day=1)
    write_log_file("syslog", ["garbled", real], day=1)
    assert_rows(
        intake.ingest_files(spark, sources, dest).select(
            "host", "index_name", "message", "verdict"
        ),
        [
            *[("web-7", "syslog-2026.03.02", real, "real")] * 2,
            ("web-7", "syslog-2026.03.03", noise, "noise"),
            ("web-7", "syslog-2026.03.03", "garbled", "unparsed"),
            ("web-7", "syslog-2026.03.03", real, "real"),
            ("app-1", "syslog-2026.03.02", routine, "routine"),
            ("app-1", "unknown-2026.03.02", "{cut", "unparsed"),
        ],
    )
    review_date = date(2026, 3, 3)
    assert_rows(
        review.review_stored_logs(
            spark, dest, f"{dest}/reports", first_day=review_date
        ),
        [
            (review_date, "syslog", "app", 2, 1, 2, 1, "write failed"),
            (review_date, "syslog", None, 1, 1, 0, 0, None),
        ],
    )
    assert collect_column(
        spark.read.parquet(f"{dest}/reports/parse_failures"), "example"
    ) == ["garbled"]


@pytest.mark.parametrize("job", ["ingest", "account"])
def test_small_files_are_packed_into_few_tasks(spark, tmp_path, dest, configure, job):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_hosts = 20 * sc.defaultParallelism + 40
    sources = [LogSource("syslog", f"{tmp_path}/hosts")]
    for host_id in range(num_hosts):
        host_dir = tmp_path / "hosts" / f"host=web-{host_id}"
        host_dir.mkdir(parents=True)
        (host_dir / "syslog").write_text(make_syslog_row("up")["message"])
    configure({"spark.sql.files.maxPartitionBytes": "8m"})
    sc.setLocalProperty("spark.jobGroup.id", dest)
    try:
        if job == "ingest":
            assert (
                intake.ingest_files(spark, sources, dest)
                .select("host")
                .distinct()
                .count()
                == num_hosts
            )
        else:
            assert collect_column(
                indices.account_for_files(spark, sources), "line_count"
            ) == [num_hosts]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage
        for job_id in tracker.getJobIdsForGroup(dest)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < num_hosts / 4
    )


def test_long_lines_are_parsed_without_truncation(table):
    filler = "🙂 [x:y] 2026-03-02 a\r" * 100_000
    lines = [
        make_syslog_row(f"{filler} failed"),
        {
            "log_type": "syslog",
            "message": filler + make_syslog_row("late error")["message"],
        },
    ]
    lines.append(
        {"log_type": "apache_error", "message": f"{APACHE_TIME} [{filler}:error] [pid"}
    )
    errors_df = parsing.error_lines(table("raw_logs", lines))
    assert collect_column(errors_df, "text", "line_id") == [
        f"{filler} failed",
        "late error",
    ]


def test_data_view_prunes_unmatched_partitions(spark, table, dest, tmp_path):
    lines = [
        {"log_type": log_type, "ingest_ts": at(days=day)}
        for log_type in ("syslog", "audit")
        for day in (0, 1)
    ]
    indices.ingest_logs(table("raw_logs", lines), dest)
    pruned_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if "syslog/log_date=2026-03-03" not in str(file)
    ]
    assert len(pruned_files) == 3
    for file in pruned_files:
        file.write_bytes(b"unreadable")
    assert collect_column(
        indices.read_data_view(spark, dest, "sys*", first_day=date(2026, 3, 3)),
        "line_id",
    ) == [2]
    assert indices.read_data_view(spark, dest, "Syslog-*").count() == 0


def test_reindex_merges_late_lines_into_event_date_partition(table, dest):
    early_row = make_syslog_row("a", line_id=1)
    late_row = make_syslog_row("b", line_id=2, ingest_ts=at(days=2))
    for batch in ([early_row], [late_row], [early_row, late_row]):
        counts_df = indices.reindex_by_event_time(table("raw_logs", batch), dest)
    assert_rows(counts_df, [("syslog-2026.03.02", 2, 1, 0)])


def test_file_stats_measure_length_in_code_points(spark, tmp_path):
    (tmp_path / "a.log").write_text("ok 🙂\nok 🙂\n\n \n", encoding="utf-8")
    assert_rows(
        indices.account_for_files(spark, [LogSource("app", str(tmp_path))]),
        [("app", 3, 2, 9, 4)],
    )


def test_noise_phrases_are_configurable_and_matched_in_list_order(table):
    logs_df = table(
        "raw_logs", [make_syslog_row("error b a"), make_syslog_row("error, will retry")]
    )
    assert collect_column(
        triage.triage_error_lines(logs_df, ["a", "b"]), "noise_phrase", "line_id"
    ) == ["a", None]
    assert collect_column(triage.triage_error_lines(logs_df, []), "verdict") == [
        "real",
        "real",
    ]


def test_template_mining_masks_variable_tokens_and_proposes_rules(table):
    names = [letter * 3 for letter in "abcdefghijkl"]
    lines = [
        make_syslog_row(f"copy {a} to {b} failed", triage_label="noise")
        for a in names
        for b in names
    ]
    lines += [
        make_syslog_row(f"link eth{n} is {state}")
        for n in range(3)
        for state in ("up", "down")
    ]
    lines += [
        {"log_type": "audit", "message": f"user {name} (id 7) left"} for name in names
    ]
    templates_df = templates.mine_templates(table("raw_logs", lines)).select(
        "template", "line_count", "proposal"
    )
    expected = [
        ("copy <*> to <*> failed", 144, "noise rule"),
        ("link <*> is up", 3, None),
        ("link <*> is down", 3, None),
        ("user <*> (id <*> left", 12, "parsing rule"),
    ]
    assert_rows(templates_df, expected)


def test_template_mining_ignores_headers_and_collapses_consecutive_variables(table):
    headers = [
        "Mar  2 10:00:05 web-1 cron:",
        "2026-03-02T10:00:00Z db systemd-resolved[9]:",
    ]
    lines = [
        {"log_type": "syslog", "message": f"{header} lost lease 10.0.0.1 on link"}
        for header in headers
    ]
    lines.append(make_syslog_row("lost lease 10.0.0.2 10.0.0.3 on link"))
    templates_df = templates.mine_templates(table("raw_logs", lines)).select(
        "template", "line_count", "unparsed_lines"
    )
    assert_rows(templates_df, [("lost lease <*> on link", 3, 2)])


def test_noise_rule_preserves_significant_numeric_literals(table):
    noise_rows = [
        make_syslog_row(f"job {n} ran over HTTP/2 with 0 errors", triage_label="noise")
        for n in range(9)
    ]
    templates_df = templates.mine_templates(
        table(
            "raw_logs",
            [*noise_rows, make_syslog_row("job 9 ran over HTTP/2 with 7 errors")],
        )
    )
    [rule] = templates_df.filter("proposal = 'noise rule'").collect()
    assert (rule.template, rule.line_count) == (
        "job <*> ran over HTTP/2 with 0 errors",
        9,
    )
    assert not re.search(rule.regex, "job 9 ran over HTTP/2 with 7 errors")


def test_templates_cover_all_lines_and_match_their_examples(spark, data_dir):
    logs_df = load_table(spark, data_dir, "raw_logs")
    template_rows = templates.mine_templates(logs_df).collect()
    assert (
        sum(row.line_count for row in template_rows)
        == logs_df.select("line_id").distinct().count()
    )
    assert all(re.search(row.regex, row.example) for row in template_rows)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("triage"))
    return model_dir, classifier.train_triage_model(
        load_table(spark, sample_dir, "raw_logs"), model_dir, HOLDOUT_START
    )


def test_classifier_is_accurate_on_holdout_set(spark, sample, trained):
    model_dir, scored_df = trained
    labels_df = sample("raw_logs").select("line_id", "triage_label").dropna().distinct()
    holdout = collect_rows(
        scored_df.filter("held_out")
        .join(labels_df, "line_id")
        .select("predicted", "triage_label")
    )
    accuracy = sum(predicted == label for predicted, label in holdout) / len(holdout)
    assert accuracy > 0.9
    assert_rows(
        spark.read.parquet(f"{model_dir}/triage_accuracy"), [(len(holdout), accuracy)]
    )


def test_saved_classifier_reproduces_predictions(sample, trained):
    model_dir, scored_df = trained
    assert_rows(
        classifier.score_log_lines(sample("raw_logs"), model_dir),
        collect_rows(scored_df.drop("held_out")),
    )


def test_holdout_labels_do_not_affect_predictions(sample, trained, dest):
    label_col = F.when(F.col("ingest_ts") >= HOLDOUT_START, "real").otherwise(
        F.col("triage_label")
    )
    relabelled_df = sample("raw_logs").withColumn("triage_label", label_col)
    assert_rows(
        classifier.train_triage_model(relabelled_df, dest, HOLDOUT_START),
        collect_rows(trained[1]),
    )


@pytest.mark.parametrize("label", [None, "noise"])
def test_classifier_handles_unlabelled_or_single_class_data(table, dest, label):
    lines = [
        {"message": "ERROR 1", "triage_label": label},
        {"message": "ERROR 1"},
        {"message": "fine"},
    ]
    first, second = collect_column(
        classifier.train_triage_model(table("raw_logs", lines), dest, HOLDOUT_START),
        "p_real",
    )
    assert 0 < first == second <= 0.5


def test_classifier_warns_when_not_converged(table, dest, monkeypatch):
    monkeypatch.setattr("opsglass.operators.classification._MAX_ITERATIONS", 1)
    lines = [
        {"message": f"ERROR {label}", "triage_label": label}
        for label in ("real", "noise", "noise")
    ]
    with pytest.warns(RuntimeWarning, match="not converged"):
        classifier.train_triage_model(table("raw_logs", lines), dest, HOLDOUT_START)
