"""Tests for the command-line interface."""

import pytest

from opsglass import cli
from tests.comparing import collect_column


@pytest.mark.parametrize("command", ["query", *cli.COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"opsglass {command}" in capsys.readouterr().out


def test_named_query_prints_result(sample_dir, capsys):
    cli.main(["query", "error_origin_share", "--data", sample_dir])
    assert "Internal" in capsys.readouterr().out


def test_view_logs_filters_ingested_logs(spark, sample_dir, dest):
    cli.main(
        [
            "ingest-logs",
            "--raw-logs",
            f"{sample_dir}/raw_logs.parquet",
            "--dest",
            dest,
            "--show",
            "0",
        ]
    )
    filter_args = ["--pattern", "apache*", "--last-day", "2026-03-02"]
    cli.main(["view-logs", "--store", dest, *filter_args, "--out", f"{dest}/view"])
    assert set(collect_column(spark.read.parquet(f"{dest}/view"), "index_name")) == {
        "apache_error-2026.03.02"
    }


def test_health_cycle_applies_threshold_and_service_options(spark, sample_dir, dest):
    cli.main(
        [
            "health-cycle",
            "--data",
            sample_dir,
            "--dest",
            dest,
            "--disk-critical",
            "0",
            "--services",
            "cron",
        ]
    )
    events_df = spark.read.parquet(f"{dest}/health_events")
    assert set(collect_column(events_df.filter("check_name = 'disk'"), "level")) == {
        "critical"
    }
    assert set(collect_column(events_df, "service")) == {"cron", None}


def test_search_requests_applies_term_and_range_filters(
    spark, sample, sample_dir, dest
):
    filter_args = [
        "--terms",
        "method=GET",
        "--ranges",
        "status:gte=500,lt=503",
        "ts:gt=2026-03-04T12:00:00Z",
    ]
    cli.main(
        [
            "search-requests",
            "--data",
            sample_dir,
            *filter_args,
            "--out",
            f"{dest}/found",
        ]
    )
    expected_df = sample("access_logs").filter(
        "method = 'GET' AND status IN (500, 501, 502) AND ts > '2026-03-04 12:00'"
    )
    assert spark.read.parquet(f"{dest}/found").count() == expected_df.count() > 0


def test_catch_up_stream_processes_available_data_and_stops(
    spark, sample_dir, tmp_path, dest
):
    options = ["--catch-up", "--width", "10m", "--checkpoint", f"{dest}/at"]
    cli.main(["stream-incidents", "--data", sample_dir, "--dest", dest, *options])
    assert (tmp_path / "at" / "commits" / "0").exists()
    cli.main(["view-incidents", "--store", dest, "--out", f"{dest}/view"])
    assert spark.read.parquet(f"{dest}/view").count() > 0


def test_reports_missing_tables_and_columns(sample_dir, dest, capsys):
    with pytest.raises(SystemExit):
        cli.main(["error-check", "--dest", dest])
    assert "needs --data, or --access-logs" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(
            [
                "error-check",
                "--dest",
                dest,
                "--access-logs",
                f"{sample_dir}/api_logs.parquet",
            ]
        )
    assert "lacks the columns: request_id" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, option", [("view-logs", "--store"), ("availability", "--data")]
)
def test_missing_input_directory_exits_with_error(dest, capsys, command, option):
    with pytest.raises(SystemExit, match="1"):
        cli.main([command, option, f"{dest}/typo"])
    assert "there is no" in capsys.readouterr().err
