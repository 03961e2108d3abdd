"""Tests for readers, and for writer idempotency and crash recovery."""

import gzip
import os
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from opsglass.session import overridden, get_shared_dir
from opsglass.sources import folders, merges, sinks
from opsglass.sources.log_files import (
    LogSource,
    compute_file_ids,
    compact_log_files,
    read_log_files,
    with_line_ids,
)
from opsglass.sources.tables import InputError, read_stream, read_table
from tests.building import at
from tests.comparing import assert_rows, collect_column, collect_rows

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_input_error_names_missing_column(spark, sample, tmp_path, read):
    sample("bank_customers").drop("balance").write.parquet(str(tmp_path / "customers"))
    with pytest.raises(
        InputError, match="bank_customers .* lacks the columns: balance"
    ):
        read(spark, str(tmp_path / "customers"), "bank_customers")


def test_read_table_conforms_to_declared_schema(spark, sample, tmp_path):
    ranges_df = sample("ip_ranges")
    reshaped_df = ranges_df.select(
        F.lit(1).alias("extra"), *reversed(ranges_df.columns)
    )
    reshaped_df.withColumn("range_id", F.col("range_id").cast("int")).write.parquet(
        str(tmp_path / "ranges")
    )
    assert (
        read_table(spark, str(tmp_path / "ranges"), "ip_ranges").dtypes
        == ranges_df.dtypes
    )


def test_plain_and_rotated_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "system.log").write_bytes("one\n\n  \ntwo é\r\n".encode())
    (tmp_path / "system.log.1.gz").write_bytes(gzip.compress(b"old"))
    (tmp_path / "web.log").write_bytes(b"one\n")
    for log_file in tmp_path.iterdir():
        os.utime(log_file, (0, at(hours=1).timestamp()))
    sources = [
        LogSource("syslog", f"{tmp_path}/system.log*"),
        LogSource.parse(f"web={tmp_path}/web.log"),
    ]
    lines_df = read_log_files(spark, sources)
    assert_rows(
        lines_df.select(
            "log_type", F.substring_index("source_file", "/", -1), "message"
        ),
        [("syslog", "system.log", line) for line in ("one", "  ", "two é")]
        + [("syslog", "system.log.1.gz", "old"), ("web", "web.log", "one")],
    )
    assert set(collect_column(lines_df, "ingest_ts")) == {at(hours=1)}


def test_line_ids_distinguish_identical_lines_regardless_of_file_splits(
    spark, tmp_path, configure
):
    host_dir = tmp_path / "web 1+é%"
    host_dir.mkdir()
    (host_dir / "app.log").write_text("first\n" + "same\n" * 9000)

    def read_ids():
        lines_df = read_log_files(spark, [LogSource("app", f"{tmp_path}/*/app.log")])
        return collect_rows(compute_file_ids(lines_df)), set(
            collect_rows(with_line_ids(lines_df).select("host", "line_id"))
        )

    file_ids, line_keys = read_ids()
    assert len(line_keys) == 9001
    assert {host for host, _ in line_keys} == {host_dir.name}
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    assert read_ids() == (file_ids, line_keys)


def test_compacted_lines_preserve_file_ids_and_survive_log_rotation(
    spark, tmp_path, configure
):
    log_file = tmp_path / "app.log"
    sources = [LogSource("app", str(tmp_path))]
    log_file.write_text(
        "\n" * 20_000 + "".join(f"line {number}\n" for number in range(5000, 0, -1))
    )
    lines_df = read_log_files(spark, sources)
    expected_file_ids = collect_rows(compute_file_ids(lines_df))
    expected_rows = collect_rows(with_line_ids(lines_df))
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    compacted_df = compact_log_files(spark, sources)
    log_file.write_text("rotated\n")
    assert_rows(
        compute_file_ids(compacted_df.repartition(3).sortWithinPartitions("message")),
        expected_file_ids,
    )
    assert_rows(with_line_ids(compacted_df), expected_rows)


def test_partition_directories_set_host_without_adding_columns(spark, tmp_path):
    for directory in ("fleet/host=web-1", "fleet/server=007", "db-1", "db-1/unrelated"):
        (tmp_path / directory).mkdir(parents=True)
        (tmp_path / directory / "level=info.log").write_text("up\n")
    lines_df = read_log_files(
        spark, [LogSource("app", f"{tmp_path}/{name}") for name in ("fleet", "db-1")]
    )
    assert collect_column(lines_df, "host", "host") == ["007", "db-1", "web-1"]


@pytest.mark.parametrize("pattern", ["", "/host=*", "/host=*/app.log*"])
def test_compaction_lists_files_in_batches_without_losing_rows(
    spark, tmp_path, configure, monkeypatch, pattern
):
    hosts = ["web-1", "web-2", "web-*", "db[1]", "{a,b}", "é 1+", "a\\b"]
    for directory in [*(f"host={host}" for host in hosts), "_temporary", ".staging"]:
        (tmp_path / directory).mkdir()
        (tmp_path / directory / "app.log").write_text("up\nup\n")
        (tmp_path / directory / "app.log.1.gz").write_bytes(gzip.compress(b"old\nup\n"))
    sources = [
        LogSource("app", f"{tmp_path}{pattern}"),
        LogSource("audit", f"{tmp_path}/host=web-1", "gate"),
    ]
    lines_df = read_log_files(spark, sources)
    file_counts = []

    def read_and_count_files(*args):
        batch_df = read_log_files(*args)
        file_counts.append(len(batch_df.inputFiles()))
        return batch_df

    monkeypatch.setattr(
        "opsglass.sources.log_files.read_log_files", read_and_count_files
    )
    configure({"spark.opsglass.pathsPerRead": "3"})
    compacted_df = compact_log_files(spark, sources)
    assert sum(file_counts) == 16 and max(file_counts) <= 6
    assert_rows(
        compacted_df.groupBy("host").count(), [(host, 4) for host in [*hosts, "gate"]]
    )
    assert_rows(
        compute_file_ids(compacted_df), collect_rows(compute_file_ids(lines_df))
    )
    assert_rows(with_line_ids(compacted_df), collect_rows(with_line_ids(lines_df)))


def test_host_directory_name_can_be_ipv6_address(spark, tmp_path):
    (tmp_path / "host=2001:db8::1").mkdir()
    (tmp_path / "host=2001:db8::1" / "app.log").write_text("up\n")
    assert collect_column(
        compact_log_files(spark, [LogSource("app", str(tmp_path))]), "host"
    ) == ["2001:db8::1"]


def test_overridden_settings_are_restored_after_failure(spark, configure):
    configure({"spark.opsglass.given": "1"})
    with pytest.raises(OSError), overridden(
        spark, {"spark.opsglass.given": "2", "spark.opsglass.absent": "2"}
    ):
        raise OSError
    assert [
        spark.conf.get(f"spark.opsglass.{name}", None) for name in ("given", "absent")
    ] == ["1", None]


def test_append_skips_existing_keys_including_nulls(spark, frame, dest):
    schema = "id long, part string, day date"
    first_batch = [(1, None, MONDAY), (2, "a", MONDAY)]
    second_batch = [(2, "b", MONDAY), (3, None, TUESDAY)]
    for rows in (first_batch, first_batch + second_batch, second_batch):
        sinks.append_new(frame(schema, rows), dest, "t", ["id", "part"], ["day"])
    assert_rows(sinks.read_stored(spark, dest, "t", schema), first_batch + second_batch)


def test_uncommitted_output_from_killed_append_does_not_create_duplicates(
    spark, frame, dest
):
    schema = "id long, day date"
    df = frame(schema, [(1, MONDAY)])
    # Output from completed tasks is staged here until the job commits.
    df.write.partitionBy("day").parquet(
        f"{dest}/t/_temporary/0/task_202603020000_0001_m_000000"
    )
    sinks.append_new(df, dest, "t", ["id"], ["day"])
    assert_rows(sinks.read_stored(spark, dest, "t", schema), [(1, MONDAY)])


def test_overwrite_table_preserves_other_files_in_destination(frame, dest, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    sinks.overwrite_table(frame("n int", [(1,)]), dest, "t")
    assert_rows(sinks.overwrite_table(frame("n int", [(2,)]), dest, "t"), [(2,)])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def add_up(entries):
    return entries.groupBy("day").agg(F.sum("n").alias("n"))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, frame, dest, tmp_path
):
    schema = "day date, n long"

    def merge_batch(batch_id, rows):
        return merges.merge_partials(
            frame(schema, rows), dest, "t", batch_id, ["day"], add_up
        )

    merge_batch("1", [(MONDAY, 1), (TUESDAY, 10)])
    monday_files = set((tmp_path / "t" / f"day={MONDAY}").iterdir())
    for _ in range(2):
        assert_rows(merge_batch("2", [(TUESDAY, 5)]), [(TUESDAY, 15)])
    assert_rows(merge_batch("3", []), [])
    assert set((tmp_path / "t" / f"day={MONDAY}").iterdir()) == monday_files
    assert_rows(
        sinks.read_stored(spark, dest, "t", schema), [(MONDAY, 1), (TUESDAY, 15)]
    )


def test_partially_written_snapshot_is_ignored(spark, frame, dest, tmp_path):
    merges.write_snapshot(frame("n int", [(1,)]), dest, "t")
    (tmp_path / "t" / "version-2").mkdir()
    (tmp_path / "t" / "version-2" / "part-0.parquet").write_bytes(b"cut off")
    assert_rows(merges.read_snapshot(spark, dest, "t", "n int"), [(1,)])
    merges.write_snapshot(frame("n int", [(3,)]), dest, "t")
    assert_rows(merges.read_snapshot(spark, dest, "t", "n int"), [(3,)])


@pytest.mark.parametrize(
    "marker", ["_COMPLETE-2", "version-2/_COPIED", f"_merged/{TUESDAY}"]
)
def test_load_interrupted_at_any_step_resumes_without_double_counting(
    spark, frame, dest, monkeypatch, marker
):
    original_touch = folders.touch

    def fail_at_marker(session, path):
        if marker in path:
            raise InterruptedError
        original_touch(session, path)

    def sum_ids_by_batch(df):
        return df.groupBy("batch", F.lit(MONDAY).alias("day")).agg(
            F.sum("id").alias("n")
        )

    def load_rows(*ids):
        df = frame(
            "id long, ingest_ts timestamp",
            [(row_id, at(days=len(str(row_id)) - 1)) for row_id in ids],
        )
        merges.merge_new_rows(
            df, "id", dest, "t", ["day"], sum_ids_by_batch, add_up, day_by_day=True
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "touch", fail_at_marker)
        load_rows(1, 10, 100)
    load_rows(1, 10, 20, 100)
    assert_rows(sinks.read_stored(spark, dest, "t", "n long"), [(131,)])


def make_stub_session(master, conf):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_configured_shared_directory():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert folders.new_temp_path(configured_session).startswith("hdfs:///shared/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_dir(make_stub_session(master, {}))
    assert os.path.isdir(get_shared_dir(make_stub_session("local[2]", {})))
