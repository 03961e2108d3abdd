"""Tests for the metrics pipeline. All scrape payloads are synthetic."""

from datetime import timedelta
from random import Random

import pytest

from opsglass.plans.metrics import anomalies, counters, rules, storage, targets
from opsglass.sources.tables import load_table
from tests.building import at
from tests.comparing import assert_rows


def make_scrape_rows(*bodies, step=15):
    return [{"ts": at(seconds=step * n), "body": body} for n, body in enumerate(bodies)]


def test_ingest_sorts_and_unescapes_labels_and_quarantines_malformed_lines(
    spark, table, dest
):
    long_value = r"\"" * 20_000
    duplicate_series = [r'm{b="\\n,\n",a="}"} 1 99', r'm{a="}",b="\\n,\n",} 2']
    body = "\n".join(
        [*duplicate_series, "# note", "m{a=", f'long{{v="{long_value}"}} 3']
    )
    fleet_df = table(
        "fleet_hosts",
        [{"host": "web-1", "targets": [{"job": "node", "instance": "web-1:9100"}]}],
    )
    for _ in range(2):
        stored_df = storage.ingest_scrapes(
            table("metric_scrapes", make_scrape_rows(body)), fleet_df, dest
        )
    assert_rows(
        stored_df.select("job", "metric", "labels", "value"),
        [
            ("node", "m", ["a=}", "b=\\n,\n"], 1.0),
            ("node", "long", ["v=" + '"' * 20_000], 3.0),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{dest}/malformed_lines").select(
            "scrape_id", "malformed_line"
        ),
        [(1, "m{a=")],
    )


def test_ingest_reads_inventory_once(spark, table, dest):
    fleet_df = table(
        "fleet_hosts",
        [{"host": "web-1", "targets": [{"job": "node", "instance": "web-1:9100"}]}],
    )
    hosts_read = spark.sparkContext.accumulator(0)

    def count_read(host):
        hosts_read.add(1)
        return host

    storage.ingest_scrapes(
        table("metric_scrapes", make_scrape_rows("m 1")),
        fleet_df.rdd.map(count_read).toDF(fleet_df.schema),
        dest,
    )
    assert hosts_read.value == 1


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_ingest_handles_duplicates_nulls_and_empty_scrapes(
    table, dest, configure, broadcast_bytes
):
    configure({"spark.opsglass.broadcastBytes": broadcast_bytes})
    host_targets = [
        {"job": job, "instance": "web-1:9100"} for job in ("node", None, "app")
    ] + [{"job": "nameless"}]
    fleet_df = table(
        "fleet_hosts", [{"host": "web-1", "targets": host_targets}, {"host": "web-2"}]
    )
    duplicates = [{"scrape_id": 0, "body": 'm{a="1"} 1\nm{a="1"} 2'}] * 2
    edge_cases = [
        {"instance": None, "body": "m 3"},
        {"instance": "unlisted", "ts": None, "body": "m 4"},
        *make_scrape_rows(None, ""),
    ]
    assert_rows(
        storage.ingest_scrapes(
            table("metric_scrapes", duplicates + edge_cases), fleet_df, dest
        ),
        [
            (0, 'm{a="1"}', at(), "app", "web-1:9100", "m", ["a=1"], 1.0),
            (3, "m", at(), None, None, "m", [], 3.0),
            (4, "m", None, None, "unlisted", "m", [], 4.0),
        ],
    )


def test_downsampling_overwrites_only_affected_windows(table, dest):
    storage.downsample(
        table("metric_scrapes", make_scrape_rows("m 1", "m 2", step=300)), dest
    )
    summaries_df = storage.downsample(
        table("metric_scrapes", make_scrape_rows("m 3", "m 5")), dest
    )
    assert_rows(
        summaries_df.select("window_start", "mean_value"),
        [(at(), 4.0), (at(minutes=5), 2.0)],
    )


def test_counter_rates_handle_resets(table):
    scrapes = make_scrape_rows(
        "c_total 100", "c_total 130", "c_total NaN", "c_total 15"
    )
    rates_df = counters.counter_rates(table("metric_scrapes", scrapes))
    assert_rows(rates_df.select("increase", "resets", "rate_per_s"), [(45.0, 1, 1.0)])


def test_histogram_quantiles_are_interpolated_and_capped_at_last_finite_bound(table):
    def make_body(*counts):
        return "\n".join(
            f'wait_bucket{{queue="q",le="{le}"}} {n}'
            for le, n in zip(("1", "3", "+Inf"), counts)
        )

    scrapes_df = table(
        "metric_scrapes", make_scrape_rows(make_body(5, 5, 5), make_body(45, 85, 105))
    )
    assert_rows(
        counters.histogram_quantiles(scrapes_df, "wait_bucket", "queue"),
        [("q", 100.0, 1.5, 3.0)],
    )


def test_liveness_slots_align_to_start_time(table):
    fleet_df = table(
        "fleet_hosts", [{"host": "web-1", "targets": [{"instance": "web-1:9100"}]}]
    )
    scrapes_df = table(
        "metric_scrapes",
        make_scrape_rows("early", "", None, None, "last", "late", step=10),
    )
    naive_start = at(seconds=7).replace(tzinfo=None)
    slots_df = targets.target_liveness(
        fleet_df, scrapes_df, naive_start, at(seconds=45), timedelta(seconds=15)
    )
    assert_rows(
        slots_df.select("slot_start", "up"),
        [(at(seconds=7), 1), (at(seconds=22), 0), (at(seconds=37), 1)],
    )


def test_detects_injected_anomalies_and_ignores_counter_resets(table):
    random, bodies, sent, served = Random(3), [], 0, 0
    for n in range(120):
        sent += 0 if 80 <= n < 90 else random.randint(140, 160)
        served = random.randint(140, 160) + (0 if n % 40 == 0 else served)
        load = random.gauss(9 if 30 <= n < 36 or n == 100 else 2, 0.2)
        bodies.append(
            f"load {load}\nsent_total {sent}\nserved_total {served}\nconstant 1\nbusy {random.gauss(9, 1)}"
        )
    anomalies_df = anomalies.detect_anomalies(
        table("metric_scrapes", make_scrape_rows(*bodies))
    )
    assert_rows(
        anomalies_df.select(
            "series",
            "signal",
            "direction",
            "started_at",
            "ended_at",
            "samples",
            "sustained",
        ),
        [
            (
                "load",
                "level",
                "high",
                at(seconds=15 * 30),
                at(seconds=15 * 35),
                6,
                True,
            ),
            (
                "load",
                "level",
                "high",
                at(seconds=15 * 100),
                at(seconds=15 * 100),
                1,
                False,
            ),
            (
                "sent_total",
                "rate",
                "low",
                at(seconds=15 * 80),
                at(seconds=15 * 89),
                10,
                True,
            ),
        ],
    )


def test_anomaly_invariants_hold_on_edge_case_data(spark, odd_dir, no_broadcast):
    anomalies_df = anomalies.detect_anomalies(
        load_table(spark, odd_dir, "metric_scrapes"), sensitivity=1.0
    )
    intervals = anomalies_df.filter("judged").collect()
    assert intervals
    for interval in intervals:
        assert interval.started_at <= interval.ended_at
        assert interval.peak_score > 1
        assert (interval.peak_value > interval.typical_value) == (
            interval.direction == "high"
        )


def test_detects_level_shifts_and_duplicate_timestamp_spikes_without_scoring_short_series(
    table,
):
    random = Random(5)
    bodies = [
        f"flat {1000 * (50 <= n < 60)}\nload {random.uniform(1, 3) + 88 * (n >= 84)}"
        for n in range(120)
    ]
    duplicate_ts_scrape = {
        "ts": at(seconds=150),
        "scrape_id": 0,
        "body": "load 70\nnewcomer 1\nbroken NaN",
    }
    anomalies_df = anomalies.detect_anomalies(
        table("metric_scrapes", [*make_scrape_rows(*bodies), duplicate_ts_scrape])
    )
    assert_rows(
        anomalies_df.select("series", "started_at", "samples", "judged"),
        [
            ("flat", at(seconds=15 * 50), 10, True),
            ("load", at(seconds=15 * 84), 36, True),
            ("load", at(seconds=150), 1, True),
            ("newcomer", at(seconds=150), 1, False),
            ("broken", at(seconds=150), 1, False),
        ],
    )


def test_downsampling_late_instance_preserves_other_summaries(table, dest):
    storage.downsample(
        table("metric_scrapes", [{"instance": name, "body": "m 1"} for name in "ab"]),
        dest,
    )
    summaries_df = storage.downsample(
        table("metric_scrapes", [{"instance": "c", "body": "m 3"}]), dest
    )
    assert_rows(
        summaries_df.select("instance", "mean_value"),
        [("a", 1.0), ("b", 1.0), ("c", 3.0)],
    )


def test_cpu_utilization_skips_window_missing_idle_samples_without_affecting_next(
    table,
):
    def make_body(minute):
        modes = {"user": 6 * minute} | (
            {} if 5 <= minute < 10 else {"idle": 54 * minute}
        )
        return "\n".join(
            f'node_cpu_seconds_total{{cpu="0",mode="{mode}"}} {secs}'
            for mode, secs in modes.items()
        )

    utilization_df = counters.cpu_utilization(
        table("metric_scrapes", make_scrape_rows(*map(make_body, range(15)), step=60))
    )
    assert_rows(utilization_df.drop("instance"), [(at(), 10.0), (at(minutes=10), 10.0)])


def test_detects_scrape_gaps_of_at_least_two_slots_over_full_time_range(table):
    fleet_df = table(
        "fleet_hosts",
        [
            {
                "host": "web-1",
                "targets": [{"instance": "web-1:9100"}, {"instance": "mute"}],
            }
        ],
    )
    scrapes = make_scrape_rows(
        *[None if n in (3, 10, 11, 498, 499) else "" for n in range(500)]
    )
    assert_rows(
        targets.scrape_gaps(fleet_df, table("metric_scrapes", scrapes)).drop("job"),
        [
            ("web-1:9100", at(seconds=150), at(seconds=180), 2),
            ("web-1:9100", at(seconds=15 * 498), None, 2),
            ("mute", at(), None, 500),
        ],
    )


def test_alert_fires_after_pending_period_and_resolves_on_stale_sample(table):
    values = {1: 2, 130: 1, 200: 5, 900: "NaN", 915: "+Inf"}
    scrapes_df = table(
        "metric_scrapes",
        [{"ts": at(seconds=second), "body": f"m {n}"} for second, n in values.items()],
    )
    alerts_df = rules.rule_alerts(
        scrapes_df, [rules.ThresholdRule.parse("busy=m>1")]
    ).drop("rule", "instance", "series")
    expected = [(15, None, 135), (210, 330, 510), (915, None, None)]
    assert_rows(
        alerts_df,
        [
            tuple(second and at(seconds=second) for second in alert)
            for alert in expected
        ],
    )
