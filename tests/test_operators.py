"""Tests comparing the generic operators with brute-force results on data with ties, nulls and key skew."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from opsglass.operators import ranking, sequences, temporal
from opsglass.operators.address_ranges import join_address_range
from opsglass.operators.classification import compute_auc
from opsglass.operators.components import connected_components
from opsglass.operators.filters import Range, Term
from opsglass.operators.lookup import fits_broadcast, lookup_join
from opsglass.operators.quantiles import exact_quantiles
from tests import brute_force
from tests.building import at
from tests.comparing import assert_rows, collect_column, collect_rows

KEYS = ["hot"] * 4 + ["a", "b", ""]
TIME_TOLERANCE = timedelta(seconds=10)


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture
def history(random):
    """Return (key, position, id, amount) rows sorted by key, position and id."""
    return sorted(
        (random.choice(KEYS), random.randrange(-50, 50), n, random.randrange(4))
        for n in range(300)
    )


@pytest.fixture(params=[1, 7, 1000])
def sliced(request, frame, history, random):
    """Return the history as a randomly ordered DataFrame, plus a slice column whose width must not affect results."""
    df = frame(
        "key string, position long, id long, amount long",
        random.sample(history, len(history)),
    )
    return df, F.floor(F.col("position") / request.param)


def by_key(rows):
    return brute_force.group_by_key(rows, lambda row: row[0]).values()


def test_previous_rows_are_found_across_slices(history, sliced):
    df, slice_by = sliced
    expected = [
        (row[2], prev and prev[2])
        for group in by_key(history)
        for prev, row in zip([None, *group], group)
    ]
    result_df = sequences.with_previous(
        df, ["key"], ["position", "id"], ["id"], slice_by
    )
    assert_rows(result_df.select("id", F.col("previous.id").alias("before")), expected)
    filtered_df = sequences.with_previous(
        df, ["key"], ["position", "id"], ["id"], slice_by, F.expr("id > previous.id")
    )
    assert_rows(
        filtered_df.select("id"),
        [(n,) for n, prev_id in expected if prev_id is not None and n > prev_id],
    )


def test_running_totals_continue_across_slices(history, sliced):
    df, slice_by = sliced
    expected = [
        (*row, total)
        for group in by_key(history)
        for row, total in zip(group, accumulate(r[3] for r in group))
    ]
    assert_rows(
        sequences.with_running_total(
            df, ["key"], ["position", "id"], "amount", "total", slice_by
        ),
        expected,
    )


def test_time_slices_split_bursts_and_preserve_order(frame, random, configure):
    configure({sequences.SLICE_ROWS_CONFIG_KEY: "50"})
    hour_us = 3600 * 10**6
    baseline = [
        (key, random.randrange(-5 * hour_us, 5 * hour_us))
        for key in ("hot", "calm", None)
        for _ in range(100)
    ]
    bursts = [
        (key, start + random.randrange(10**6))
        for key, start in [("hot", -500), (None, -hour_us)] * 600
    ]
    duplicates = [("hot", 2 * hour_us + 1)] * 200
    df = frame("key string, at long", baseline + bursts + duplicates).withColumn(
        "ts", F.timestamp_micros("at")
    )
    slice_by = sequences.time_slices(df, ["key"], "ts", timedelta(hours=1))
    actual = collect_rows(df.select("key", "at", slice_by.alias("start")))

    assert max(Counter((key, start) for key, _, start in set(actual)).values()) <= 50
    assert all(
        start == ts_us - ts_us % hour_us
        for key, ts_us, start in actual
        if key == "calm"
    )
    for group in by_key(actual):
        starts = [start for _, _, start in sorted(group, key=lambda row: row[1])]
        assert starts == sorted(starts)


def test_streaks_continue_across_slices(history, sliced):
    df, slice_by = sliced
    expected = []
    for group in by_key(history):
        streak, was_reset = 0, False
        for _, _, row_id, amount in group:
            streak, was_reset = (streak + 1, was_reset) if amount else (0, True)
            expected.append((row_id, streak, was_reset))
    df = df.withColumn("zero", F.col("amount") == 0)
    result_df = sequences.with_streak(df, ["key"], ["position", "id"], "zero", slice_by)
    assert_rows(result_df.select("id", "streak", "was_reset"), expected)


def generate_timestamped_rows(random, num_rows):
    """Generate (key, id, ts) rows. Non-null timestamps are within a microsecond of multiples of TIME_TOLERANCE / 2."""

    def generate_timestamp():
        return at(
            seconds=5 * random.randrange(60), microseconds=random.choice([0, 0, 1, -1])
        )

    return [
        (
            random.choice([*KEYS, None]),
            n,
            random.choice([generate_timestamp()] * 20 + [None]),
        )
        for n in range(num_rows)
    ]


def test_sessions_end_only_when_gap_is_exceeded(frame, random):
    rows = generate_timestamped_rows(random, 150)
    session_starts = {}
    for group in by_key(sorted(row for row in rows if None not in row)):
        prev_ts = start = None
        for _, row_id, ts in sorted(group, key=lambda row: row[2]):
            start = ts if prev_ts is None or ts - prev_ts > TIME_TOLERANCE else start
            session_starts[row_id], prev_ts = start, ts
    events_df = frame("key string, id long, ts timestamp", rows)
    result_df = sequences.with_session(
        events_df, ["key"], "ts", TIME_TOLERANCE, "ts", "start"
    )
    assert_rows(result_df, [(*row, session_starts.get(row[1])) for row in rows])


@pytest.fixture
def joined_in_time(frame, random):
    """Return a function that runs a temporal join.

    It returns the joined DataFrame and each left row paired with its key's events as (offset, id, timestamp).
    """
    rows = generate_timestamped_rows(random, 200)
    events = generate_timestamped_rows(random, 150)

    def get_candidates(key, ts):
        matching_events = [
            event for event in events if None not in (*event, ts) and event[0] == key
        ]
        return [
            (event_ts - ts, event_id, event_ts)
            for _, event_id, event_ts in matching_events
        ]

    def run_join(join_fn):
        left_df = frame("key string, id long, ts timestamp", rows)
        events_df = frame("key string, event_id long, event_ts timestamp", events)
        joined_df = join_fn(
            left_df, events_df, ["key"], "ts", "event_ts", "event_id", TIME_TOLERANCE
        )
        return joined_df, [(row, get_candidates(row[0], row[2])) for row in rows]

    return run_join


NULL_EVENT = (None, None, None)


def test_joins_latest_event_within_tolerance(joined_in_time):
    joined_df, candidates = joined_in_time(temporal.join_latest)
    matches = [
        (row, [e for e in events if -TIME_TOLERANCE <= e[0] <= timedelta()])
        for row, events in candidates
    ]
    assert_rows(
        joined_df,
        [(*row, *max(events, default=NULL_EVENT)[1:]) for row, events in matches],
    )


def test_joins_next_event_within_tolerance(joined_in_time):
    joined_df, candidates = joined_in_time(temporal.join_next)
    matches = [
        (row, [e for e in events if timedelta() < e[0] <= TIME_TOLERANCE])
        for row, events in candidates
    ]
    assert_rows(
        joined_df,
        [(*row, *min(events, default=NULL_EVENT)[1:]) for row, events in matches],
    )


def test_counts_events_and_joins_nearest_within_tolerance(joined_in_time):
    joined_df, candidates = joined_in_time(temporal.join_nearby)
    matches = [
        (row, [(abs(e[0]), *e[1:]) for e in events if abs(e[0]) <= TIME_TOLERANCE])
        for row, events in candidates
    ]
    assert_rows(
        joined_df,
        [
            (*row, len(events), *min(events, default=NULL_EVENT)[1:])
            for row, events in matches
        ],
    )


def test_temporal_join_splits_skewed_timestamp_across_tasks(
    spark, configure, no_broadcast
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ts = F.timestamp_seconds(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0))
    df = spark.range(100_000, numPartitions=8).select(
        F.lit("hot").alias("key"), "id", ts.alias("ts")
    )
    events_df = df.toDF("key", "event_id", "event_ts")
    joined_df = temporal.join_latest(
        df, events_df, ["key"], "ts", "event_ts", "event_id", TIME_TOLERANCE
    )
    rows_per_task = Counter(
        row[-1]
        for row in collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    )
    assert rows_per_task.total() == 100_000
    assert max(rows_per_task.values()) < 25_000


@pytest.mark.parametrize("sql_type, bits", [("int", 31), ("long", 63)])
def test_quantiles_are_exact_over_full_integer_range(frame, random, sql_type, bits):
    def generate_value():
        limit = 2 ** random.choice([1, 17, bits // 2, bits])
        return random.randrange(-limit, limit)

    rows = [(random.choice([*KEYS, None]), generate_value()) for _ in range(400)] + [
        ("single", 5)
    ]
    percentiles = {"low": 0, "median": 50, "tail": 99, "top": 100}
    expected = [
        (
            group[0][0],
            len(group),
            *[
                brute_force.quantile([v for _, v in group], pct)
                for pct in percentiles.values()
            ],
        )
        for group in by_key(rows)
    ]
    df = frame(
        f"key string, value {sql_type}", [*rows, ("hot", None), ("unmeasured", None)]
    )
    assert_rows(
        exact_quantiles(
            df, ["key"], "value", percentiles, [F.sum("weight").alias("n")]
        ),
        expected,
    )


def test_address_range_join_selects_narrowest_match(frame, random):
    def generate_address():
        return random.choice(
            [0, 2**14, 2**20, 2**31, 2**32 - 40]
        ) + random.randrange(-40, 40)

    ranges = [(n, *sorted([generate_address(), generate_address()])) for n in range(25)]
    ranges += [(100 + n, first, last) for n, first, last in ranges[:5]] + [(99, 9, 3)]
    addresses = [ip for ip in {generate_address() for _ in range(600)} if ip >= 0]

    def find_range_id(ip):
        matches = [
            (last - first, n) for n, first, last in ranges if first <= ip <= last
        ]
        return min(matches, default=(None, None))[1]

    joined_df = join_address_range(
        frame("number long", [(ip,) for ip in [*addresses, None]]),
        F.col("number"),
        frame("range_id long, first_addr long, last_addr long", ranges),
    )
    assert_rows(
        joined_df.select("number", "range_id"),
        [(ip, find_range_id(ip)) for ip in addresses] + [(None, None)],
    )


def test_connected_components_on_chain_star_and_sparse_graphs(frame, random):
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [tuple(random.sample(range(1000, 1200), 2)) for _ in range(90)]
    labels = collect_rows(
        connected_components(
            frame("a long, b long", [*edges, *edges[:9], (5000, 5000), (5001, None)])
        )
    )
    actual = {
        frozenset(node for node, _ in group)
        for group in brute_force.group_by_key(labels, lambda row: row[1]).values()
    }
    nodes = {node for edge in edges for node in edge}
    assert actual == brute_force.components(nodes, edges)
    assert len(labels) == len(nodes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["1000000", "0"])
def test_broadcast_and_salted_lookups_match_plain_join(
    frame, random, configure, how, limit
):
    configure({"spark.opsglass.broadcastBytes": limit})
    df = frame(
        "key string, id long", [(random.choice([*KEYS, None]), n) for n in range(200)]
    )
    lookup_df = frame(
        "key string, fact int",
        [("hot", 1), ("hot", 2), ("a", None), ("unused", 4), (None, 5)],
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_lookup_spreads_skewed_key_across_partitions(
    spark, configure, no_broadcast
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(40_000).withColumn(
        "key", F.greatest(F.col("id") - 20_000, F.lit(0))
    )
    joined_df = lookup_join(df, spark.range(20_000).toDF("key"), ["key"])
    partition_sizes = collect_column(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000


def test_fits_broadcast_measures_bytes_not_row_count(frame, configure):
    configure({"spark.opsglass.broadcastBytes": "1000"})
    assert fits_broadcast(frame("words array<string>", [(["x"],)] * 5))
    assert not fits_broadcast(frame("words array<string>", [(["x" * 2000],)]))


def test_null_sorts_as_greatest_value(frame):
    df = frame("n int", [(1,), (None,), (2,)])
    assert collect_column(ranking.sort_report(df, "n", descending=True), "n") == [
        None,
        2,
        1,
    ]
    assert collect_column(ranking.sort_report(df, "n"), "n") == [1, 2, None]


def test_top_terms_break_ties_by_value_and_skip_null(frame):
    df = frame(
        "term string",
        [(term,) for term in [*"lkjihgfedcba", "z", "z", None, None, None]],
    )
    assert collect_rows(ranking.top_terms(df, "term")) == [
        ("z", 2),
        *[(term, 1) for term in "abcdefghi"],
    ]


def test_range_and_term_filters_parse_and_apply(frame):
    df = frame("n int", [(n,) for n in [1, 2, 3, 4, None]])
    assert collect_column(Range.parse("n:gt=1,lte=3").apply(df), "n") == [2, 3]
    assert collect_column(Range("n", gte=1.5, lt=3).apply(df), "n") == [2]
    assert collect_column(Range("n").apply(df), "n") == [1, 2, 3, 4]
    assert collect_column(Term.parse("n=4").apply(df), "n") == [4]


def test_auc_matches_pairwise_comparison(frame, random):
    rows = [(random.randrange(10) / 9, random.random() < 0.3) for _ in range(120)]
    positives = [p for p, label in rows if label]
    negatives = [p for p, label in rows if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    auc_df = compute_auc(frame("p double, label boolean", rows), "p", F.col("label"))
    assert_rows(
        auc_df,
        [
            (
                len(positives),
                len(negatives),
                u_statistic / len(positives) / len(negatives),
            )
        ],
    )
