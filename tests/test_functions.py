"""Edge-case tests for column expressions."""

import json
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from opsglass.functions import arrays, documents, network, numbers, text, times
from tests.building import INF, NAN, at
from tests.comparing import collect_column


@pytest.fixture
def check(frame):
    """Return a helper that asserts a single-column function maps each input to its expected output."""

    def assert_cases(column_fn, sql_type, cases):
        input_df = frame(
            f"n int, x {sql_type}", list(enumerate(value for value, _ in cases))
        )
        actual = collect_column(
            input_df.withColumn("y", column_fn(F.col("x"))), "y", "n"
        )
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_percentages_are_rounded_and_truncated_from_exact_fractions(check):
    fractions = [
        [2, 3],
        [29, 100],
        [1, 32],
        [19_799, 20_000],
        [10**14 - 1, 10**14],
        [0, 0],
    ]
    rounded = [66.67, 29.0, 3.13, 99.0, 100.0, None]
    truncated = [66.66, 29.0, 3.12, 98.99, 99.99, None]
    check(
        lambda x: numbers.pct_round(x[0], x[1]),
        "array<long>",
        list(zip(fractions, rounded)),
    )
    check(
        lambda x: numbers.pct_trunc(x[0], x[1]),
        "array<long>",
        list(zip(fractions, truncated)),
    )


def test_threshold_level_uses_strict_comparison_and_skips_nan_and_null(check):
    cases = [
        (70.0, "a"),
        (70.1, "b"),
        (85.0, "b"),
        (85.1, "c"),
        (INF, "c"),
        (NAN, None),
        (None, None),
    ]
    check(lambda x: numbers.threshold_level(x, 70, 85, "abc"), "double", cases)


def test_one_decimal_matches_python_rounding(check):
    values = [hundredths / 100 for hundredths in range(-100, 2000, 5)] + [
        123456.75,
        INF,
    ]
    check(numbers.one_decimal, "double", [(value, f"{value:.1f}") for value in values])


def test_parse_decimal_accepts_only_decimal_and_scientific_notation(check):
    cases = [
        ("1.5", 1.5),
        ("-.5e1", -5.0),
        ("2.", 2.0),
        ("1d", None),
        ("NaN", None),
        ("1\n", None),
        ("", None),
    ]
    check(numbers.parse_decimal, "string", cases)


def test_regexp_extract_groups_returns_leftmost_match_within_a_line(check):
    cases = [
        ("x a=1 b=2\nc=3", ["a", "1 b=2"]),
        ("\na=\r$1\\", ["a", "\r$1\\"]),
        ("none", ["", ""]),
        ("", ["", ""]),
    ]
    check(
        lambda x: F.slice(text.regexp_extract_groups(x, r"(\w)=(.*)", 2), 1, 2),
        "string",
        cases,
    )


def test_mask_numbers_replaces_tokens_with_ascii_digits(check):
    cases = [
        (" disk  sda1\tat 9% ", "disk <*> at <*>"),
        ("٣ é", "٣ é"),
        ("a" * 50_000, "a" * 50_000),
        ("", ""),
    ]
    check(text.mask_numbers, "string", cases)


def test_text_field_index_is_one_based(check):
    check(
        lambda x: text.text_field(x, 2, strip="%"),
        "string",
        [(" /dev/sda\t 71% /", "71"), ("one", None)],
    )


def test_glob_match_treats_only_asterisk_as_wildcard(check):
    cases = [
        ("a_%-1", True),
        ("a_%-", True),
        ("ab%-1", False),
        ("a_x-1", False),
        ("A_%-1", False),
    ]
    check(lambda x: text.glob_match(x, "a_%-*"), "string", cases)


def test_format_message_does_not_expand_placeholders_in_values(check):
    cases = [("{n} %s", "{n} %s: 3%"), (None, ": 3%")]
    check(lambda x: text.format_message("{what}: {n}%", what=x, n=3), "string", cases)


def test_add_tag_appends_only_when_condition_is_true(check):
    cases = [(True, ["a", "b"]), (False, ["a"]), (None, ["a"])]
    check(
        lambda x: arrays.add_tag(arrays.literal_array(["a"]), x, "b"), "boolean", cases
    )


def test_ipv4_number_requires_well_formed_in_range_address(check):
    cases = [
        ("0.0.1.2", 258),
        ("010.0.0.09", 10 * 2**24 + 9),
        ("255.255.255.255", 2**32 - 1),
    ]
    cases += [
        (invalid_ip, None)
        for invalid_ip in (
            "256.0.0.1",
            "1.2.3",
            "1.2.3.4.5",
            " 1.2.3.4",
            "1.2.3.4\n",
            "::1",
            "",
            None,
        )
    ]
    check(network.ipv4_number, "string", cases)


def test_classify_ip_marks_private_ranges_as_internal(check):
    internal = [
        "10.0.0.0",
        "10.255.255.255",
        "172.16.0.0",
        "172.31.255.255",
        "192.168.0.1",
    ]
    external = [
        "9.255.255.255",
        "11.0.0.0",
        "172.15.255.255",
        "172.32.0.0",
        "192.169.0.0",
        "127.0.0.1",
    ]
    cases = (
        [(ip, "Internal") for ip in internal]
        + [(ip, "External") for ip in external]
        + [("::1", None)]
    )
    check(network.classify_ip, "string", cases)


def test_parse_time_applies_timezone_only_when_offset_is_missing(check):
    cases = [
        ("2026-03-02T03:00", at()),
        ("2026-03-02 030001,1234567", at(seconds=1, microseconds=123456)),
        ("2026-03-02T03:00:00Z", at(hours=3)),
        ("2026-03-02T03:00:00-0130", at(hours=4.5)),
        *[
            (invalid_ts, None)
            for invalid_ts in (
                "2026-02-30T00:00",
                "2026-03-02T24:00",
                "2026-03-02T00:00:60",
                "soon",
                None,
            )
        ],
    ]
    check(lambda x: times.parse_time(x, "Africa/Nairobi"), "string", cases)


def test_time_functions_ignore_session_timezone_in_dst_gap(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = at(days=6, hours=2, minutes=30, microseconds=5)
    check(
        lambda x: times.format_time(x, "iso"),
        "timestamp",
        [(timestamp, "2026-03-08T02:30:00.000005"), (None, None)],
    )
    check(
        lambda x: times.format_time(x, "long"),
        "timestamp",
        [(timestamp, "Sunday 08 March 2026, 02:30:00")],
    )
    check(times.utc_day, "timestamp", [(timestamp, date(2026, 3, 8))])
    check(times.utc_hour, "timestamp", [(timestamp, 2)])


def test_pre_epoch_timestamps_round_down(check):
    hour_start = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    timestamp = hour_start + timedelta(hours=1, microseconds=-1)
    check(
        lambda x: times.floor_time(x, times.HOUR),
        "timestamp",
        [(timestamp, hour_start)],
    )
    check(times.utc_day, "timestamp", [(timestamp, date(1969, 12, 31))])


def test_parse_json_object_accepts_only_one_complete_object(check):
    valid_bodies = ["{}", ' {"a": null}\n', '{"a": 1, "a": 2}', '{"b": {"a": [1]}}']
    invalid_bodies = [
        "",
        "null",
        "42",
        '"{}"',
        "[{}]",
        "{} junk",
        "{}{}",
        "{},{}",
        "{}]}",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    cases = [(body, True) for body in valid_bodies] + [
        (body, False) for body in invalid_bodies
    ]
    check(lambda x: documents.parse_json_object(x, ["a"]).isNotNull(), "string", cases)


def test_parsed_fields_preserve_json_type(check):
    def make_field_parser(extract_fn):
        return lambda x: extract_fn(
            documents.parse_json_object(F.concat(F.lit('{"a":'), x, F.lit("}")), ["a"])[
                "a"
            ]
        )

    values = ["7", "7.0", "7e0", "2147483648", '"7"', "true", "null"]
    check(
        make_field_parser(lambda a: documents.json_integer(a, "int")),
        "string",
        list(zip(values, [7] + [None] * 6)),
    )
    check(
        make_field_parser(documents.json_string),
        "string",
        [(value, "7" if value == '"7"' else None) for value in values],
    )


def test_json_field_extracts_nested_value_by_path(check):
    cases = [('{"State": {"Health": "ok"}}', "ok"), ('{"State": 1}', None), ("{", None)]
    check(lambda x: documents.json_field(x, "$.State.Health"), "string", cases)


def test_parse_json_object_matches_strict_parser_on_fuzzed_documents(check):
    rng = Random(11)
    values = [
        "7",
        "-0",
        "1.0",
        "2e3",
        '"7"',
        '"\'"',
        '"q\\"\\\\"',
        '"\\u00e9{"',
        "true",
        "null",
        "[]",
    ]
    values.append('{"a":1,"a":[2]}')
    fragments = [*'{}[]",:\\ \n\t0-', '],"x":[', "]}", '"a":', "NaN", "/**/", "\x00"]

    def generate_fuzzed_document():
        body = (
            "{"
            + ",".join(
                f'"{rng.choice("aaAb")}": {rng.choice(values)}' for _ in range(3)
            )
            + "}"
        )
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randint(0, len(body))
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.randint(0, 2) :]
            )
        return body

    def parse_with_python(body):
        try:
            document = json.loads(body, parse_constant=int)
        except ValueError:
            return None
        value = document.get("a")
        return [
            value if type(value) is str else None,
            str(value) if type(value) is int else None,
        ]

    def parse_with_spark(body):
        document = documents.parse_json_object(body, ["a"])
        number = documents.json_integer(document["a"], "int").cast("string")
        return F.when(
            document.isNotNull(), F.array(documents.json_string(document["a"]), number)
        )

    check(
        parse_with_spark,
        "string",
        [
            (body, parse_with_python(body))
            for body in (generate_fuzzed_document() for _ in range(5000))
        ],
    )
