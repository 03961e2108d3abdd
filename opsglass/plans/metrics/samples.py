"""Parse scrape bodies in the text exposition format into labelled time-series samples."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import let
from opsglass.functions.numbers import DECIMAL_NUMBER
from opsglass.functions.text import regexp_extract_groups
from opsglass.functions.times import floor_time, recency_key
from opsglass.operators.reuse import with_column_evaluated_once

SCRAPE_KEYS = ("scrape_id", "instance", "ts")
SERIES_KEYS = ("instance", "series")
SCRAPE_INTERVAL = timedelta(seconds=15)

# Use possessive quantifiers so that very long label values cannot cause a stack overflow.
_LABEL_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*+"
_LABEL_VALUE_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_LABEL_PATTERN = rf'{_LABEL_NAME_PATTERN}="{_LABEL_VALUE_PATTERN}"'
_NEXT_LABEL_PATTERN = rf'(?d)\G,?(({_LABEL_NAME_PATTERN})="({_LABEL_VALUE_PATTERN})")'
_WHOLE, _NAME, _VALUE = 1, 2, 3
_SAMPLE_PATTERN = (
    rf"\A([A-Za-z_:][A-Za-z0-9_:]*+)(?:\{{(?:({_LABEL_PATTERN}(?:,{_LABEL_PATTERN})*+),?)?\}})?"
    rf" ++({DECIMAL_NUMBER}|NaN|[+-]Inf)(?: ++[+-]?\d++)?\z"
)


def _extract_label_parts(label_text: Column, group_index: int) -> Column:
    return F.regexp_extract_all(label_text, F.lit(_NEXT_LABEL_PATTERN), group_index)


def metric_name(series: Column) -> Column:
    """Extract the metric name from a series identifier."""
    return F.substring_index(series, "{", 1)


def _extract_label_text(series: Column) -> Column:
    return F.substr(series, F.length(metric_name(series)) + 2)


def raw_label_map(series: Column) -> Column:
    """Return a series' labels as a name-to-value map, preserving escape sequences."""
    return F.map_from_arrays(
        _extract_label_parts(_extract_label_text(series), _NAME),
        _extract_label_parts(_extract_label_text(series), _VALUE),
    )


def unescaped_labels(series: Column) -> Column:
    """Return a series' labels as an array of `name=value` strings, with values unquoted and unescaped."""

    def unescape_segment(segment: Column) -> Column:
        return F.replace(
            F.replace(segment, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n")
        )

    def decode_label(label: Column) -> Column:
        unquoted = F.overlay(
            F.left(label, F.length(label) - 1), F.lit(""), F.instr(label, '"'), 1
        )
        # Split on escaped backslashes first so the second backslash cannot start another escape sequence.
        unescaped = F.array_join(
            F.transform(F.split(unquoted, r"\\\\"), unescape_segment), "\\"
        )
        return F.when(label.contains("\\"), unescaped).otherwise(unquoted)

    return F.transform(
        _extract_label_parts(_extract_label_text(series), _WHOLE), decode_label
    )


def parse_scrapes(
    metric_scrapes: DataFrame,
    containing: str = "",
    gather_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Deduplicate successful scrapes and parse each body into a `lines` array, skipping comments.

    Each line has either a `series` and `value` or a `malformed_line`. A series is identified by its
    metric name followed by its labels sorted by name, so the target's label order does not matter.
    Lines without the substring `containing` are skipped before parsing.

    If `gather_by` is set, scrapes are repartitioned by those keys after deduplication. Their samples
    can then be grouped by any superset of those keys without another shuffle.
    """

    def parse_if_included(line: Column, index: Column) -> Column:
        is_included = (line != "") & ~line.startswith("#") & line.contains(containing)
        return F.when(
            is_included,
            let(
                regexp_extract_groups(line, _SAMPLE_PATTERN, 3),
                lambda groups: _parse_line(line, index, groups),
            ),
        )

    scrapes = (
        metric_scrapes.filter(F.col("body").contains(containing))
        .select(*SCRAPE_KEYS, "body")
        .distinct()
    )
    if gather_by:
        scrapes = scrapes.repartition(*gather_by)
    lines = F.sort_array(
        F.array_compact(F.transform(F.split("body", "\n"), parse_if_included))
    )
    return with_column_evaluated_once(scrapes, "lines", lines).drop("body")


def _parse_line(line: Column, index: Column, groups: Column) -> Column:
    metric = groups[0]
    label_text = groups[1]
    value = groups[2]

    def build_parsed_line(labels: Column) -> Column:
        has_unique_names = labels.isNull() | (
            F.size(F.array_distinct(labels["name"])) == F.size(labels)
        )
        sorted_label_text = F.coalesce(F.array_join(labels["text"], ","), label_text)
        series = F.when(label_text == "", metric).otherwise(
            F.concat(metric, F.lit("{"), sorted_label_text, F.lit("}"))
        )
        sample = build_struct(series, value, F.lit(None))
        return F.when((metric != "") & has_unique_names, sample).otherwise(
            build_struct(F.lit(None), F.lit(None), line)
        )

    def build_struct(
        series: Column, sample_value: Column, malformed_line: Column
    ) -> Column:
        return F.struct(
            series.cast("string").alias("series"),
            index.alias("line_index"),
            sample_value.cast("double").alias("value"),
            malformed_line.cast("string").alias("malformed_line"),
        )

    label_entries = F.arrays_zip(
        _extract_label_parts(label_text, _NAME).alias("name"),
        _extract_label_parts(label_text, _WHOLE).alias("text"),
    )
    return let(
        F.when(label_text.contains(","), F.sort_array(label_entries)), build_parsed_line
    )


def explode_distinct_samples(parsed_scrapes: DataFrame) -> DataFrame:
    """Return one row per scrape and series, keeping the first of any duplicates. Requires sorted `lines`."""
    lines = F.col("lines")

    def is_first_occurrence(line: Column, index: Column) -> Column:
        return line["series"].isNotNull() & ~line["series"].eqNullSafe(
            F.get(lines, index - 1)["series"]
        )

    return parsed_scrapes.select(
        *SCRAPE_KEYS, F.inline(F.filter(lines, is_first_occurrence))
    ).select(*SCRAPE_KEYS, "series", "value")


def malformed_lines(parsed_scrapes: DataFrame) -> DataFrame:
    """Return the lines that could not be parsed as samples."""
    malformed = F.filter("lines", lambda line: line["series"].isNull())
    return parsed_scrapes.select(*SCRAPE_KEYS, F.inline(malformed)).drop(
        "series", "value"
    )


def parse_samples(
    metric_scrapes: DataFrame,
    containing: str = "",
    gather_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Parse distinct scrapes into samples. Each body is processed within its row, so samples are not shuffled."""
    return explode_distinct_samples(
        parse_scrapes(metric_scrapes, containing, gather_by)
    )


def last_sample_aggs(by_sorting: bool = False) -> list[Column]:
    """Return aggregate expressions for the `ts`, `value` and `scrape_id` of a group's latest sample.

    Use `by_sorting` when each group is already in a single partition. Spark uses sort-based aggregation
    for structs, which holds the rows once, whereas partial and final hash tables would hold them twice.
    """
    ts, scrape_id = F.col("ts"), F.col("scrape_id")
    if by_sorting:
        latest = F.max(
            F.when(
                ts.isNotNull() & scrape_id.isNotNull(), F.struct(ts, scrape_id, "value")
            )
        )
    else:
        latest = {
            name: F.max_by(name, recency_key("ts", "scrape_id"))
            for name in ("value", "scrape_id")
        }
    return [
        F.max(ts).alias("ts"),
        latest["value"].alias("value"),
        latest["scrape_id"].alias("scrape_id"),
    ]


def last_sample_per_slot(
    samples: DataFrame,
    slot_duration: timedelta = SCRAPE_INTERVAL,
    periods: Sequence[str] = (),
    by_sorting: bool = False,
) -> DataFrame:
    """Return the latest sample per series and time slot, keeping the `periods` columns as grouping keys."""
    return samples.groupBy(
        *periods, *SERIES_KEYS, floor_time("ts", slot_duration).alias("slot_start")
    ).agg(*last_sample_aggs(by_sorting))
