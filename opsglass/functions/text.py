"""String matching, splitting and formatting."""

import operator
from collections.abc import Iterable
from functools import reduce
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD = "<*>"


def regexp_extract_groups(text: Column, pattern: str, num_groups: int) -> Column:
    """Extract all capture groups of the leftmost match with a single regex evaluation.

    `regexp_extract` reruns the match for every group. This instead replaces the text with its groups,
    one per line, so no group may match a line feed; `.` matches any other character. Unmatched
    groups are empty strings, as are all groups when the pattern does not match.
    """
    full_pattern = rf"(?d)\A(?:(?s:.*?){pattern})?(?s:.*+)"
    replacement = "\n".join(f"${group + 1}" for group in range(num_groups))
    return F.split(F.regexp_replace(text, full_pattern, replacement), "\n")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases, using literal, case-sensitive matching."""
    return reduce(
        operator.or_, (text.contains(phrase) for phrase in phrases), F.lit(False)
    )


def text_field(line: Column, position: int, strip: str = "") -> Column:
    """Extract the whitespace-delimited field at a 1-based position, removing any characters in `strip`."""
    field = F.get(F.regexp_extract_all(line, F.lit(r"\S+"), 0), position - 1)
    return F.translate(field, strip, "") if strip else field


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of spaces and tabs into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[ \t]+", " "))


def mask_numbers(text: Column) -> Column:
    """Normalize whitespace and replace each word that contains a digit with a wildcard."""
    return F.regexp_replace(
        normalize_whitespace(text), r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD
    )


def glob_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a glob pattern. Only the `*` wildcard is supported."""
    escaped = pattern.replace("\\", "\\\\").replace("%", r"\%").replace("_", r"\_")
    return text.like(escaped.replace("*", "%"))


def format_message(template: str, **values: Column | str | float) -> Column:
    """Fill the `{name}` placeholders in a template. Null values render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(F.lit(values[name]).cast("string"))
    return F.concat_ws("", *parts)
