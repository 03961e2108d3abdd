"""Helpers for array columns."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal_array(elements: Sequence, element_type: str = "string") -> Column:
    """Build a typed array literal from a possibly empty sequence of scalars or dictionaries."""
    return F.from_json(F.lit(json.dumps(list(elements))), f"array<{element_type}>")


def any_match(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Check whether any element satisfies the predicate. Null arrays and null results count as false."""
    return F.coalesce(F.exists(array, predicate), F.lit(False))


def find_first_entry(array: Column, field: str, value: Column | str) -> Column:
    """Return the first struct in the array whose `field` equals `value`, or null if none matches."""
    return F.get(F.filter(array, lambda element: element[field] == value), 0)


def holds(array: Column, value: Column | str) -> Column:
    """Check whether the array contains a value. Unlike `array_contains`, this never returns null."""
    return F.coalesce(F.array_contains(array, value), F.lit(False))


def add_tag(tags: Column, condition: Column, tag: str) -> Column:
    """Append `tag` to `tags` where the condition is true."""
    return F.concat(
        tags, F.when(condition, F.array(F.lit(tag))).otherwise(literal_array([]))
    )
