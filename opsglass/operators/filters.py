"""Exact-term and range filters. Both support predicate pushdown to the Parquet scan."""

import operator
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.times import timestamp_literal


def _field_literal(df: DataFrame, field: str, value: Any) -> Column:
    if isinstance(value, date) and df.schema[field].dataType.typeName() == "timestamp":
        return timestamp_literal(value)
    if isinstance(value, str):
        return F.lit(value).cast(df.schema[field].dataType)
    return F.lit(value)


def term_filter(df: DataFrame, field: str, value: Any) -> DataFrame:
    """Return rows where `field` equals `value`. String values are cast to the field's type."""
    return df.filter(F.col(field) == _field_literal(df, field, value))


def range_filter(
    df: DataFrame,
    field: str,
    gt: Any = None,
    gte: Any = None,
    lt: Any = None,
    lte: Any = None,
) -> DataFrame:
    """Return rows where `field` is non-null and satisfies all of the given bounds."""
    predicate = F.col(field).isNotNull()
    for compare, bound in zip(
        (operator.gt, operator.ge, operator.lt, operator.le), (gt, gte, lt, lte)
    ):
        if bound is not None:
            predicate &= compare(F.col(field), _field_literal(df, field, bound))
    return df.filter(predicate)


@dataclass(frozen=True)
class Term:
    """An exact-match filter on a field."""

    field: str
    value: Any

    @classmethod
    def parse(cls, text: str) -> "Term":
        """Parse `FIELD=VALUE`."""
        field, value = text.split("=", 1)
        return cls(field, value)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match this filter."""
        return term_filter(df, self.field, self.value)


@dataclass(frozen=True)
class Range:
    """A range filter on a field: `gt` and `lt` are exclusive, `gte` and `lte` inclusive."""

    field: str
    gt: Any = None
    gte: Any = None
    lt: Any = None
    lte: Any = None

    @classmethod
    def parse(cls, text: str) -> "Range":
        """Parse `FIELD:BOUND=VALUE,...`, such as `status:gte=500,lt=600`."""
        field, bounds = text.split(":", 1)
        return cls(field, **dict(bound.split("=", 1) for bound in bounds.split(",")))

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match this filter."""
        return range_filter(df, self.field, self.gt, self.gte, self.lt, self.lte)
