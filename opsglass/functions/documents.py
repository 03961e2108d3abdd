"""Strict, type-preserving JSON parsing, and JSON serialization."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsglass.functions.arrays import let

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_MARK = "'"
_END_SENTINEL = uuid.uuid4().hex


def parse_json_object(body: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct, to be read with the typed accessors below.

    Returns null unless the body is exactly one JSON object. Spark stops parsing after the first value and
    would accept `{} junk`, so the body is wrapped in an array whose second element is an unguessable
    sentinel. The sentinel stays in that position only if the body is exactly one value.

    Fields are read as strings so that nested values cannot break parsing. Every JSON string is first
    prefixed with a marker to distinguish `"7"` from `7`.
    """
    marked_body = F.regexp_replace(body, _STRING, f'"{_MARK}$1')
    fields_ddl = ", ".join(
        f"`{name}`: string"
        for name in [*[_MARK + field for field in fields], _END_SENTINEL]
    )
    envelope = F.from_json(
        F.concat(
            F.lit('{"values":['), marked_body, F.lit(f',{{"{_END_SENTINEL}":1}}]}}')
        ),
        f"values array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        value = F.get(parsed["values"], 0)
        sentinel = F.get(parsed["values"], 1)[_END_SENTINEL]
        is_valid = parsed["corrupt"].isNull() & value.isNotNull() & sentinel.isNotNull()
        return F.when(
            is_valid, F.struct(*[value[_MARK + field].alias(field) for field in fields])
        )

    return let(envelope, unwrap_envelope)


def json_string(value: Column) -> Column:
    """Return a parsed field's value if it is a JSON string, else null. Numbers and objects are not coerced."""
    return F.when(value.startswith(_MARK), F.substr(value, F.lit(2)))


def json_integer(value: Column, sql_type: str) -> Column:
    """Return a parsed field's value if it is a JSON integer that fits `sql_type`, else null."""
    return F.when(value.rlike(r"\A-?\d+\z"), value.try_cast(sql_type))


def json_boolean(value: Column) -> Column:
    """Return a parsed field's value if it is a JSON boolean, else null."""
    return F.when(value.isin("true", "false"), value == "true")


def json_field(body: Column, path: str, sql_type: str = "string") -> Column:
    """The value at a path such as `$.State.Health.Status`; null if absent or of no such type."""
    return F.get_json_object(body, path).try_cast(sql_type)


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, omitting nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
