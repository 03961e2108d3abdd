"""Generate command-line options from function parameters so that the two stay in sync."""

import inspect
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

# Help text for shared options, looked up by parameter name with a fallback to the type.
_OPTION_HELP = {
    "dest": "the folder in which the job keeps its outputs",
    "store": "the --dest of the job that wrote the data",
    "trained": "the --dest of the training run",
    "every": "how often to look for new files, such as 15s or 5m",
    "catch_up": "take what has landed and stop",
    "checkpoint": "the folder to restart from, if not the one inside --dest",
    "target": "the availability target in percent",
    timedelta: "a time span such as 90s, 5m, 2h or 3d",
    datetime: "an ISO 8601 time, UTC unless it has an offset",
    date: "a UTC day as YYYY-MM-DD",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as `15s`, `5m`, `2h` or `3d`."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise ValueError(f"not a duration: {text}")
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def to_option_flag(name: str) -> str:
    """Convert a parameter name to its command-line flag."""
    return "--" + name.replace("_", "-")


def _get_value_parser(value_type: type) -> Callable[[str], Any]:
    parsers = {
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        timedelta: duration,
    }
    return parsers.get(value_type) or getattr(value_type, "parse", value_type)


def _is_option_group(param_type: type) -> bool:
    """Return whether the type is a dataclass whose fields are exposed as separate options."""
    return is_dataclass(param_type) and not hasattr(param_type, "parse")


def add_option(
    parser: ArgumentParser, name: str, param_type: type, default: Any
) -> None:
    """Add the option or option group for a parameter. Parameters without a default are required."""
    if isinstance(param_type, UnionType):
        [param_type] = set(get_args(param_type)) - {NoneType}
    if _is_option_group(param_type):
        for field in fields(param_type):
            add_option(parser, field.name, field.type, getattr(default, field.name))
    elif param_type is bool:
        parser.add_argument(
            to_option_flag(name), action="store_true", help=_OPTION_HELP.get(name)
        )
    else:
        is_sequence = get_origin(param_type) is Sequence
        value_type = get_args(param_type)[0] if is_sequence else param_type
        required = default is inspect.Parameter.empty
        help_text = (
            value_type.parse.__doc__
            if hasattr(value_type, "parse")
            else _OPTION_HELP.get(name, _OPTION_HELP.get(value_type, ""))
        )
        if default and not required and not is_dataclass(default):
            help_text += " (default: %(default)s)"
        parser.add_argument(
            to_option_flag(name),
            type=_get_value_parser(value_type),
            nargs="*" if is_sequence else None,
            required=required,
            default=default,
            help=help_text,
        )


def get_option_value(args: Namespace, name: str, param_type: type, default: Any) -> Any:
    """Return the parsed value of a parameter registered with `add_option`."""
    if _is_option_group(param_type):
        return replace(
            default,
            **{field.name: getattr(args, field.name) for field in fields(param_type)},
        )
    return getattr(args, name)
