"""Inspect and parse the optional parameters that some queries take after `(spark, data_dir)`."""

import inspect
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta

import pandas as pd

from tillstream.errors import ConfigurationError


def get_parameter_defaults(query: Callable) -> dict[str, object]:
    """Return the default values of a query's optional parameters, keyed by name."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def parse_arguments(
    query: Callable, raw_arguments: Mapping[str, str]
) -> dict[str, object]:
    """Values such as 2025-09-04, 2025-09-04T12:00 (UTC unless it names an offset) or `15 minutes`, by name."""
    defaults = get_parameter_defaults(query)
    arguments = {}
    for name, text in raw_arguments.items():
        if name not in defaults:
            raise ConfigurationError(
                f"{query.__name__} takes {', '.join(defaults) or 'no parameters'}, not {name}"
            )
        try:
            arguments[name] = _PARSERS[type(defaults[name])](text)
        except ValueError:
            raise ConfigurationError(
                f"{text!r} is no valid value for the parameter {name}"
            ) from None
    return arguments


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _length(text: str) -> timedelta:
    seconds = pd.Timedelta(text).total_seconds()
    if not (seconds >= 1 and seconds.is_integer()):
        raise ValueError(text)
    return timedelta(seconds=seconds)


_PARSERS = {int: int, date: date.fromisoformat, datetime: _instant, timedelta: _length}
