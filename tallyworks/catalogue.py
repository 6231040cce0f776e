"""Report registry and type conversion for arguments from the command line or a request file."""

import inspect
import json
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from datetime import date
from decimal import Decimal
from importlib import import_module
from types import UnionType
from typing import Any, Union, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tallyworks.sources.errors import RequestError

REPORT_PACKAGES = (
    "inventory",
    "quality",
    "finance",
    "explore",
    "uploads",
    "models",
    "plans",
)


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports (the public functions of the ``queries`` modules), keyed by name."""
    modules = [
        import_module(f"tallyworks.{package}.queries") for package in REPORT_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parameters(report: Callable[..., DataFrame]) -> dict[str, Any]:
    """Map a report's parameter names to their types, skipping the leading session and source directory."""
    type_hints = get_type_hints(report)
    return {
        name: type_hints[name]
        for name in list(inspect.signature(report).parameters)[2:]
    }


def convert(value: object, kind: Any) -> Any:
    """Convert a JSON-compatible value to the type ``kind``, e.g. an ISO string to a date or a list to a tuple."""
    origin = get_origin(kind)
    type_args = get_args(kind)
    if isinstance(value, (float, Decimal)) and not math.isfinite(value):
        raise ValueError(f"{value!r} is no finite number")
    if origin in (Union, UnionType):
        for type_arg in type_args:
            with suppress(ValueError):
                return convert(value, type_arg)
    elif origin is Mapping and isinstance(value, Mapping):
        return {
            convert(key, type_args[0]): convert(item, type_args[1])
            for key, item in value.items()
        }
    elif origin in (Sequence, Collection) and isinstance(value, (list, tuple)):
        return [convert(item, type_args[0]) for item in value]
    elif origin is tuple and isinstance(value, (list, tuple)):
        return tuple(
            convert(item, type_arg)
            for item, type_arg in zip(value, type_args, strict=True)
        )
    elif hasattr(kind, "_fields") and isinstance(value, (list, tuple, Mapping)):
        with suppress(TypeError):
            record = kind(**value) if isinstance(value, Mapping) else kind(*value)
            return kind(*map(convert, record, get_type_hints(kind).values()))
    elif (
        kind is object
        or type(value) is kind
        or (origin is Callable and callable(value))
    ):
        return value
    elif kind is date and isinstance(value, str):
        return date.fromisoformat(value)
    elif kind in (Decimal, float) and type(value) in (int, float):
        return kind(str(value))
    raise ValueError(f"{value!r} is no {getattr(kind, '__name__', kind)}")


def resolve_report(
    name: str, arguments: Mapping[str, object]
) -> tuple[Callable[..., DataFrame], dict[str, Any]]:
    """Look up a report and convert its arguments. Raises on an unknown report, unknown parameter or invalid value."""
    report = reports().get(name)
    if report is None:
        raise RequestError(f"There is no report named {name}")
    param_types = parameters(report)
    converted_args = {}
    for parameter, value in arguments.items():
        if parameter not in param_types:
            raise RequestError(
                f"{name} has no parameter {parameter}; it takes {', '.join(param_types) or 'none'}"
            )
        try:
            converted_args[parameter] = convert(value, param_types[parameter])
        except ValueError as error:
            raise RequestError(f"Invalid {parameter} for {name}: {error}") from error
    return report, converted_args


def parse_setting(setting: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = setting.split("=", 1)
    with suppress(ValueError):
        return name, json.loads(value)
    return name, value
