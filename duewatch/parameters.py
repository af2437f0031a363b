"""Derive the configurable parameters of a report, query or job from its signature and validate them before it runs."""

import inspect
import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, is_dataclass, replace
from functools import partial

from duewatch.errors import InputError

# Inclusive (min, max) bounds, keyed by parameter name suffix. No parameter may be negative.
_PARAMETER_RANGES = {"percent": (1, 100), "relief": (0, 1), "days": (1, math.inf)}


def _get_defaults(function: Callable) -> dict[str, object]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }


def get_numeric_defaults(function: Callable) -> dict[str, int | float]:
    """Return the defaults of a function's numeric parameters, flattening dataclasses into their fields."""
    defaults = {}
    for name, default in _get_defaults(function).items():
        defaults |= asdict(default) if is_dataclass(default) else {name: default}
    return {
        name: value for name, value in defaults.items() if type(value) in (int, float)
    }


def _parse_parameter(name: str, raw_value: object, value_type: type) -> int | float:
    minimum, maximum = _PARAMETER_RANGES.get(name.rpartition("_")[2], (0, math.inf))
    try:
        value = value_type(str(raw_value))
    except ValueError:
        raise InputError(
            f"{name} must be a {'whole ' * (value_type is int)}number, but is {raw_value!r}."
        ) from None
    if not minimum <= value <= maximum or value == math.inf:
        allowed_range = (
            f"at least {minimum}"
            if maximum == math.inf
            else f"from {minimum} to {maximum}"
        )
        raise InputError(f"{name} must be {allowed_range}, but is {raw_value}.")
    return value


def bind_parameters(
    title: str, function: Callable, overrides: Mapping[str, object]
) -> Callable:
    """Validate ``overrides`` (numbers or numeric strings) and return ``function`` with them bound."""
    defaults = get_numeric_defaults(function)
    if unknown := sorted(overrides.keys() - defaults.keys()):
        raise InputError(
            f"{title} has no parameter {', '.join(unknown)}. It takes: {', '.join(defaults) or 'none'}."
        )
    kwargs = {
        name: _parse_parameter(name, value, type(defaults[name]))
        for name, value in overrides.items()
    }
    for name, default in _get_defaults(function).items():
        if is_dataclass(default):
            kwargs[name] = replace(
                default,
                **{
                    field: kwargs.pop(field)
                    for field in asdict(default).keys() & kwargs
                },
            )
    return partial(function, **kwargs)
