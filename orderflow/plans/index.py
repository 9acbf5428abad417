"""Plan discovery and parameter parsing."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans import (
    batch,
    customers,
    live,
    predictions,
    products,
    revenue,
    topic,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            batch,
            topic,
            upkeep,
            revenue,
            products,
            customers,
            live,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_parameters(plan: Plan, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse strings into keyword arguments for `plan`, using the type of each default value."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(plan).parameters.items()
        if parameter.default is not parameter.empty
    }
    if unknown := raw_params.keys() - defaults.keys():
        raise ValueError(
            f"{plan.__name__} takes {sorted(defaults)}, not {sorted(unknown)}"
        )
    return {
        name: _PARSERS[type(defaults[name])](value)
        for name, value in raw_params.items()
    }
