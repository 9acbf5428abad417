"""Conversion and validation of raw field values. Values that cannot be converted become null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from orderflow.functions import ColumnOrName, as_column
from orderflow.functions.text import matches
from orderflow.functions.times import parse_time

_DECIMAL_NUMBER = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal as a double. A plain cast would also accept `NaN`, `inf` and `3d`."""
    number = as_column(text).try_cast("double")
    return when(matches(text, _DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def convert(text: ColumnOrName, data_type: str) -> Column:
    """Convert a string column to the given Spark SQL type."""
    if data_type == "timestamp":
        return parse_time(text)
    if data_type == "double":
        return parse_number(text)
    return as_column(text).try_cast(data_type)


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
